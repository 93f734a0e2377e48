-- Remaining quantity of open jobs, by the part each makes.
WITH jh AS (SELECT DISTINCT * FROM job_head)
SELECT Company, JobNum, PartNum, RevisionNum, ReqDueDate, CAST(ProdQty - QtyCompleted AS DECIMAL(38,4)) AS RemainingQty
FROM jh WHERE jh.JobType = 'MFG' AND jh.JobReleased AND NOT jh.JobClosed AND NOT jh.JobHeld AND jh.ProdQty - jh.QtyCompleted > 0
