-- Outstanding material lines of open jobs.
WITH jh AS (SELECT DISTINCT * FROM job_head),
jm AS (SELECT DISTINCT * FROM job_mtl),
pq AS (SELECT DISTINCT * FROM part_qty),
dem AS (
    SELECT jh.Company, jh.JobNum, jm.MtlSeq, jm.PartNum, COALESCE(jm.ReqDate, jh.ReqDueDate) AS ReqDate,
           CAST(jm.RequiredQty - jm.IssuedQty - jm.ShippedQty AS DECIMAL(38,4)) AS NeedQty, jm.EstUnitCost
    FROM jh JOIN jm ON jm.Company = jh.Company AND jm.JobNum = jh.JobNum
    WHERE jh.JobType = 'MFG' AND jh.JobReleased AND NOT jh.JobClosed AND NOT jh.JobHeld AND jh.ProdQty - jh.QtyCompleted > 0
      AND jm.RequiredQty - jm.IssuedQty - jm.ShippedQty > 0
)
SELECT * FROM dem
