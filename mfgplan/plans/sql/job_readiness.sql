-- Open jobs with their material cover; waits holds every job that a job waits on, directly or through others.
WITH RECURSIVE alloc AS (SELECT * FROM {allocate_supply}),
lines AS (SELECT * FROM {open_material_requirements}),
jobs AS (SELECT * FROM {ongoing_job_supply}),
waits AS (
    SELECT Company, JobNum, SourceRef AS Awaited FROM alloc WHERE SourceType = 'JOB'
    UNION
    SELECT w.Company, w.JobNum, a.SourceRef FROM waits w
    JOIN alloc a ON a.Company = w.Company AND a.JobNum = w.Awaited AND a.SourceType = 'JOB'
),
per_line AS (SELECT Company, JobNum, MtlSeq, SUM(AllocQty) AS qty FROM alloc GROUP BY ALL),
own AS (
    SELECT l.Company, l.JobNum, COUNT(*) AS MtlLines,
           COUNT(*) FILTER (WHERE COALESCE(p.qty, 0) < l.NeedQty) AS ShortLines
    FROM lines l LEFT JOIN per_line p USING (Company, JobNum, MtlSeq) GROUP BY ALL
),
sources AS (SELECT Company, JobNum, MAX(ReceiptDate) AS ready, BOOL_OR(SourceType <> 'STOCK') AS awaits FROM alloc GROUP BY ALL),
others AS (
    SELECT w.Company, w.JobNum, MAX(s.ready) AS ready, BOOL_OR(o.ShortLines > 0) AS blocked
    FROM waits w LEFT JOIN sources s ON s.Company = w.Company AND s.JobNum = w.Awaited
    LEFT JOIN own o ON o.Company = w.Company AND o.JobNum = w.Awaited GROUP BY ALL
)
SELECT j.Company, j.JobNum, j.PartNum, j.ReqDueDate, COALESCE(o.MtlLines, 0) AS MtlLines,
       COALESCE(o.ShortLines, 0) AS ShortLines, GREATEST(s.ready, x.ready) AS ReadyDate,
       CASE WHEN o.ShortLines > 0 THEN 'SHORT' WHEN x.blocked THEN 'BLOCKED' WHEN s.awaits THEN 'WAITING'
            ELSE 'READY' END AS Status
FROM jobs j LEFT JOIN own o USING (Company, JobNum) LEFT JOIN sources s USING (Company, JobNum)
LEFT JOIN others x USING (Company, JobNum)
