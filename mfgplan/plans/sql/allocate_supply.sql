-- Supply allocated in order by overlapping cumulative ranges.
WITH jh AS (SELECT DISTINCT * FROM job_head),
jm AS (SELECT DISTINCT * FROM job_mtl),
pq AS (SELECT DISTINCT * FROM part_qty),
dem AS (
    SELECT jh.Company, jh.JobNum, jm.MtlSeq, jm.PartNum, COALESCE(jm.ReqDate, jh.ReqDueDate) AS ReqDate,
           CAST(jm.RequiredQty - jm.IssuedQty - jm.ShippedQty AS DECIMAL(38,4)) AS NeedQty, jm.EstUnitCost
    FROM jh JOIN jm ON jm.Company = jh.Company AND jm.JobNum = jh.JobNum
    WHERE jh.JobType = 'MFG' AND jh.JobReleased AND NOT jh.JobClosed AND NOT jh.JobHeld AND jh.ProdQty - jh.QtyCompleted > 0
      AND jm.RequiredQty - jm.IssuedQty - jm.ShippedQty > 0
),
d AS (
    SELECT *, SUM(NeedQty) OVER (PARTITION BY Company, PartNum ORDER BY ReqDate NULLS LAST, JobNum, MtlSeq
                                 ROWS UNBOUNDED PRECEDING) AS hi,
           row_number() OVER (PARTITION BY Company, PartNum ORDER BY ReqDate NULLS LAST, JobNum, MtlSeq) AS rk
    FROM dem
),
sup AS (
    SELECT Company, PartNum, 'STOCK' AS SourceType, CAST(NULL AS VARCHAR) AS SourceRef, CAST(NULL AS DATE) AS ReceiptDate,
           CAST(SUM(OnHandQty) AS DECIMAL(38,4)) AS Qty, 0 AS src, CAST(NULL AS BIGINT) AS po, CAST(NULL AS INTEGER) AS line,
           CAST(NULL AS INTEGER) AS rel
    FROM pq GROUP BY Company, PartNum
    UNION ALL
    SELECT pd.Company, pd.PartNum, 'PO', concat(pr.PONum, '-', pr.POLine, '-', pr.PORelNum), pr.PromiseDt,
           CAST(pr.RelQty AS DECIMAL(38,4)), 1, pr.PONum, pr.POLine, pr.PORelNum
    FROM po_rel pr JOIN po_detail pd ON pd.Company = pr.Company AND pd.PONum = pr.PONum AND pd.POLine = pr.POLine
    WHERE pr.OpenRelease AND pd.OpenLine
    UNION ALL
    SELECT Company, PartNum, 'JOB', JobNum, ReqDueDate, CAST(ProdQty - QtyCompleted AS DECIMAL(38,4)), 2, NULL, NULL, NULL
    FROM jh WHERE JobType = 'MFG' AND JobReleased AND NOT JobClosed AND NOT JobHeld AND ProdQty - QtyCompleted > 0
),
s AS (
    SELECT *, SUM(Qty) OVER (PARTITION BY Company, PartNum ORDER BY src, ReceiptDate NULLS LAST, po, line, rel, SourceRef
                             ROWS UNBOUNDED PRECEDING) AS hi
    FROM sup WHERE Qty > 0 AND PartNum IS NOT NULL
),
alloc AS (
    SELECT d.Company, d.JobNum, d.MtlSeq, d.PartNum, d.ReqDate, s.SourceType, s.SourceRef, s.ReceiptDate,
           CAST(LEAST(d.hi, s.hi) - GREATEST(d.hi - d.NeedQty, s.hi - s.Qty) AS DECIMAL(38,4)) AS AllocQty,
           COALESCE(s.ReceiptDate > d.ReqDate, false) AS Late
    FROM d JOIN s ON d.Company = s.Company AND d.PartNum = s.PartNum
                 AND d.hi - d.NeedQty < s.hi AND s.hi - s.Qty < d.hi
),
stot AS (SELECT Company, PartNum, SUM(Qty) AS tot FROM s GROUP BY Company, PartNum),
short AS (
    SELECT d.*, CAST(d.hi - GREATEST(d.hi - d.NeedQty, COALESCE(t.tot, 0)) AS DECIMAL(38,4)) AS uncovered
    FROM d LEFT JOIN stot t ON t.Company = d.Company AND t.PartNum = d.PartNum
    WHERE d.hi > COALESCE(t.tot, 0)
),
cto AS (
    SELECT Company, PartNum, CAST(SUM(uncovered) AS DECIMAL(38,4)) AS ShortQty, COUNT(*) AS ShortLines,
           first(ReqDate ORDER BY rk) AS FirstNeedDate,
           CAST(COALESCE(SUM(uncovered * EstUnitCost), 0) AS DECIMAL(38,8)) AS ShortValue,
           COUNT(*) FILTER (WHERE EstUnitCost IS NULL) AS CostMissingLines
    FROM short GROUP BY Company, PartNum
)
SELECT * FROM alloc
