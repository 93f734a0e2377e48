-- Rows with missing values or links, counted per table, issue and company; exact repeats count once.
WITH jh AS (SELECT DISTINCT * FROM job_head), jm AS (SELECT DISTINCT * FROM job_mtl), pq AS (SELECT DISTINCT * FROM part_qty),
pd AS (SELECT DISTINCT * FROM po_detail), pr AS (SELECT DISTINCT * FROM po_rel),
bad AS (
    SELECT 'job_head' AS TableName, 'NO_PART' AS Issue, Company FROM jh WHERE PartNum IS NULL
    UNION ALL SELECT 'job_head', 'NO_TYPE', Company FROM jh WHERE JobType IS NULL
    UNION ALL SELECT 'job_head', 'NO_DATE', Company FROM jh WHERE CreateDate IS NULL
    UNION ALL SELECT 'job_head', 'NO_QUANTITY', Company FROM jh WHERE ProdQty IS NULL OR QtyCompleted IS NULL
    UNION ALL SELECT 'job_mtl', 'NO_JOB', Company FROM jm WHERE (Company, JobNum) NOT IN (SELECT (Company, JobNum) FROM jh)
    UNION ALL SELECT 'job_mtl', 'NO_PART', Company FROM jm WHERE PartNum IS NULL
    UNION ALL SELECT 'job_mtl', 'NO_QUANTITY', Company FROM jm
        WHERE RequiredQty IS NULL OR IssuedQty IS NULL OR ShippedQty IS NULL
    UNION ALL SELECT 'job_mtl', 'NO_COST', Company FROM jm WHERE EstUnitCost IS NULL
    UNION ALL SELECT 'part_qty', 'NO_QUANTITY', Company FROM pq WHERE OnHandQty IS NULL
    UNION ALL SELECT 'po_detail', 'NO_PART', Company FROM pd WHERE PartNum IS NULL
    UNION ALL SELECT 'po_rel', 'NO_LINE', Company FROM pr
        WHERE (Company, PONum, POLine) NOT IN (SELECT (Company, PONum, POLine) FROM pd)
    UNION ALL SELECT 'po_rel', 'NO_QUANTITY', Company FROM pr WHERE RelQty IS NULL
    UNION ALL SELECT 'po_rel', 'NO_DATE', Company FROM pr WHERE PromiseDt IS NULL
)
SELECT TableName, Issue, Company, COUNT(*) AS BadRows FROM bad GROUP BY ALL
