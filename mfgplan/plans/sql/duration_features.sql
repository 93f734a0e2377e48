-- Feature table of the test-duration model.
WITH runs AS (
    SELECT Program, TestArea, Result,
           strptime(NULLIF(trim(StartTime), ''), '%m/%d/%Y %I:%M:%S %p') AS s,
           strptime(NULLIF(trim(EndTime), ''), '%m/%d/%Y %I:%M:%S %p') AS e
    FROM test_runs
),
prep AS (
    SELECT Program, TestArea, Result, CAST(date_diff('second', s, e) AS DOUBLE) / 60 AS TestDuration_Minutes,
           CAST(year(s) AS INTEGER) AS Year, CAST(month(s) AS INTEGER) AS Month, CAST(quarter(s) AS INTEGER) AS Quarter
    FROM runs
),
labels AS (
    SELECT 'Program' AS Feature, Program AS Label FROM prep
    UNION SELECT 'TestArea', TestArea FROM prep
    UNION SELECT 'Result', Result FROM prep
),
enc AS (
    SELECT Feature, Label,
           CAST(CASE WHEN Label IS NULL THEN COUNT(Label) OVER (PARTITION BY Feature)
                     ELSE row_number() OVER (PARTITION BY Feature ORDER BY Label NULLS LAST) - 1 END AS INTEGER) AS Code
    FROM labels
)
SELECT p.Code AS ProgramCode, a.Code AS TestAreaCode, r.Code AS ResultCode, prep.Year, prep.Month, prep.Quarter,
       prep.TestDuration_Minutes
FROM prep
JOIN enc p ON p.Feature = 'Program' AND p.Label IS NOT DISTINCT FROM prep.Program
JOIN enc a ON a.Feature = 'TestArea' AND a.Label IS NOT DISTINCT FROM prep.TestArea
JOIN enc r ON r.Feature = 'Result' AND r.Label IS NOT DISTINCT FROM prep.Result
WHERE prep.TestDuration_Minutes IS NOT NULL
