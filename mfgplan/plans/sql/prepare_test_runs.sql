-- Parsed test log: duration in minutes and start period.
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
)
SELECT * FROM prep
