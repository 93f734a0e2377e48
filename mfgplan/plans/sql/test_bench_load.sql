-- Tests in progress per area and day; the most at once is reached when some test starts.
WITH runs AS (
    SELECT row_number() OVER () AS run, TestArea, strptime(NULLIF(StartTime, ''), '%m/%d/%Y %I:%M:%S %p') AS s,
           strptime(NULLIF(EndTime, ''), '%m/%d/%Y %I:%M:%S %p') AS e
    FROM test_runs
),
pieces AS (
    SELECT run, TestArea, CAST(day AS DATE) AS Date, GREATEST(s, day) AS s, LEAST(e, day + INTERVAL 1 DAY) AS e
    FROM (SELECT *, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS day
          FROM runs WHERE e > s)
),
at_start AS (
    SELECT p.TestArea, p.Date, p.run, COUNT(*) AS n
    FROM pieces p JOIN pieces o ON o.TestArea = p.TestArea AND o.Date = p.Date AND o.s <= p.s AND o.e > p.s GROUP BY ALL
),
peaks AS (SELECT TestArea, Date, MAX(n) AS peak FROM at_start GROUP BY ALL)
SELECT p.TestArea, p.Date, COUNT(*) AS Runs, ANY_VALUE(k.peak) AS PeakRuns,
       SUM(date_diff('second', p.s, p.e)) / 60.0 AS BusyMinutes
FROM pieces p JOIN peaks k ON k.TestArea = p.TestArea AND k.Date = p.Date GROUP BY p.TestArea, p.Date
