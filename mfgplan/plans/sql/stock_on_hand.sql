-- Stock per company and part over distinct stock rows.
SELECT Company, PartNum, CAST(COALESCE(SUM(OnHandQty), 0) AS DECIMAL(38,4)) AS OnHandQty,
       COUNT(DISTINCT WarehouseCode || chr(0) || BinNum) AS Bins
FROM (SELECT DISTINCT * FROM part_qty)
GROUP BY Company, PartNum
