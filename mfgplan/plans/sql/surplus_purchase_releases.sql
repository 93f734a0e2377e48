-- Open purchase releases less what the supply plan takes from them.
WITH taken AS (
    SELECT Company, SourceRef, SUM(AllocQty) AS qty FROM {allocate_supply} WHERE SourceType = 'PO' GROUP BY ALL
),
releases AS (
    SELECT r.*, COALESCE(t.qty, 0) AS allocated, l.UnitCost
    FROM {open_po_supply} r JOIN po_detail l USING (Company, PONum, POLine)
    LEFT JOIN taken t ON t.Company = r.Company AND t.SourceRef = concat(r.PONum, '-', r.POLine, '-', r.PORelNum)
    WHERE r.RelQty > 0
)
SELECT Company, PONum, POLine, PORelNum, PartNum, VendorNum, PromiseDt, RelQty, allocated AS AllocatedQty,
       RelQty - allocated AS SurplusQty, UnitCost, CAST(RelQty - allocated AS DECIMAL(19,4)) * UnitCost AS SurplusValue
FROM releases WHERE RelQty > allocated
