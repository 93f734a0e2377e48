-- Running stock per component over the dates of its needs and receipts.
WITH needs AS (SELECT Company, PartNum, ReqDate AS Date, NeedQty, 0 AS ReceiptQty FROM {open_material_requirements}),
receipts AS (
    SELECT Company, PartNum, PromiseDt AS Date, 0 AS NeedQty, RelQty AS ReceiptQty FROM {open_po_supply}
    UNION ALL
    SELECT Company, PartNum, ReqDueDate, 0, RemainingQty FROM {ongoing_job_supply}
),
moves AS (
    SELECT * FROM needs
    UNION ALL
    SELECT r.* FROM receipts r WHERE r.ReceiptQty > 0
        AND EXISTS (SELECT 1 FROM needs n WHERE n.Company = r.Company AND n.PartNum = r.PartNum)
),
dated AS (
    SELECT Company, PartNum, Date, CAST(SUM(NeedQty) AS DECIMAL(38,4)) AS NeedQty,
           CAST(SUM(ReceiptQty) AS DECIMAL(38,4)) AS ReceiptQty
    FROM moves GROUP BY ALL
)
SELECT d.Company, d.PartNum, d.Date, d.NeedQty, d.ReceiptQty,
       COALESCE(GREATEST(s.OnHandQty, 0), 0) + SUM(d.ReceiptQty - d.NeedQty) OVER (
           PARTITION BY d.Company, d.PartNum ORDER BY d.Date NULLS LAST) AS BalanceQty
FROM dated d LEFT JOIN {stock_on_hand} s ON s.Company = d.Company AND s.PartNum = d.PartNum
