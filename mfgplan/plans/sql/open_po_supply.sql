-- Open releases of open purchase order lines.
SELECT pr.Company, pr.PONum, pr.POLine, pr.PORelNum, pd.PartNum, pd.VendorNum, pr.RelQty, pr.DueDate, pr.PromiseDt
FROM po_rel pr
JOIN po_detail pd ON pd.Company = pr.Company AND pd.PONum = pr.PONum AND pd.POLine = pr.POLine
WHERE pr.OpenRelease AND pd.OpenLine
