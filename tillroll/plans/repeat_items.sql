-- The twenty exact item names with most spend among names on more than one completed line.
SELECT i.product_name AS item_name, COUNT(*) AS purchase_frequency,
       CAST(SUM(i.line_total) AS DECIMAL(20,2)) AS total_spent_on_item, CAST(AVG(i.line_total) AS DOUBLE) AS avg_item_cost,
       CAST(SUM(i.quantity) AS DECIMAL(20,3)) AS total_quantity
FROM core_receipt_items i
WHERE i.receipt_id IN (SELECT id FROM core_receipts WHERE status = 'completed')
GROUP BY i.product_name
HAVING COUNT(*) > 1
ORDER BY total_spent_on_item DESC NULLS FIRST, item_name
LIMIT 20
