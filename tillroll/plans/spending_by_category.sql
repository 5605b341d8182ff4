-- Per user and category name: line-total spend and line count over completed receipts of the last 30 days.
WITH scope AS (
    SELECT * FROM core_receipts WHERE status = 'completed' AND receipt_date >= DATE '2025-12-31' - 30
)
SELECT s.user_id, c.name AS category,
       CAST(COALESCE(SUM(i.line_total), 0) AS DECIMAL(20,2)) AS total_spent,
       COUNT(*) AS item_count
FROM core_receipt_items i
JOIN scope s ON i.receipt_id = s.id
LEFT JOIN product_categories c ON c.id = i.category_id
GROUP BY s.user_id, c.name
