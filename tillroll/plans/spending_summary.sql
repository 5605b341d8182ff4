-- Per known user: sum, count and mean of completed receipt totals of the last 30 days before 2025-12-31.
WITH users AS (
    SELECT user_id FROM account_changes UNION SELECT user_id FROM core_receipts
), scope AS (
    SELECT * FROM core_receipts WHERE status = 'completed' AND receipt_date >= DATE '2025-12-31' - 30
)
SELECT u.user_id,
       CAST(COALESCE(SUM(s.total_amount), 0) AS DECIMAL(20,2)) AS total_spent,
       COUNT(s.id) AS receipt_count,
       CAST(COALESCE(AVG(s.total_amount), 0) AS DOUBLE) AS avg_receipt_amount
FROM users u LEFT JOIN scope s ON s.user_id = u.user_id
GROUP BY u.user_id
