-- Per user, the latest twelve receipt months with data in the last 30 days, spend and receipt count.
WITH scope AS (
    SELECT * FROM core_receipts WHERE status = 'completed' AND receipt_date >= DATE '2025-12-31' - 30
), m AS (
    SELECT user_id, CAST(date_trunc('month', receipt_date) AS DATE) AS month,
           CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_spent, COUNT(*) AS receipt_count
    FROM scope GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY month DESC NULLS FIRST) AS rk FROM m
)
SELECT user_id, month, total_spent, receipt_count FROM r WHERE rk <= 12
