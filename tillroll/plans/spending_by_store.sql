-- Per user, store chain and name: spend and visits over completed receipts of the last 30 days.
WITH scope AS (
    SELECT * FROM core_receipts WHERE status = 'completed' AND receipt_date >= DATE '2025-12-31' - 30
)
SELECT s.user_id, r.chain AS store_chain, r.name AS store_name,
       CAST(COALESCE(SUM(s.total_amount), 0) AS DECIMAL(20,2)) AS total_spent,
       COUNT(*) AS visit_count
FROM scope s LEFT JOIN store_registry r ON r.id = s.store_id
GROUP BY s.user_id, r.chain, r.name
