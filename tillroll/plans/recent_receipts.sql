-- Per user, the ten latest completed receipts of the last 30 days with store name and chain.
WITH scope AS (
    SELECT * FROM core_receipts WHERE status = 'completed' AND receipt_date >= DATE '2025-12-31' - 30
), r AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY receipt_date DESC NULLS FIRST, created_at DESC, id) AS rk
    FROM scope
)
SELECT r.user_id, CAST(r.rk AS INTEGER) AS rank, r.id AS receipt_id, r.receipt_date, r.total_amount,
       s.name AS store_name, s.chain AS store_chain
FROM r LEFT JOIN store_registry s ON s.id = r.store_id
WHERE r.rk <= 10
