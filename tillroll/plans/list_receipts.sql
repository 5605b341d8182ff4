-- First page (20 rows) of each user's receipts, newest upload first, with store, item count and paging totals.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id) AS pos,
           COUNT(*) OVER (PARTITION BY user_id) AS total_receipts
    FROM core_receipts
), per AS (
    SELECT receipt_id, COUNT(*) AS n FROM core_receipt_items GROUP BY receipt_id
)
SELECT n.user_id, CAST(n.pos AS INTEGER) AS position, n.id AS receipt_id, n.status, n.receipt_date, n.total_amount,
       n.created_at, s.name AS store_name, s.chain AS store_chain, COALESCE(per.n, 0) AS item_count,
       n.total_receipts, CAST(ceil(n.total_receipts / 20.0) AS INTEGER) AS total_pages
FROM numbered n
LEFT JOIN per ON per.receipt_id = n.id
LEFT JOIN store_registry s ON s.id = n.store_id
WHERE n.pos BETWEEN 1 AND 20
