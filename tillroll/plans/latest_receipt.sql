-- The most recently uploaded completed receipt (ties: greatest id).
SELECT id AS receipt_id, user_id, created_at, receipt_date, total_amount
FROM core_receipts WHERE status = 'completed'
ORDER BY created_at DESC, id DESC LIMIT 1
