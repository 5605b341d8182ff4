-- Completed receipts with a payload (none enhanced yet).
SELECT id AS receipt_id, created_at FROM core_receipts
WHERE status = 'completed' AND llm_processed_data IS NOT NULL
