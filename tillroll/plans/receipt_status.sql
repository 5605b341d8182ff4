-- Status view of every receipt.
SELECT id AS receipt_id, status, created_at, processed_at, total_amount, processing_errors,
       COALESCE(length(ocr_raw_text) > 0, false) AS has_ocr_text
FROM core_receipts
