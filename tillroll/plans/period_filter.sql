-- Receipts of any status dated within 30 days before 2025-12-31 (no upper bound).
SELECT id, user_id, status, receipt_date, total_amount
FROM core_receipts WHERE receipt_date >= DATE '2025-12-31' - 30
