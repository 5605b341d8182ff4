-- One row over completed receipts with a positive total.
SELECT COUNT(*) AS receipt_count, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_spent,
       CAST(AVG(total_amount) AS DOUBLE) AS avg_receipt_amount,
       MIN(receipt_date) AS first_receipt, MAX(receipt_date) AS last_receipt
FROM core_receipts WHERE status = 'completed' AND total_amount > 0
