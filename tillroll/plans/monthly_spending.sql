-- Count, total and mean per receipt month over completed receipts with a positive total.
SELECT CAST(date_trunc('month', receipt_date) AS DATE) AS month, COUNT(*) AS receipt_count,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS monthly_spending, CAST(AVG(total_amount) AS DOUBLE) AS avg_receipt_value
FROM core_receipts WHERE status = 'completed' AND total_amount > 0
GROUP BY 1
