-- One product per folded item name over lines of completed receipts.
WITH lines AS (
    SELECT lower(trim(i.product_name)) AS normalized_name, i.quantity, i.line_total, c.created_at, c.user_id,
           CAST(floor(i.line_total * 100 + 0.5) AS BIGINT) AS cents
    FROM core_receipt_items i JOIN core_receipts c ON c.id = i.receipt_id
    WHERE c.status = 'completed'
)
SELECT normalized_name, COUNT(*) AS purchase_frequency, MIN(created_at) AS first_seen, MAX(created_at) AS last_seen,
       COUNT(DISTINCT user_id) AS unique_customers,
       CAST(SUM(CASE WHEN quantity IS NULL OR quantity = 0 THEN 1 ELSE quantity END) AS DECIMAL(18,3)) AS total_quantity_sold,
       SUM(cents) AS price_sum_cents, MIN(cents) AS price_range_min_cents, MAX(cents) AS price_range_max_cents,
       CAST(floor(SUM(cents) / COUNT(cents) + 0.5) AS BIGINT) AS avg_price_cents
FROM lines WHERE normalized_name <> ''
GROUP BY normalized_name
