-- Prices by product and month; a line's price is its unit price, else its total over its quantity.
WITH lines AS (
    SELECT lower(trim(i.product_name)) AS normalized_name, CAST(date_trunc('month', c.receipt_date) AS DATE) AS month,
           CASE WHEN i.unit_price > 0 THEN i.unit_price::DOUBLE
                ELSE i.line_total::DOUBLE / COALESCE(NULLIF(i.quantity, 0), 1)::DOUBLE END AS price
    FROM core_receipt_items i JOIN core_receipts c ON c.id = i.receipt_id
    WHERE c.status = 'completed' AND c.receipt_date IS NOT NULL AND trim(i.product_name) <> ''
),
months AS (
    SELECT normalized_name, month, COUNT(*) AS line_count, AVG(price) AS avg_price, MIN(price) AS min_price, MAX(price) AS max_price
    FROM lines WHERE price > 0 GROUP BY ALL
)
SELECT *, lag(month) OVER w AS previous_month, avg_price / lag(avg_price) OVER w AS price_ratio
FROM months WINDOW w AS (PARTITION BY normalized_name ORDER BY month)
