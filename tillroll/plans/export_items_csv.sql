-- Item CSV rows: a NULL or zero unit price and the confidence are written as 0.
SELECT receipt_id, id AS item_id, product_name AS item_name, quantity,
       CASE WHEN COALESCE(unit_price, 0) = 0 THEN CAST(0 AS DECIMAL(10,2)) ELSE unit_price END AS unit_price,
       line_total, CAST(0 AS DECIMAL(3,2)) AS confidence_score
FROM core_receipt_items
