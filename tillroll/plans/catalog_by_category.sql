-- Products, unweighted mean of average prices and summed frequency per keyword class of the product name.
WITH lines AS (
    SELECT lower(trim(i.product_name)) AS normalized_name, i.line_total,
           CAST(floor(i.line_total * 100 + 0.5) AS BIGINT) AS cents
    FROM core_receipt_items i JOIN core_receipts c ON c.id = i.receipt_id
    WHERE c.status = 'completed'
), catalog AS (
    SELECT normalized_name, COUNT(*) AS purchase_frequency,
           CAST(floor(SUM(cents) / COUNT(cents) + 0.5) AS BIGINT) AS avg_price_cents
    FROM lines WHERE normalized_name <> '' GROUP BY normalized_name
), classed AS (
    SELECT *, CASE
            WHEN normalized_name LIKE '%banana%' OR normalized_name LIKE '%apple%' OR normalized_name LIKE '%orange%' OR normalized_name LIKE '%lettuce%' OR normalized_name LIKE '%tomato%' OR normalized_name LIKE '%onion%' OR normalized_name LIKE '%potato%' OR normalized_name LIKE '%carrot%' OR normalized_name LIKE '%broccoli%' OR normalized_name LIKE '%spinach%' THEN 'produce'
            WHEN normalized_name LIKE '%milk%' OR normalized_name LIKE '%cheese%' OR normalized_name LIKE '%yogurt%' OR normalized_name LIKE '%butter%' OR normalized_name LIKE '%cream%' OR normalized_name LIKE '%eggs%' THEN 'dairy'
            WHEN normalized_name LIKE '%chicken%' OR normalized_name LIKE '%beef%' OR normalized_name LIKE '%pork%' OR normalized_name LIKE '%fish%' OR normalized_name LIKE '%salmon%' OR normalized_name LIKE '%turkey%' OR normalized_name LIKE '%bacon%' THEN 'meat'
            WHEN normalized_name LIKE '%bread%' OR normalized_name LIKE '%bagel%' OR normalized_name LIKE '%muffin%' OR normalized_name LIKE '%croissant%' OR normalized_name LIKE '%cake%' OR normalized_name LIKE '%cookie%' THEN 'bakery'
            WHEN normalized_name LIKE '%water%' OR normalized_name LIKE '%soda%' OR normalized_name LIKE '%juice%' OR normalized_name LIKE '%coffee%' OR normalized_name LIKE '%tea%' OR normalized_name LIKE '%beer%' OR normalized_name LIKE '%wine%' THEN 'beverages'
            WHEN normalized_name LIKE '%rice%' OR normalized_name LIKE '%pasta%' OR normalized_name LIKE '%cereal%' OR normalized_name LIKE '%beans%' OR normalized_name LIKE '%oil%' OR normalized_name LIKE '%sauce%' OR normalized_name LIKE '%spice%' THEN 'pantry'
            WHEN normalized_name LIKE '%frozen%' OR normalized_name LIKE '%ice cream%' OR normalized_name LIKE '%pizza%' THEN 'frozen'
            WHEN normalized_name LIKE '%chips%' OR normalized_name LIKE '%crackers%' OR normalized_name LIKE '%nuts%' OR normalized_name LIKE '%candy%' OR normalized_name LIKE '%chocolate%' THEN 'snacks'
            ELSE 'other' END AS category FROM catalog
)
SELECT category, COUNT(*) AS product_count, AVG(avg_price_cents / 100.0) AS avg_price,
       CAST(SUM(purchase_frequency) AS BIGINT) AS total_purchases
FROM classed GROUP BY category
