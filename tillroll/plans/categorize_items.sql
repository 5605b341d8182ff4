-- Keyword class, nutrition label and mapped category id of every stored line.
WITH classed AS (
    SELECT id AS item_id, receipt_id, product_name,
        CASE
        WHEN lower(coalesce(product_name, '')) LIKE '%banana%' OR lower(coalesce(product_name, '')) LIKE '%apple%' OR lower(coalesce(product_name, '')) LIKE '%orange%' OR lower(coalesce(product_name, '')) LIKE '%lettuce%' OR lower(coalesce(product_name, '')) LIKE '%tomato%' OR lower(coalesce(product_name, '')) LIKE '%onion%' OR lower(coalesce(product_name, '')) LIKE '%potato%' OR lower(coalesce(product_name, '')) LIKE '%carrot%' OR lower(coalesce(product_name, '')) LIKE '%broccoli%' OR lower(coalesce(product_name, '')) LIKE '%spinach%' THEN 'produce'
        WHEN lower(coalesce(product_name, '')) LIKE '%milk%' OR lower(coalesce(product_name, '')) LIKE '%cheese%' OR lower(coalesce(product_name, '')) LIKE '%yogurt%' OR lower(coalesce(product_name, '')) LIKE '%butter%' OR lower(coalesce(product_name, '')) LIKE '%cream%' OR lower(coalesce(product_name, '')) LIKE '%eggs%' THEN 'dairy'
        WHEN lower(coalesce(product_name, '')) LIKE '%chicken%' OR lower(coalesce(product_name, '')) LIKE '%beef%' OR lower(coalesce(product_name, '')) LIKE '%pork%' OR lower(coalesce(product_name, '')) LIKE '%fish%' OR lower(coalesce(product_name, '')) LIKE '%salmon%' OR lower(coalesce(product_name, '')) LIKE '%turkey%' OR lower(coalesce(product_name, '')) LIKE '%bacon%' THEN 'meat'
        WHEN lower(coalesce(product_name, '')) LIKE '%bread%' OR lower(coalesce(product_name, '')) LIKE '%bagel%' OR lower(coalesce(product_name, '')) LIKE '%muffin%' OR lower(coalesce(product_name, '')) LIKE '%croissant%' OR lower(coalesce(product_name, '')) LIKE '%cake%' OR lower(coalesce(product_name, '')) LIKE '%cookie%' THEN 'bakery'
        WHEN lower(coalesce(product_name, '')) LIKE '%water%' OR lower(coalesce(product_name, '')) LIKE '%soda%' OR lower(coalesce(product_name, '')) LIKE '%juice%' OR lower(coalesce(product_name, '')) LIKE '%coffee%' OR lower(coalesce(product_name, '')) LIKE '%tea%' OR lower(coalesce(product_name, '')) LIKE '%beer%' OR lower(coalesce(product_name, '')) LIKE '%wine%' THEN 'beverages'
        WHEN lower(coalesce(product_name, '')) LIKE '%rice%' OR lower(coalesce(product_name, '')) LIKE '%pasta%' OR lower(coalesce(product_name, '')) LIKE '%cereal%' OR lower(coalesce(product_name, '')) LIKE '%beans%' OR lower(coalesce(product_name, '')) LIKE '%oil%' OR lower(coalesce(product_name, '')) LIKE '%sauce%' OR lower(coalesce(product_name, '')) LIKE '%spice%' THEN 'pantry'
        WHEN lower(coalesce(product_name, '')) LIKE '%frozen%' OR lower(coalesce(product_name, '')) LIKE '%ice cream%' OR lower(coalesce(product_name, '')) LIKE '%pizza%' THEN 'frozen'
        WHEN lower(coalesce(product_name, '')) LIKE '%chips%' OR lower(coalesce(product_name, '')) LIKE '%crackers%' OR lower(coalesce(product_name, '')) LIKE '%nuts%' OR lower(coalesce(product_name, '')) LIKE '%candy%' OR lower(coalesce(product_name, '')) LIKE '%chocolate%' THEN 'snacks'
        ELSE 'other' END AS category
    FROM core_receipt_items
), named AS (
    SELECT *, CASE category WHEN 'produce' THEN 'Produce' WHEN 'dairy' THEN 'Dairy & Eggs' WHEN 'meat' THEN 'Meat & Seafood'
        WHEN 'bakery' THEN 'Bakery' WHEN 'beverages' THEN 'Beverages' WHEN 'pantry' THEN 'Pantry'
        WHEN 'frozen' THEN 'Frozen Foods' WHEN 'snacks' THEN 'Snacks' ELSE 'Other' END AS category_name
    FROM classed
)
SELECT n.item_id, n.receipt_id, n.product_name, n.category,
       CASE WHEN n.category IN ('produce', 'dairy') THEN 'healthy' ELSE 'neutral' END AS nutrition_category,
       c.id AS mapped_category_id
FROM named n LEFT JOIN product_categories c ON c.name = n.category_name
