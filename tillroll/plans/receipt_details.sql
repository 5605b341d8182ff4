-- Every receipt with store name, chain and address, and its items with category names in line order.
WITH nested AS (
    SELECT i.receipt_id,
           list({'item_id': i.id, 'product_name': i.product_name, 'quantity': i.quantity, 'unit_price': i.unit_price,
                 'line_total': i.line_total, 'category_name': pc.name} ORDER BY i.created_at, i.id) AS items
    FROM core_receipt_items i LEFT JOIN product_categories pc ON pc.id = i.category_id
    GROUP BY i.receipt_id
)
SELECT c.id AS receipt_id, c.user_id, c.status, c.receipt_date, c.total_amount, s.name AS store_name,
       s.chain AS store_chain, s.address AS store_address, COALESCE(n.items, []) AS items
FROM core_receipts c
LEFT JOIN nested n ON n.receipt_id = c.id
LEFT JOIN store_registry s ON s.id = c.store_id
