-- Lines over 5.00 whose receipt exists and has a registered store.
SELECT i.id AS item_id, c.receipt_date, s.name AS store, i.product_name AS item_name, i.line_total
FROM core_receipt_items i
JOIN core_receipts c ON c.id = i.receipt_id
JOIN store_registry s ON s.id = c.store_id
WHERE i.line_total > 5.00
