-- Every rule violation of stored core rows.
SELECT DISTINCT * FROM (
    SELECT 'core_receipts' AS table_name, id AS row_id, 'status not allowed' AS reason FROM core_receipts
        WHERE status IS NULL OR status NOT IN ('uploaded', 'processing', 'completed', 'failed', 'invalid')
    UNION ALL SELECT 'core_receipts', id, 'filename too long' FROM core_receipts WHERE length(image_filename) > 255
    UNION ALL SELECT 'core_receipts', id, 'unknown store' FROM core_receipts
        WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM store_registry)
    UNION ALL SELECT 'core_receipts', id, 'duplicate id' FROM core_receipts GROUP BY id HAVING COUNT(*) > 1
    UNION ALL SELECT 'core_receipt_items', id, 'orphan line' FROM core_receipt_items
        WHERE receipt_id NOT IN (SELECT id FROM core_receipts)
    UNION ALL SELECT 'core_receipt_items', id, 'unknown category' FROM core_receipt_items
        WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM product_categories)
    UNION ALL SELECT 'core_receipt_items', id, 'name too long' FROM core_receipt_items WHERE length(product_name) > 255
    UNION ALL SELECT 'core_receipt_items', id, 'missing line total' FROM core_receipt_items WHERE line_total IS NULL
    UNION ALL SELECT 'core_receipt_items', id, 'duplicate id' FROM core_receipt_items GROUP BY id HAVING COUNT(*) > 1
)
