-- Completed receipts with a payload, nested with store and items ordered by insertion time then id.
WITH nested AS (
    SELECT receipt_id,
           list({'item_id': id, 'product_name': product_name, 'quantity': quantity, 'unit_price': unit_price,
                 'line_total': line_total} ORDER BY created_at, id) AS items
    FROM core_receipt_items GROUP BY receipt_id
)
SELECT c.id AS receipt_id, c.user_id, c.created_at, c.total_amount, s.name AS store_name, s.chain AS store_chain,
       CAST(COALESCE(len(n.items), 0) AS INTEGER) AS item_count, COALESCE(n.items, []) AS items, c.llm_processed_data
FROM core_receipts c
LEFT JOIN nested n ON n.receipt_id = c.id
LEFT JOIN store_registry s ON s.id = c.store_id
WHERE c.status = 'completed' AND c.llm_processed_data IS NOT NULL
