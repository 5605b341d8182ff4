-- Rows removed per table when the receipts of users that never signed up are purged with their lines.
WITH signed AS (
    SELECT DISTINCT user_id FROM account_changes WHERE change_kind = 'register'
), gone AS (
    SELECT id FROM core_receipts WHERE user_id NOT IN (SELECT user_id FROM signed)
)
SELECT 'core_receipts' AS table_name, COUNT(*) AS rows_removed FROM gone
UNION ALL
SELECT 'core_receipt_items', COUNT(*) FROM core_receipt_items WHERE receipt_id IN (SELECT id FROM gone)
UNION ALL
SELECT 'store_registry', CAST(0 AS BIGINT)
