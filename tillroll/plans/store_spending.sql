-- Visits, total and mean per registered store over completed receipts with a positive total.
SELECT r.id AS store_id, r.name AS store_name, r.chain AS store_chain, COUNT(*) AS visit_count,
       CAST(SUM(c.total_amount) AS DECIMAL(20,2)) AS total_spent, CAST(AVG(c.total_amount) AS DOUBLE) AS avg_spending
FROM core_receipts c JOIN store_registry r ON r.id = c.store_id
WHERE c.status = 'completed' AND c.total_amount > 0
GROUP BY r.id, r.name, r.chain
