-- Product pairs of at least two baskets, a basket being a completed receipt with a named line.
WITH baskets AS (
    SELECT DISTINCT i.receipt_id AS basket, lower(trim(i.product_name)) AS item
    FROM core_receipt_items i JOIN core_receipts c ON c.id = i.receipt_id
    WHERE c.status = 'completed' AND trim(i.product_name) <> ''
),
held AS (SELECT item, COUNT(*) AS n FROM baskets GROUP BY item),
every AS (SELECT COUNT(DISTINCT basket)::DOUBLE AS n FROM baskets),
pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS n
    FROM baskets a JOIN baskets b ON a.basket = b.basket AND a.item < b.item
    GROUP BY ALL HAVING COUNT(*) >= 2
)
SELECT item_a, item_b, p.n AS receipts_together, p.n / e.n AS support, p.n / a.n AS confidence_a_to_b, p.n / b.n AS confidence_b_to_a,
       (p.n / e.n) / ((a.n / e.n) * (b.n / e.n)) AS lift
FROM pairs p JOIN held a ON a.item = item_a JOIN held b ON b.item = item_b, every e
