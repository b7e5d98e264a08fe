WITH flagged AS (
    SELECT *, payment_mean IS NOT DISTINCT FROM 'Card' AS card, EXISTS (
        SELECT 1 FROM dated_payments AS o
        WHERE o.banking_id = p.banking_id AND o.system_id <> p.system_id
    ) AS shared
    FROM dated_payments AS p
)
SELECT
    park_code, transaction_date,
    count(*) FILTER (card) AS card_transactions,
    coalesce(sum(cents) FILTER (card), 0) / 100 AS card_revenue,
    count(*) FILTER (card AND banking_id IS NULL) AS unreferenced_transactions,
    coalesce(sum(cents) FILTER (card AND banking_id IS NULL), 0) / 100 AS unreferenced_revenue,
    count(*) FILTER (card AND shared) AS shared_transactions,
    coalesce(sum(cents) FILTER (card AND shared), 0) / 100 AS shared_revenue,
    count(banking_id) FILTER (NOT card) AS stray_references
FROM flagged
GROUP BY ALL
