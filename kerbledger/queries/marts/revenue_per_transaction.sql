SELECT
    park_code AS park_id,
    zone_desc AS zone_name,
    sum(cents) / 100 AS total_revenue,
    count(*) AS total_transactions,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100
        AS avg_transaction_value
FROM payments
GROUP BY ALL
