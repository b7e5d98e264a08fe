WITH calendar AS (
    SELECT coalesce(max(transaction_date) - min(transaction_date) + 1, 0) AS days
    FROM dated_payments
)
SELECT 'stage_transactions' AS model, 'view' AS stored_as, count(*) AS row_count,
    count(*) AS transactions, sum(cents) / 100 AS revenue
FROM payments
UNION ALL
SELECT 'date_spine', 'view', days, NULL, NULL FROM calendar
UNION ALL
SELECT 'dim_dates', 'table', days, NULL, NULL FROM calendar
UNION ALL
SELECT 'dim_parks', 'table', count(DISTINCT (park_code, park)), NULL, NULL FROM payments
UNION ALL
SELECT 'dim_terminals', 'table',
    count(DISTINCT (
        park_code, terminal_code, terminal_description, address, zone_desc, circuit_desc
    )),
    NULL, NULL
FROM payments
UNION ALL
SELECT 'fact_daily_payment', 'table', count(DISTINCT (transaction_date, payment_mean)),
    count(*), sum(cents) / 100
FROM payments
WHERE payment_mean IS NOT NULL
UNION ALL
SELECT 'fact_daily_park', 'table', count(DISTINCT (transaction_date, park_code, park)),
    count(*), sum(cents) / 100
FROM dated_payments
UNION ALL
SELECT 'fact_daily_terminal', 'table',
    count(DISTINCT (
        transaction_date, park_code, park, terminal_code, zone_desc, circuit_desc, address
    )),
    count(*), sum(cents) / 100
FROM dated_payments
