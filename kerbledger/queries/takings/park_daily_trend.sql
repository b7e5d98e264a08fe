WITH calendar AS (
    SELECT
        unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE
        AS transaction_date
    FROM dated_payments
),
days AS (
    SELECT park_code, transaction_date, count(system_id) AS transactions,
        coalesce(sum(cents), 0) AS total
    FROM (SELECT * FROM calendar, (SELECT DISTINCT park_code FROM dated_payments))
    LEFT JOIN dated_payments USING (park_code, transaction_date)
    GROUP BY ALL
)
SELECT
    park_code, transaction_date, transactions, total / 100 AS revenue,
    sum(total)
        OVER (PARTITION BY park_code ORDER BY transaction_date RANGE INTERVAL 6 DAY PRECEDING)
        / 100 AS revenue_7_days,
    sum(total) OVER (PARTITION BY park_code, last_day(transaction_date) ORDER BY transaction_date)
        / 100 AS revenue_month_to_date
FROM days
