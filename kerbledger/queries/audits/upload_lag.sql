WITH days AS (
    SELECT park_code, transaction_date, count(*) AS n,
        list_sort(list(date_diff('minute', paid_at, received_at))) AS lags
    FROM dated_payments
    WHERE received_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    park_code, transaction_date, n AS transactions,
    lags[(n + 1) // 2] AS median_lag, lags[(95 * n + 99) // 100] AS p95_lag, lags[n] AS max_lag,
    len(list_filter(lags, lambda m: m < 0)) AS negative_lags,
    len(list_filter(lags, lambda m: m > 1440)) AS over_one_day
FROM days
