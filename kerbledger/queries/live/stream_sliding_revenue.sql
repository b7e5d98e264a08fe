SELECT
    park_code, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS transactions,
    coalesce(sum(cents), 0) / 100 AS revenue,
    count(*) FILTER (payment_mean = 'Card') AS card_transactions
FROM (
    SELECT *, paid_at - to_minutes(minute(paid_at) % 15 + unnest([0, 15, 30, 45])) AS window_start
    FROM new_payments
)
GROUP BY park_code, window_start
