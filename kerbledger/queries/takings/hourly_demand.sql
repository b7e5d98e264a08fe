WITH slots AS (
    SELECT park_code, d::INTEGER AS day_of_week, h::INTEGER AS hour_of_day
    FROM (SELECT DISTINCT park_code FROM dated_payments), range(1, 8) AS ds (d), range(24) AS hs (h)
)
SELECT
    s.*, count(system_id) AS transactions, coalesce(sum(cents), 0) / 100 AS revenue,
    count(*) FILTER (payment_mean = 'Card') AS card_transactions,
    count(*) FILTER (payment_mean = 'Coins') AS coin_transactions,
    transactions / sum(transactions) OVER (PARTITION BY s.park_code) AS park_share
FROM slots AS s
LEFT JOIN dated_payments AS p
    ON p.park_code = s.park_code AND isodow(paid_at) = day_of_week AND hour(paid_at) = hour_of_day
GROUP BY s.park_code, day_of_week, hour_of_day
