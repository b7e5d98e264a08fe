WITH weeks AS (
    SELECT park_code, week_start, coalesce(sum(cents), 0) AS total,
        avg((payment_mean = 'Card')::INTEGER) FILTER (payment_mean IN ('Card', 'Coins'))
            AS card_share
    FROM dated_payments
    GROUP BY ALL
)
SELECT
    w.park_code, w.week_start, w.total / 100 AS revenue,
    (rank() OVER (PARTITION BY w.week_start ORDER BY w.total DESC))::INTEGER AS revenue_rank,
    w.card_share, p.total / 100 AS previous_revenue, p.card_share AS previous_card_share,
    (w.total - p.total) / nullif(p.total, 0) AS revenue_change
FROM weeks AS w
LEFT JOIN weeks AS p ON p.park_code = w.park_code AND p.week_start = w.week_start - 7
