SELECT
    week_start,
    park,
    count(*) AS transactions,
    coalesce(sum(cents), 0) / 100 AS revenue,
    count(*) FILTER (late) AS late_transactions,
    coalesce(sum(cents) FILTER (late), 0) / 100 AS late_revenue,
    count(*) - count(received_at) AS unknown_arrival,
    max(received_at) AS complete_at
FROM (SELECT *, received_at > week_start + INTERVAL '7 days 8 hours' AS late FROM silver)
WHERE paid_at IS NOT NULL
GROUP BY week_start, park
