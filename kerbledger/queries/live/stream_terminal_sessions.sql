WITH marked AS (
    SELECT *, paid_at - lag(paid_at) OVER (PARTITION BY park_code, terminal_code ORDER BY paid_at)
        >= INTERVAL 30 MINUTE AS opens
    FROM new_payments
),
numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY park_code, terminal_code ORDER BY paid_at)
            AS number
    FROM marked
)
SELECT park_code, terminal_code AS meter_code, min(paid_at) AS session_start,
    max(paid_at) AS last_payment_at, count(*) AS transactions,
    coalesce(sum(cents), 0) / 100 AS revenue
FROM numbered
GROUP BY park_code, terminal_code, number
