WITH spells AS (
    SELECT
        park_code, terminal_code, paid_at AS silent_from,
        coalesce(lead(paid_at) OVER in_time, max(paid_at) OVER (PARTITION BY park_code))
            AS silent_until,
        lead(paid_at) OVER in_time IS NULL AS ongoing,
        date_diff('minute', silent_from, silent_until) AS silent_minutes
    FROM (SELECT DISTINCT park_code, terminal_code, paid_at FROM dated_payments)
    WINDOW in_time AS (PARTITION BY park_code, terminal_code ORDER BY paid_at)
    QUALIFY silent_minutes > 72 * 60
)
SELECT s.*, count(p.paid_at) AS park_transactions
FROM spells AS s
LEFT JOIN dated_payments AS p
    ON p.park_code = s.park_code AND p.paid_at > silent_from AND p.paid_at < silent_until
GROUP BY ALL
