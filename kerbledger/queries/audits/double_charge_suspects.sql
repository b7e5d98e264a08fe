SELECT
    park_code, terminal_code, paid_at AS charged_at, printed_id, cents / 100 AS amount, system_id,
    lag(printed_id) OVER in_order AS previous_printed_id,
    date_diff('minute', lag(paid_at) OVER in_order, paid_at)::INTEGER AS minutes_apart
FROM (
    SELECT park_code, terminal_code, paid_at, printed_id, cents, min(system_id) AS system_id
    FROM dated_payments
    WHERE payment_mean = 'Card' AND cents > 0 AND printed_id IS NOT NULL
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY park_code, terminal_code, cents ORDER BY paid_at, printed_id)
QUALIFY minutes_apart <= 2
