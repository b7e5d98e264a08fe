SELECT
    system_id, park_code, terminal_code, received_at AS server_timestamp,
    paid_at AS terminal_timestamp, cents / 100 AS amount, payment_mean,
    count(*) OVER payment AS copies,
    (coalesce(sum(cents) OVER payment, 0) - coalesce(cents, 0)) / 100 AS dropped_amount
FROM payments
WINDOW payment AS (PARTITION BY system_id, park_code, terminal_code)
QUALIFY row_number() OVER (
    PARTITION BY system_id, park_code, terminal_code
    ORDER BY received_at DESC NULLS LAST, cents DESC NULLS LAST, paid_at DESC NULLS LAST,
        payment_mean DESC NULLS LAST
) = 1
