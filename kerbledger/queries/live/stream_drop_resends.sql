-- Among copies that arrive in one batch, the stream reports the earliest server time.
SELECT system_id, park_code, terminal_code AS meter_code, paid_at AS meter_timestamp,
    cents / 100 AS amount, min(received_at) AS server_timestamp
FROM new_payments
GROUP BY ALL
