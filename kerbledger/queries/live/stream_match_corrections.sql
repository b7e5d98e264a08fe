SELECT DISTINCT
    system_id, park_code, terminal_code, o.received_at AS original_at, r.received_at AS resent_at,
    o.cents / 100 AS original_amount, r.cents / 100 AS resent_amount,
    (r.cents - o.cents) / 100 AS adjustment
FROM silver AS o JOIN all_rows AS r USING (system_id, park_code, terminal_code)
WHERE r.source = 'resent_exports'
    AND r.received_at > o.received_at AND r.received_at <= o.received_at + INTERVAL 14 DAY
