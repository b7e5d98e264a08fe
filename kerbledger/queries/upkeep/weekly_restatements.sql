WITH winners AS (
    SELECT *
    FROM all_rows
    WHERE source = 'resent_exports' AND has_ids AND NOT negative AND NOT overpaid
    -- Versions that tie on the first three are told apart by the rest of the row.
    QUALIFY row_number() OVER (
        PARTITION BY system_id, park_code, terminal_code
        ORDER BY received_at DESC, amount DESC, payment_mean DESC, origin DESC, server_time DESC,
            terminal_date DESC, total_duration DESC, paid_duration DESC,
            total_duration_in_mins DESC, paid_duration_in_mins DESC, printed_id DESC,
            zone_desc DESC, circuit_desc DESC, park DESC
    ) = 1
),
known AS (
    SELECT system_id, park_code, terminal_code, coalesce(max(received_at), '-infinity') AS stored_at
    FROM payments
    GROUP BY ALL
),
changes AS (
    SELECT *
    FROM winners LEFT JOIN known USING (system_id, park_code, terminal_code)
    WHERE stored_at IS NULL OR received_at > stored_at
),
moves AS (
    SELECT week_start, park, cents, 1 AS direction FROM changes
    UNION ALL
    SELECT week_start, park, cents, -1
    FROM silver SEMI JOIN changes USING (system_id, park_code, terminal_code)
)
SELECT
    week_start, park,
    count(*) FILTER (direction = 1) AS added_rows,
    count(*) FILTER (direction = -1) AS removed_rows,
    coalesce(sum(direction * cents), 0) / 100 AS revenue_change
FROM moves
WHERE week_start IS NOT NULL
GROUP BY ALL
