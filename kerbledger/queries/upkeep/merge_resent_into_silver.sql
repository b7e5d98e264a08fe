WITH winners AS (
    SELECT *
    FROM all_rows
    WHERE source = 'resent_exports' AND has_ids AND NOT negative AND NOT overpaid
    QUALIFY row_number() OVER (
        PARTITION BY system_id, park_code, terminal_code
        ORDER BY received_at DESC NULLS LAST, amount DESC NULLS LAST, payment_mean DESC NULLS LAST
    ) = 1
),
updates AS (
    SELECT *
    FROM winners AS w SEMI JOIN silver USING (system_id, park_code, terminal_code)
    WHERE received_at IS NOT NULL AND NOT EXISTS (
        SELECT 1
        FROM silver AS s
        WHERE s.system_id = w.system_id AND s.park_code = w.park_code
            AND s.terminal_code = w.terminal_code AND s.received_at >= w.received_at
    )
)
SELECT system_id, park_code, terminal_code, received_at AS server_timestamp,
    CASE WHEN NOT isnan(amount) THEN amount END AS amount, payment_mean, "action"
FROM (
    SELECT *, 'updated' AS "action" FROM updates
    UNION ALL
    SELECT *, 'inserted' FROM winners ANTI JOIN silver USING (system_id, park_code, terminal_code)
    UNION ALL
    SELECT *, 'kept' FROM silver ANTI JOIN updates USING (system_id, park_code, terminal_code)
)
