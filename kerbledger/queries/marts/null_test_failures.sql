SELECT column_name, system_id, park_code, terminal_code,
    nullif(server_time, '') AS server_time, nullif(terminal_date, '') AS terminal_date
FROM (
    SELECT 'terminal_timestamp' AS column_name, * FROM payments WHERE paid_at IS NULL
    UNION ALL
    SELECT 'amount', * FROM payments WHERE cents IS NULL
)
