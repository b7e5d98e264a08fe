WITH parks AS (SELECT DISTINCT park_code, park FROM payments),
terminals AS (
    SELECT DISTINCT terminal_code || '-' || park_code AS pk, terminal_code, park_code,
        terminal_description, address, zone_desc, circuit_desc
    FROM payments
),
dates AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))
        AS d
    FROM dated_payments
),
method_days AS (
    SELECT DISTINCT transaction_date, payment_mean FROM payments WHERE payment_mean IS NOT NULL
),
cells (model, column_name, cell) AS (
    SELECT 'stage_transactions', unnest(['system_id', 'terminal_timestamp', 'amount']),
        unnest([system_id::VARCHAR, paid_at::VARCHAR, cents::VARCHAR])
    FROM payments
    UNION ALL
    SELECT 'dim_parks', unnest(['park_id', 'park_name']), unnest([park_code::VARCHAR, park])
    FROM parks
    UNION ALL
    SELECT 'dim_terminals',
        unnest(['terminal_pk', 'terminal_id', 'park_id', 'terminal_description']),
        unnest([pk, terminal_code::VARCHAR, park_code::VARCHAR, terminal_description])
    FROM terminals
    UNION ALL
    SELECT 'dim_dates', 'date_id', d::VARCHAR FROM dates
    UNION ALL
    SELECT 'fact_daily_payment', unnest(['transaction_date', 'payment_method']),
        unnest([transaction_date::VARCHAR, payment_mean])
    FROM method_days
    UNION ALL
    SELECT 'fact_daily_park', unnest(['transaction_date', 'park_id']),
        unnest([transaction_date::VARCHAR, park_code::VARCHAR])
    FROM dated_payments
    UNION ALL
    SELECT 'fact_daily_terminal', unnest(['transaction_date', 'terminal_id']),
        unnest([transaction_date::VARCHAR, terminal_code::VARCHAR])
    FROM dated_payments
),
tests AS (
    SELECT model, column_name, unnest(['not_null'] || others) AS test_name
    FROM (VALUES
        ('stage_transactions', 'system_id', ['unique']),
        ('stage_transactions', 'terminal_timestamp', []),
        ('stage_transactions', 'amount', []),
        ('dim_parks', 'park_id', ['unique']),
        ('dim_parks', 'park_name', []),
        ('dim_terminals', 'terminal_pk', ['unique']),
        ('dim_terminals', 'terminal_id', []),
        ('dim_terminals', 'park_id', ['relationships']),
        ('dim_terminals', 'terminal_description', []),
        ('dim_dates', 'date_id', ['unique']),
        ('fact_daily_payment', 'transaction_date', []),
        ('fact_daily_payment', 'payment_method', ['accepted_values']),
        ('fact_daily_park', 'transaction_date', []),
        ('fact_daily_park', 'park_id', []),
        ('fact_daily_terminal', 'transaction_date', []),
        ('fact_daily_terminal', 'terminal_id', [])
    ) AS declared (model, column_name, others)
),
counted AS (
    SELECT *, count(*) AS n, cell IN (SELECT park_code::VARCHAR FROM parks) AS is_park
    FROM cells
    GROUP BY model, column_name, cell
)
SELECT
    model, column_name, test_name,
    coalesce(sum(CASE test_name
        WHEN 'not_null' THEN if(cell IS NULL, n, 0)
        WHEN 'unique' THEN (cell IS NOT NULL AND n > 1)::INTEGER
        WHEN 'relationships' THEN (NOT is_park)::INTEGER
        ELSE (cell NOT IN ('Coins', 'Card'))::INTEGER
    END), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM tests LEFT JOIN counted USING (model, column_name)
GROUP BY model, column_name, test_name
