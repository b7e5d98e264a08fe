-- The other tests cannot fail: models hold only rows with ids, and two facts only dated ones.
WITH staged AS (
    SELECT 'stage_transactions' AS model, system_id, park_code AS park_id,
        terminal_code AS terminal_id, paid_at AS terminal_timestamp, payment_mean AS payment_method,
        park AS park_name, terminal_description, address, zone_desc AS zone_name,
        circuit_desc AS circuit_type, cents
    FROM payments
),
parks AS (SELECT DISTINCT 'dim_parks' AS model, park_id, park_name FROM staged),
terminals AS (
    SELECT DISTINCT 'dim_terminals' AS model, park_id, terminal_id, terminal_description, address,
        zone_name, circuit_type
    FROM staged
),
method_days AS (
    SELECT DISTINCT 'fact_daily_payment' AS model, transaction_date, payment_mean AS payment_method
    FROM payments
    WHERE payment_mean IS NOT NULL
),
offenders AS (
    SELECT *, ['terminal_timestamp', 'not_null'] AS test FROM staged
    WHERE terminal_timestamp IS NULL
    UNION ALL BY NAME
    SELECT *, ['amount', 'not_null'] AS test FROM staged WHERE cents IS NULL
    UNION ALL BY NAME
    SELECT *, ['system_id', 'unique', system_id::VARCHAR] AS test FROM staged
    QUALIFY count(*) OVER (PARTITION BY system_id) > 1
    UNION ALL BY NAME
    SELECT *, ['park_name', 'not_null'] AS test FROM parks WHERE park_name IS NULL
    UNION ALL BY NAME
    SELECT *, ['park_id', 'unique', park_id::VARCHAR] AS test FROM parks
    QUALIFY count(*) OVER (PARTITION BY park_id) > 1
    UNION ALL BY NAME
    SELECT *, ['terminal_description', 'not_null'] AS test FROM terminals
    WHERE terminal_description IS NULL
    UNION ALL BY NAME
    SELECT *, ['terminal_pk', 'unique', terminal_id || '-' || park_id] AS test FROM terminals
    QUALIFY count(*) OVER (PARTITION BY terminal_id, park_id) > 1
    UNION ALL BY NAME
    SELECT *, ['transaction_date', 'not_null'] AS test FROM method_days
    WHERE transaction_date IS NULL
    UNION ALL BY NAME
    SELECT *, ['payment_method', 'accepted_values', payment_method] AS test FROM method_days
    WHERE payment_method NOT IN ('Coins', 'Card')
)
SELECT model, test[1] AS column_name, test[2] AS test_name, test[3] AS failing_value, system_id,
    park_id, terminal_id, terminal_timestamp, transaction_date, payment_method, park_name,
    terminal_description, address, zone_name, circuit_type
FROM offenders
