WITH cells (model, column_name, cell) AS (
    SELECT 'meter_exports',
        unnest(['system_id', 'park_code', 'meter_code', 'amount', 'card_trans_id', 'zone_desc',
                'user_number']),
        unnest([system_id::VARCHAR, park_code::VARCHAR, meter_code::VARCHAR, amount, card_trans_id,
                zone_desc, user_number::VARCHAR])
    FROM meter_exports
    UNION ALL SELECT 'resent_exports', 'system_id', system_id::VARCHAR FROM resent_exports
    UNION ALL SELECT 'known_terminals', 'address', address FROM known_terminals
    UNION ALL SELECT 'known_parks', 'park_id', park_id::VARCHAR FROM known_parks
),
counted AS (
    SELECT model, column_name, nullif(cell, '') AS cell, count(*) AS n FROM cells GROUP BY ALL
),
tests (model, column_name, test_name) AS (
    VALUES ('meter_exports', 'system_id', 'not_null'), ('meter_exports', 'park_code', 'not_null'),
        ('meter_exports', 'meter_code', 'not_null'), ('meter_exports', 'amount', 'not_null'),
        ('known_terminals', 'address', 'not_null'), ('meter_exports', 'system_id', 'unique'),
        ('meter_exports', 'card_trans_id', 'unique'), ('known_parks', 'park_id', 'unique'),
        ('meter_exports', 'zone_desc', 'accepted_values'),
        ('meter_exports', 'user_number', 'accepted_values'),
        ('meter_exports', 'park_code', 'relationships'),
        ('resent_exports', 'system_id', 'relationships')
),
allowed (column_name, cell) AS (
    SELECT 'zone_desc', unnest(['Yellow', 'Red', 'Green', 'Orange', 'Blue'])
    UNION SELECT 'user_number', unnest(['1', '2', '3'])
    UNION SELECT 'park_code', park_id::VARCHAR FROM known_parks
    UNION SELECT 'system_id', system_id::VARCHAR FROM silver_transactions
),
failing AS (
    SELECT model, column_name, test_name, counted.cell, n
    FROM tests JOIN counted USING (model, column_name) LEFT JOIN allowed USING (column_name, cell)
    WHERE CASE
        WHEN counted.cell IS NULL THEN test_name = 'not_null'
        WHEN test_name = 'unique' THEN n > 1
        ELSE test_name <> 'not_null' AND allowed.cell IS NULL
    END
)
SELECT model, column_name, test_name, cell AS failing_value, coalesce(n, 0) AS row_count
FROM tests LEFT JOIN failing USING (model, column_name, test_name)
