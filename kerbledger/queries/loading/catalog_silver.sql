WITH cells AS (
    SELECT column_name, nullif(cell, '') AS cell, true AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
positions AS (
    SELECT (row_number() OVER ())::INTEGER AS position, column_name
    FROM (DESCRIBE SELECT * FROM silver_transactions)
)
SELECT
    position,
    column_name,
    CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN column_name = 'amount' THEN 'double'
        WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, integer_text))
            = count(cell) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, number_text)) THEN 'double'
        ELSE 'string'
    END AS data_type,
    count(present) AS row_count,
    count(present) - count(cell) AS null_count
FROM positions LEFT JOIN cells USING (column_name), patterns
GROUP BY position, column_name
