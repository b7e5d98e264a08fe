WITH dimension_rows AS (
    SELECT DISTINCT
        'dim_parks' AS model, park_code::VARCHAR AS "key", ['park_name'] AS names, [park] AS cells
    FROM payments
    UNION ALL
    SELECT DISTINCT
        'dim_terminals', format('{}-{}', terminal_code, park_code),
        ['terminal_description', 'address', 'zone_name', 'circuit_type'],
        [terminal_description, address, zone_desc, circuit_desc]
    FROM payments
),
attributes AS (
    SELECT model, "key", place, names[place] AS name, count(*) AS row_count,
        count(cells[place]) AS filled, count(DISTINCT cells[place]) AS spellings
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM dimension_rows)
    GROUP BY ALL
)
SELECT
    model, "key", row_count,
    string_agg(name, ',' ORDER BY place) FILTER (spellings > 1) AS conflicting,
    string_agg(name, ',' ORDER BY place) FILTER (filled NOT IN (0, row_count)) AS incomplete
FROM attributes
WHERE row_count > 1
GROUP BY ALL
