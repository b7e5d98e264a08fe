WITH towns AS (
    SELECT
        regexp_replace(park, '^IRL_', '') AS town,
        ('0x' || left(md5(town), 4))::INTEGER % 9000 + 1000 AS stable_code,
        park_code
    FROM new_rows
)
SELECT town, stable_code, count(*) OVER (PARTITION BY stable_code) AS towns_sharing,
    min(park_code) AS recorded_code, count(*) AS transactions
FROM towns
WHERE town <> ''
GROUP BY town, stable_code
