WITH gaps AS (
    SELECT *, concat_ws(
        ',',
        CASE WHEN address IS NULL THEN 'address' END,
        CASE WHEN zone_desc IS NULL THEN 'zone_desc' END,
        CASE WHEN circuit_desc IS NULL THEN 'circuit_desc' END
    ) AS missing
    FROM dated_payments
),
minutes AS (
    SELECT
        park_code, terminal_code, paid_at, max([address, zone_desc, circuit_desc]) AS site,
        lag(site) OVER (PARTITION BY park_code, terminal_code ORDER BY paid_at) AS site_before
    FROM gaps
    WHERE missing = ''
    GROUP BY park_code, terminal_code, paid_at
),
versions AS (
    SELECT *, count(*) FILTER (site IS DISTINCT FROM site_before) OVER (
        PARTITION BY park_code, terminal_code ORDER BY paid_at
    ) AS number
    FROM minutes
)
SELECT
    system_id, park_code, terminal_code, gaps.paid_at, missing, number::INTEGER AS "version",
    coalesce(address, site[1]) AS address,
    coalesce(zone_desc, site[2]) AS zone_desc,
    coalesce(circuit_desc, site[3]) AS circuit_desc
FROM gaps ASOF LEFT JOIN versions USING (park_code, terminal_code, paid_at)
WHERE missing <> ''
