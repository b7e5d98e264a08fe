WITH minutes AS (
    SELECT park_code, terminal_code, paid_at, max([address, zone_desc, circuit_desc]) AS site,
        count(*) AS n
    FROM dated_payments
    WHERE address IS NOT NULL AND zone_desc IS NOT NULL AND circuit_desc IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY park_code, terminal_code ORDER BY paid_at)
        - row_number() OVER (PARTITION BY park_code, terminal_code, site ORDER BY paid_at) AS island
    FROM minutes
),
runs AS (
    SELECT park_code, terminal_code, site, min(paid_at) AS valid_from,
        sum(n)::BIGINT AS transactions
    FROM islands
    GROUP BY park_code, terminal_code, site, island
)
SELECT
    park_code, terminal_code, (row_number() OVER in_time)::INTEGER AS "version", site[1] AS address,
    site[2] AS zone_desc, site[3] AS circuit_desc, valid_from,
    lead(valid_from) OVER in_time AS valid_to, transactions
FROM runs
WINDOW in_time AS (PARTITION BY park_code, terminal_code ORDER BY valid_from)
