WITH sound AS (
    SELECT * FROM dated_payments
    WHERE cents IS NOT NULL AND coalesce(payment_mean, 'Card') IN ('Coins', 'Card')
),
kept AS (
    SELECT transaction_date, park_code, terminal_code, cents, payment_mean FROM sound
    QUALIFY row_number() OVER (
        PARTITION BY system_id
        ORDER BY received_at DESC NULLS LAST, cents DESC, paid_at DESC, park_code DESC,
            terminal_code DESC, payment_mean DESC NULLS LAST
    ) = 1
),
parks AS (
    SELECT park_code,
        coalesce(first(park ORDER BY park IS NULL, n DESC, park), 'unknown') AS park_name
    FROM (SELECT park_code, park, count(*) AS n FROM sound GROUP BY ALL)
    GROUP BY park_code
),
cells AS (
    SELECT park_code, terminal_code, unnest([1, 2, 3, 4]) AS place,
        unnest([terminal_description, address, zone_desc, circuit_desc]) AS cell
    FROM sound
),
choices AS (
    SELECT park_code, terminal_code, place,
        coalesce(first(cell ORDER BY cell IS NULL, n DESC, cell), 'unknown') AS choice
    FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
    GROUP BY ALL
),
sites AS (
    SELECT park_code, terminal_code, list(choice ORDER BY place) AS site FROM choices GROUP BY ALL
)
SELECT transaction_date, park_code AS park_id, terminal_code AS terminal_id, park_name,
    site[1] AS terminal_description, site[2] AS address, site[3] AS zone_name,
    site[4] AS circuit_type, count(*) AS total_transactions, sum(cents) / 100 AS total_revenue,
    count(*) FILTER (payment_mean = 'Card') AS card_transactions,
    count(*) FILTER (payment_mean = 'Coins') AS coins_transactions
FROM kept JOIN parks USING (park_code) JOIN sites USING (park_code, terminal_code)
GROUP BY ALL
