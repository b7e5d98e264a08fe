WITH days AS (
    SELECT park_code, zone_desc, transaction_date,
        list_sort(list(60 * cents // paid_duration_in_mins))[(count(*) + 1) // 2] AS price
    FROM dated_payments
    WHERE zone_desc IS NOT NULL AND cents > 0 AND paid_duration_in_mins > 0
    GROUP BY ALL
),
-- The squared error of a split is a constant minus explained / (n1 * n2).
splits AS (
    SELECT
        *, count(*) OVER earlier AS n1, sum(price) OVER earlier AS s1,
        count(*) OVER later AS n2, sum(price) OVER later AS s2,
        s1 * s1 * n2 + s2 * s2 * n1 AS explained
    FROM days
    WINDOW earlier AS (
        PARTITION BY park_code, zone_desc ORDER BY transaction_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    later AS (PARTITION BY park_code, zone_desc ORDER BY transaction_date DESC)
    QUALIFY n1 >= 7 AND n2 >= 7
)
SELECT park_code, zone_desc, n1 + n2 AS priced_days, transaction_date AS change_date,
    s1 / n1 / 100 AS price_before, s2 / n2 / 100 AS price_after
FROM splits AS s
WHERE NOT EXISTS (
    SELECT 1
    FROM splits AS o
    WHERE o.park_code = s.park_code AND o.zone_desc = s.zone_desc
        AND [o.explained * s.n1 * s.n2, -o.n1] > [s.explained * o.n1 * o.n2, -s.n1]
)
