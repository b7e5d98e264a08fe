WITH ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(total) OVER best_first AS running,
        CASE WHEN sum(total) OVER () > 0 THEN sum(total) OVER () END AS overall
    FROM (
        SELECT park_code, terminal_code, coalesce(sum(cents), 0) AS total FROM payments GROUP BY ALL
    )
    WINDOW best_first AS (ORDER BY total DESC, park_code, terminal_code)
)
SELECT
    park_code, terminal_code, total / 100 AS revenue, place, running / overall AS cumulative_share,
    CASE
        WHEN overall IS NULL THEN NULL
        WHEN 100 * (running - total) < 80 * overall THEN 'A'
        WHEN 100 * (running - total) < 95 * overall THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM ranked
