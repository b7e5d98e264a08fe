SELECT
    park_code, week_start,
    (row_number() OVER (
        PARTITION BY park_code, week_start ORDER BY total DESC, terminal_code
    ))::INTEGER AS place,
    terminal_code, total / 100 AS revenue, transactions,
    total / nullif(sum(total) OVER (PARTITION BY park_code, week_start), 0) AS park_share
FROM (
    SELECT park_code, week_start, terminal_code, coalesce(sum(cents), 0) AS total,
        count(*) AS transactions
    FROM dated_payments
    GROUP BY ALL
)
QUALIFY place <= 5
