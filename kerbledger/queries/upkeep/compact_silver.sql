WITH arrivals AS (
    SELECT transaction_date, count(*) AS n, sum(cents) AS cents
    FROM silver
    GROUP BY transaction_date, date_trunc('week', received_at)
)
SELECT transaction_date, sum(ceil(n / 100000))::BIGINT AS files_before,
    ceil(sum(n) / 100000)::BIGINT AS files_after, sum(n)::BIGINT AS row_count,
    sum(cents) / 100 AS revenue, files_after < files_before AS rewritten
FROM arrivals
GROUP BY transaction_date
