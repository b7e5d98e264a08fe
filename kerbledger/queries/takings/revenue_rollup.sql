SELECT
    (4 - bit_count(grouping(month_start, park_code, zone_desc, circuit_desc)))::INTEGER AS depth,
    month_start, park_code, zone_desc, circuit_desc, count(*) AS transactions,
    coalesce(sum(cents), 0) / 100 AS revenue,
    count(DISTINCT (park_code, terminal_code)) AS terminals
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM dated_payments)
GROUP BY ROLLUP (month_start, park_code, zone_desc, circuit_desc)
HAVING count(*) > 0
