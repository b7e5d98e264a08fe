SELECT park_code, zone_desc, user_type, count(*) AS tickets, sum(x * y) / sum(x * x) AS hourly_rate,
    pow(sum(x * y), 2) / (sum(x * x) * sum(y * y)) AS fit
FROM (SELECT *, paid_duration_in_mins / 60 AS x, cents / 100 AS y FROM payments)
WHERE x > 0 AND y > 0
GROUP BY ALL
