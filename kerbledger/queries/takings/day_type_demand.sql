SELECT
    park_code, circuit_desc, if(isodow(transaction_date) > 5, 'Weekend', 'Weekday') AS day_type,
    count(*) AS transactions, coalesce(sum(cents), 0) / 100 AS revenue,
    count(DISTINCT (terminal_code, transaction_date)) AS terminal_days,
    revenue / terminal_days AS revenue_per_terminal_day,
    avg(paid_duration_in_mins) AS avg_paid_minutes
FROM dated_payments
GROUP BY park_code, circuit_desc, day_type
