SELECT transaction_date, count(*) AS row_count, count(DISTINCT park_code) AS parks,
    sum(cents) / 100 AS revenue, max(received_at) AS last_arrival
FROM silver
GROUP BY transaction_date
