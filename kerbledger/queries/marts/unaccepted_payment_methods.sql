SELECT payment_mean, count(*) AS transactions, count(DISTINCT park_code) AS parks,
    sum(cents) / 100 AS revenue, min(transaction_date) AS first_date,
    max(transaction_date) AS last_date
FROM payments
WHERE payment_mean NOT IN ('Coins', 'Card')
GROUP BY payment_mean
