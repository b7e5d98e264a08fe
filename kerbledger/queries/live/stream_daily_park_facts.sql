SELECT
    transaction_date, park_code AS park_id, park AS park_name,
    sum(cents) / 100 AS total_revenue,
    count(*) AS total_transactions,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100
        AS avg_transaction_value,
    avg(total_duration_in_mins) AS avg_duration_minutes,
    avg(paid_duration_in_mins) AS avg_paid_duration_minutes,
    count(*) FILTER (payment_mean = 'Coins') AS coins_transactions,
    count(*) FILTER (payment_mean = 'Card') AS card_transactions
FROM new_payments
GROUP BY ALL
