SELECT
    week_start,
    park,
    sum(cents) / 100 AS total_revenue,
    count(terminal_code) AS total_transactions,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100
        AS avg_transaction_value,
    round(avg(paid_duration_in_mins)) AS avg_paid_duration_mins,
    count(*) FILTER (payment_mean = 'Card') AS card_transactions,
    count(*) FILTER (payment_mean = 'Coins') AS coin_transactions
FROM new_rows
WHERE paid_at IS NOT NULL
GROUP BY week_start, park
