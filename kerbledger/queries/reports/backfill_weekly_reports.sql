SELECT
    week_start,
    strftime(week_start, 'week_%d%m%Y') || strftime(week_start + 6, '_%d%m%Y/') AS folder_name,
    park,
    sum(cents) / 100 AS total_revenue,
    count(terminal_code) AS total_transactions,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100
        AS avg_transaction_value,
    round(avg(paid_duration_in_mins)) AS avg_paid_duration_mins,
    count(*) FILTER (payment_mean = 'Card') AS card_transactions,
    count(*) FILTER (payment_mean = 'Coins') AS coin_transactions
FROM silver
WHERE transaction_date < DATE '2024-02-05'
GROUP BY week_start, park
