SELECT
    transaction_date,
    payment_mean AS payment_method,
    count(*) AS transaction_count,
    sum(cents) / 100 AS total_amount,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100
        AS avg_amount,
    avg(total_duration_in_mins) AS avg_duration_minutes
FROM payments
WHERE payment_mean IS NOT NULL
GROUP BY ALL
