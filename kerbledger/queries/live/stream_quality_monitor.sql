SELECT
    park_code,
    received_at::DATE AS arrival_date,
    count(*) AS row_count,
    count(*) FILTER (NOT has_ids) AS missing_id,
    count(*) - count(paid_at) AS bad_time,
    count(*) - count(amount) AS bad_amount,
    count(*) FILTER (negative) AS negative_value,
    count(*) FILTER (overpaid) AS paid_exceeds_total,
    count(*) FILTER (upper(payment_mean) NOT IN ('COINS', 'CARD')) AS unknown_method,
    count(*) FILTER (received_at > paid_at + INTERVAL 24 HOUR) AS late,
    bool_or(negative OR overpaid) AS alert
FROM all_rows
WHERE source <> 'silver_transactions'
GROUP BY ALL
