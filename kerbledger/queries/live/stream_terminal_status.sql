SELECT
    park_code,
    terminal_code AS meter_code,
    count(*) AS transactions,
    coalesce(sum(cents), 0) / 100 AS revenue,
    max(paid_at) AS last_payment_at,
    first(cents ORDER BY paid_at DESC, cents DESC NULLS LAST) / 100 AS last_amount,
    max(paid_at) FILTER (payment_mean = 'Card') AS last_card_at,
    max(paid_at) + INTERVAL 48 HOUR < max(max(paid_at)) OVER (PARTITION BY park_code) AS quiet
FROM new_payments
GROUP BY park_code, terminal_code
