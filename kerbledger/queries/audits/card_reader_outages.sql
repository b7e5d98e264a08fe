WITH cards AS (
    SELECT park_code, terminal_code, paid_at AS last_card_at,
        lead(paid_at) OVER (PARTITION BY park_code, terminal_code ORDER BY paid_at) AS next_card_at
    FROM (
        SELECT DISTINCT park_code, terminal_code, paid_at
        FROM dated_payments
        WHERE payment_mean = 'Card'
    )
)
SELECT cards.*, min(paid_at) AS first_coin_at, max(paid_at) AS last_coin_at,
    count(*) AS coin_transactions, coalesce(sum(cents), 0) / 100 AS coin_revenue
FROM cards JOIN dated_payments USING (park_code, terminal_code)
WHERE payment_mean = 'Coins' AND paid_at > last_card_at
    AND (paid_at < next_card_at OR next_card_at IS NULL)
GROUP BY ALL
HAVING count(*) >= 10
