SELECT
    park_code AS park_id,
    terminal_code AS terminal_id,
    count(*) FILTER (payment_mean = 'Card') AS card_transactions,
    count(*) FILTER (payment_mean = 'Coins') AS coins_transactions
FROM payments
GROUP BY ALL
