SELECT * EXCLUDE (source, negative, overpaid, amount_text)
FROM standardized
WHERE NOT negative AND NOT overpaid
