SELECT * EXCLUDE (source, negative, overpaid, amount_text)
FROM standardized
WHERE source = 'meter_exports'
