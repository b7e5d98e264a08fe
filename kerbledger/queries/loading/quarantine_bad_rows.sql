WITH judged AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN NOT has_ids THEN 'missing_id' END,
        CASE WHEN paid_at IS NULL THEN 'bad_time' END,
        CASE WHEN amount IS NULL THEN 'bad_amount' END,
        CASE WHEN negative THEN 'negative_value' END,
        CASE WHEN overpaid THEN 'paid_exceeds_total' END
    ), '') AS reasons
    FROM all_rows
    WHERE source = 'resent_exports'
)
SELECT system_id, park_code, terminal_code AS meter_code, terminal_date AS meter_date,
    amount_text AS amount, if(reasons IS NULL, 'silver', 'quarantine') AS destination, reasons
FROM judged
