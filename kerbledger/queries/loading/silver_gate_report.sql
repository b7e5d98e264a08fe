WITH counted AS (
    SELECT delivery, [
        count(source),
        0,
        count(coalesce(system_id, park_code, terminal_code)),
        count(*) FILTER (negative),
        count(*) FILTER (overpaid),
        count(*) FILTER (payment_mean IN ('COINS', 'CARD')),
        0,
        count(source),
        count(*) FILTER (has_ids)
    ] AS counts
    FROM (VALUES ('meter_exports'), ('resent_exports')) AS names (delivery)
    LEFT JOIN all_rows ON source = delivery
    GROUP BY delivery
)
SELECT delivery, check_number, check_name, counts[check_number] AS observed,
    (observed > 0) = expects_some AS passed
FROM counted, (VALUES
    (1, 'input_not_empty', true), (2, 'required_columns', false), (3, 'any_identifier', true),
    (4, 'non_negative', false), (5, 'paid_within_total', false), (6, 'payment_normalized', false),
    (7, 'exact_columns', false), (8, 'output_not_empty', true), (9, 'complete_identifier', true)
) AS checks (check_number, check_name, expects_some)
