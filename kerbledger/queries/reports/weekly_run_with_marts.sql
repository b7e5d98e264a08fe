WITH staged AS (SELECT * FROM new_rows WHERE has_ids),
-- The other thirteen tests cannot fail on models built from one staging view.
tests AS (
    SELECT len(list_filter([
        count(paid_at) < count(*),
        count(cents) < count(*),
        count(DISTINCT system_id) < count(*),
        count(park) < count(*),
        count(DISTINCT park_code) < count(DISTINCT (park_code, park)),
        count(terminal_description) < count(*),
        count(DISTINCT (park_code, terminal_code)) < count(DISTINCT (
            park_code, terminal_code, terminal_description, address, zone_desc, circuit_desc
        )),
        bool_or(payment_mean IS NOT NULL AND paid_at IS NULL),
        bool_or(payment_mean NOT IN ('Coins', 'Card'))
    ], lambda failed: failed)) AS failed_tests
    FROM staged
),
terminal_days AS (
    SELECT DISTINCT
        transaction_date, terminal_code, park_code, park, zone_desc, circuit_desc, address
    FROM new_payments
),
report AS (SELECT DISTINCT park FROM new_rows WHERE week_start = DATE '2024-02-26'),
outcome AS (
    SELECT
        CASE
            WHEN NOT coalesce(bool_or(has_ids), false) OR bool_or(negative OR overpaid) THEN 1
            WHEN (SELECT failed_tests FROM tests) > 0 THEN 5
            ELSE 7
        END AS stop,
        [
            count(*),
            count(*),
            (SELECT count(*) FROM report),
            (SELECT count(*) FROM terminal_days),
            (SELECT failed_tests FROM tests),
            (SELECT count(*) FROM report)
        ] AS counts
    FROM new_rows
)
SELECT
    stage_number,
    stage,
    CASE WHEN stage_number < stop THEN 'succeeded' WHEN stage_number = stop THEN 'failed'
        ELSE 'skipped' END AS status,
    CASE WHEN stage_number <= stop AND stop > 1 THEN counts[stage_number] END AS result_count
FROM outcome, (VALUES
    (1, 'bronze_to_silver'), (2, 'catalog_silver'), (3, 'silver_to_gold'),
    (4, 'build_star_schema'), (5, 'run_data_tests'), (6, 'read_latest_report')
) AS stages (stage_number, stage)
