WITH winners AS (
    SELECT *
    FROM all_rows
    WHERE source = 'resent_exports' AND has_ids AND NOT negative AND NOT overpaid
    QUALIFY row_number() OVER (
        PARTITION BY system_id, park_code, terminal_code
        ORDER BY received_at DESC, amount DESC, payment_mean DESC, origin DESC, server_time DESC,
            terminal_date DESC, total_duration DESC, paid_duration DESC,
            total_duration_in_mins DESC, paid_duration_in_mins DESC, printed_id DESC,
            zone_desc DESC, circuit_desc DESC, park DESC, terminal_description DESC, address DESC
    ) = 1
),
known AS (
    SELECT system_id, park_code, terminal_code, max(received_at) AS stored_at, count(*) AS n
    FROM payments
    GROUP BY ALL
),
changes AS (
    SELECT winners.*
    FROM winners LEFT JOIN known USING (system_id, park_code, terminal_code)
    WHERE n IS NULL OR coalesce(received_at > stored_at, received_at IS NOT NULL)
),
moments AS (
    SELECT *, false AS later FROM silver
    UNION ALL BY NAME
    SELECT *, true AS later
    FROM silver ANTI JOIN changes USING (system_id, park_code, terminal_code)
    UNION ALL BY NAME
    SELECT *, true AS later FROM changes
),
lines (output_name, period_start, later, n, cents) AS (
    SELECT 'fact_daily_payment', transaction_date, later, count(*), sum(cents)
    FROM moments WHERE has_ids AND payment_mean IS NOT NULL
    GROUP BY transaction_date, later, payment_mean
    UNION ALL
    SELECT 'fact_daily_park', transaction_date, later, count(*), sum(cents)
    FROM moments WHERE has_ids AND paid_at IS NOT NULL
    GROUP BY transaction_date, later, park_code, park
    UNION ALL
    SELECT 'fact_daily_terminal', transaction_date, later, count(*), sum(cents)
    FROM moments WHERE has_ids AND paid_at IS NOT NULL
    GROUP BY transaction_date, later, park_code, park, terminal_code, zone_desc, circuit_desc,
        address
    UNION ALL
    SELECT 'weekly_report', week_start, later, count(terminal_code), sum(cents)
    FROM moments WHERE transaction_date < DATE '2024-02-05'
    GROUP BY week_start, later, park
)
SELECT output_name, period_start,
    count(*) FILTER (NOT later) AS rows_before, count(*) FILTER (later) AS rows_after,
    coalesce(sum(n) FILTER (NOT later), 0)::BIGINT AS transactions_before,
    coalesce(sum(n) FILTER (later), 0)::BIGINT AS transactions_after,
    coalesce(sum(cents) FILTER (NOT later), 0) / 100 AS revenue_before,
    coalesce(sum(cents) FILTER (later), 0) / 100 AS revenue_after
FROM lines
GROUP BY output_name, period_start
