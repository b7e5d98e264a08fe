SELECT
    week_start,
    park,
    count(*) AS silver_rows,
    coalesce(sum(cents), 0) / 100 AS silver_revenue,
    count(terminal_code) FILTER (paid_at IS NOT NULL) AS gold_transactions,
    coalesce(sum(cents) FILTER (paid_at IS NOT NULL), 0) / 100 AS gold_revenue,
    count(paid_at) FILTER (has_ids) AS park_fact_transactions,
    coalesce(sum(cents) FILTER (has_ids AND paid_at IS NOT NULL), 0) / 100 AS park_fact_revenue,
    count(payment_mean) FILTER (has_ids) AS payment_fact_transactions,
    coalesce(sum(cents) FILTER (has_ids AND payment_mean IS NOT NULL), 0) / 100
        AS payment_fact_revenue,
    list_unique([
        silver_rows, gold_transactions, park_fact_transactions, payment_fact_transactions
    ]) = 1
        AND list_unique([silver_revenue, gold_revenue, park_fact_revenue, payment_fact_revenue]) = 1
        AS agrees
FROM silver
GROUP BY week_start, park
