WITH grown AS (
    SELECT transaction_date AS date_day, cents, true AS is_stored FROM dated_payments
    UNION ALL
    SELECT transaction_date, cents, false FROM new_payments
),
spine AS (
    SELECT unnest(generate_series(min(date_day), max(date_day), INTERVAL 1 DAY))::DATE AS date_day,
        min(date_day) FILTER (is_stored) AS first_stored,
        max(date_day) FILTER (is_stored) AS last_stored
    FROM grown
)
SELECT date_day, count(is_stored) AS live_transactions,
    coalesce(sum(cents), 0) / 100 AS live_revenue,
    count(*) FILTER (is_stored) AS stored_transactions,
    coalesce(sum(cents) FILTER (is_stored), 0) / 100 AS stored_revenue,
    coalesce(date_day BETWEEN first_stored AND last_stored, false) AS in_calendar,
    NOT in_calendar OR live_transactions <> stored_transactions AS stale
FROM spine LEFT JOIN grown USING (date_day)
GROUP BY date_day, first_stored, last_stored
