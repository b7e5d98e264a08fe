WITH spine AS (
    SELECT min(transaction_date)
        + unnest(generate_series(0, max(transaction_date) - min(transaction_date)))::INTEGER AS d
    FROM dated_payments
)
SELECT
    d AS date_id, year(d)::INTEGER AS "year", month(d)::INTEGER AS "month",
    day(d)::INTEGER AS "day",
    isodow(d)::INTEGER AS day_of_week, quarter(d)::INTEGER AS "quarter",
    if(dayname(d) IN ('Saturday', 'Sunday'), 'Weekend', 'Weekday') AS day_type
FROM spine
