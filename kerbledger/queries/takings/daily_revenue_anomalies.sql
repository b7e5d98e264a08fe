WITH days AS (
    SELECT park_code, transaction_date, coalesce(sum(cents), 0)::DOUBLE AS total
    FROM dated_payments
    GROUP BY ALL
),
compared AS (
    SELECT *, median(total) OVER peers AS usual, mad(total) OVER peers AS spread
    FROM days
    WINDOW peers AS (PARTITION BY park_code, isodow(transaction_date))
)
SELECT
    park_code, transaction_date, total / 100 AS revenue, usual / 100 AS usual_revenue,
    spread / 100 AS usual_deviation,
    CASE
        WHEN spread > 0 AND total > usual + 5 * spread THEN 'high'
        WHEN spread > 0 AND total < usual - 5 * spread THEN 'low'
        ELSE 'normal'
    END AS verdict
FROM compared
