WITH minutes AS (
    SELECT park_code, unnest(range(paid_at, ends_at, INTERVAL 1 MINUTE)) AS peak_at
    FROM dated_payments
    WHERE ends_at > paid_at AND ends_at <= paid_at + INTERVAL 7 DAY
)
SELECT park_code, peak_at::DATE AS occupancy_date, count(*) AS peak_tickets, peak_at
FROM minutes
GROUP BY park_code, peak_at
QUALIFY row_number() OVER (
    PARTITION BY park_code, occupancy_date ORDER BY peak_tickets DESC, peak_at
) = 1
