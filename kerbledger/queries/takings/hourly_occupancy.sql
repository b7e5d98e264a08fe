WITH spread AS (
    SELECT park_code, zone_desc, paid_at, ends_at,
        unnest(range(date_trunc('hour', paid_at), ends_at, INTERVAL 1 HOUR)) AS hour_start
    FROM dated_payments
    WHERE ends_at > paid_at AND ends_at <= paid_at + INTERVAL 7 DAY
)
SELECT
    park_code, zone_desc, hour_start, count(*) AS tickets,
    count(*) FILTER (paid_at >= hour_start) AS arrivals,
    sum(date_diff(
        'minute', greatest(paid_at, hour_start), least(ends_at, hour_start + INTERVAL 1 HOUR)
    ))::BIGINT AS occupied_minutes,
    occupied_minutes / 60 AS avg_vehicles
FROM spread
GROUP BY park_code, zone_desc, hour_start
