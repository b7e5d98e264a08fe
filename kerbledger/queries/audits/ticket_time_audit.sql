WITH faults AS (
    SELECT
        park_code, terminal_code,
        paid_at IS NULL OR received_at IS NULL OR ends_at IS NULL AS unreadable,
        paid_at > received_at AS ahead,
        received_at > paid_at + INTERVAL 30 DAY AS behind,
        ends_at <= paid_at AS early,
        abs(date_diff('minute', paid_at, ends_at) - total_duration_in_mins) > 1 AS mismatch
    FROM payments
)
SELECT
    park_code, terminal_code, count(*) AS transactions,
    count(*) FILTER (unreadable) AS unreadable_time,
    count(*) FILTER (ahead) AS clock_ahead,
    count(*) FILTER (behind) AS clock_behind,
    count(*) FILTER (early) AS ends_too_early,
    count(*) FILTER (mismatch) AS length_mismatch,
    count(*) FILTER (unreadable OR ahead OR behind OR early OR mismatch) AS faulty_rows
FROM faults
GROUP BY ALL
