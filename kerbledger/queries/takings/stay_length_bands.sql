SELECT
    park_code,
    user_type,
    CASE
        WHEN paid >= 240 THEN '240_plus' WHEN paid >= 120 THEN 'under_240'
        WHEN paid >= 60 THEN 'under_120' WHEN paid >= 30 THEN 'under_60'
        WHEN paid >= 0 THEN 'under_30' ELSE 'unknown'
    END AS band,
    count(*) AS tickets,
    coalesce(sum(cents), 0) / 100 AS revenue,
    coalesce(sum(free_duration), 0)::BIGINT AS free_minutes,
    60 * sum(cents) FILTER (paid > 0) / 100 / sum(paid) FILTER (paid > 0 AND cents IS NOT NULL)
        AS revenue_per_paid_hour
FROM (SELECT *, paid_duration_in_mins AS paid FROM payments)
GROUP BY ALL
