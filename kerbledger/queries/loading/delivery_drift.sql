WITH binned AS (
    SELECT
        park_code,
        source = 'meter_exports' AS is_new,
        unnest(['method', 'hour', 'amount']) AS feature,
        unnest([
            CASE upper(payment_mean) WHEN 'CARD' THEN 1 WHEN 'COINS' THEN 2 ELSE 3 END,
            hour(paid_at),
            CASE WHEN cents < 0 THEN 0 WHEN cents >= 2000 THEN 20 ELSE cents // 100 END
        ]) AS bin
    FROM all_rows
    WHERE has_ids AND source <> 'resent_exports'
),
shares AS (
    SELECT
        park_code, feature,
        count(*) FILTER (NOT is_new) AS old_count,
        count(*) FILTER (is_new) AS new_count,
        (old_count + 0.5) / (sum(old_count) OVER park + 0.5 * count(*) OVER park) AS old_share,
        (new_count + 0.5) / (sum(new_count) OVER park + 0.5 * count(*) OVER park) AS new_share
    FROM binned
    GROUP BY park_code, feature, bin
    WINDOW park AS (PARTITION BY park_code, feature)
)
SELECT park_code, feature, sum(old_count)::BIGINT AS old_rows, sum(new_count)::BIGINT AS new_rows,
    sum((new_share - old_share) * ln(new_share / old_share)) AS stability_index
FROM shares
GROUP BY park_code, feature
HAVING old_rows > 0 AND new_rows > 0
