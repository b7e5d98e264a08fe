WITH names AS (
    SELECT
        park_code, park, count(*) AS transactions, coalesce(sum(cents), 0) / 100 AS revenue,
        first_value(park) OVER (
            PARTITION BY park_code ORDER BY park IS NULL, count(*) DESC, park
        ) AS usual_name
    FROM silver
    WHERE park_code IS NOT NULL
    GROUP BY park_code, park
)
SELECT
    park_code, park, usual_name,
    CASE
        WHEN park IS NULL THEN 'missing'
        WHEN trim(park, ' ') = trim(usual_name, ' ') THEN 'spacing'
        WHEN lower(trim(park, ' ')) = lower(trim(usual_name, ' ')) THEN 'case'
        WHEN nfc_normalize(park) = nfc_normalize(usual_name) THEN 'unicode_form'
        ELSE 'spelling'
    END AS difference,
    transactions, revenue
FROM names
WHERE park IS DISTINCT FROM usual_name
