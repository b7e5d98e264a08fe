WITH paid AS (
    SELECT park_code, terminal_code, count(*) AS n, sum(cents) AS cents,
        max(paid_at) AS last_payment
    FROM payments
    GROUP BY ALL
),
listed AS (
    SELECT park_id AS park_code, terminal_id AS terminal_code, count(*) AS entries
    FROM known_terminals
    GROUP BY ALL
)
SELECT
    park_code, terminal_code,
    CASE WHEN n IS NULL THEN 'idle' WHEN entries IS NULL THEN 'unlisted' ELSE 'active' END
        AS status,
    coalesce(entries, 0) AS listings, coalesce(n, 0) AS transactions,
    coalesce(cents, 0) / 100 AS revenue, last_payment
FROM paid FULL JOIN listed USING (park_code, terminal_code)
