SELECT
    system_id,
    count(*) AS row_count,
    count(DISTINCT (park_code, terminal_code)) AS terminals,
    CASE
        WHEN terminals > 1 OR count(DISTINCT paid_at) > 1 THEN 'collision'
        WHEN count(DISTINCT cents) > 1 THEN 'changed'
        ELSE 'copy'
    END AS kind,
    sum(cents) / 100 AS total_amount,
    max(cents) / 100 AS largest_amount
FROM payments
GROUP BY system_id
HAVING count(*) > 1
