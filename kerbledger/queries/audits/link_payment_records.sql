WITH RECURSIVE links AS (
    SELECT park_code, a.system_id, b.system_id AS other
    FROM payments AS a JOIN payments AS b USING (park_code, banking_id)
    UNION
    SELECT park_code, a.system_id, b.system_id
    FROM payments AS a JOIN payments AS b USING (park_code, terminal_code, printed_id, paid_at)
),
reachable AS (
    SELECT park_code, system_id, system_id AS reached FROM payments
    UNION
    SELECT r.park_code, r.system_id, l.other
    FROM reachable AS r JOIN links AS l ON l.park_code = r.park_code AND l.system_id = r.reached
)
SELECT park_code, system_id, min(reached) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY ALL
