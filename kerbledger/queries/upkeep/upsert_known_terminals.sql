WITH candidates AS (
    SELECT park_code AS park_id, terminal_code AS terminal_id, terminal_description, address,
        zone_desc AS zone_name, circuit_desc AS circuit_type, paid_at AS last_seen
    FROM new_payments
    UNION ALL
    SELECT park_id, terminal_id, nullif(terminal_description, ''), nullif(address, ''),
        nullif(zone_name, ''), nullif(circuit_type, ''), NULL
    FROM known_terminals
)
SELECT *, CASE
    WHEN last_seen IS NULL THEN 'retained'
    WHEN count(*) FILTER (last_seen IS NULL) OVER terminal = 0 THEN 'inserted'
    WHEN count(*) FILTER (last_seen IS NULL) OVER terminal = 1
        AND count(*) FILTER (last_seen IS NULL) OVER alike = 1 THEN 'unchanged'
    ELSE 'updated'
END AS "action"
FROM candidates
WINDOW terminal AS (PARTITION BY park_id, terminal_id),
    alike AS (
        PARTITION BY park_id, terminal_id, terminal_description, address, zone_name, circuit_type
    )
QUALIFY row_number() OVER (
    PARTITION BY park_id, terminal_id
    ORDER BY last_seen DESC NULLS LAST, terminal_description DESC NULLS LAST,
        address DESC NULLS LAST, zone_name DESC NULLS LAST, circuit_type DESC NULLS LAST
) = 1
