WITH tickets AS (
    SELECT DISTINCT park_code, terminal_code, paid_at, printed_id
    FROM silver
    WHERE park_code IS NOT NULL AND terminal_code IS NOT NULL AND paid_at IS NOT NULL
        AND printed_id IS NOT NULL
)
SELECT
    park_code, terminal_code,
    lag(paid_at) OVER in_order AS previous_time,
    lag(printed_id) OVER in_order AS previous_printed_id,
    paid_at AS next_time,
    printed_id AS next_printed_id,
    (((printed_id::HUGEINT - previous_printed_id) % 9000 + 9000) % 9000 - 1)::BIGINT
        AS missing_tickets
FROM tickets
WINDOW in_order AS (PARTITION BY park_code, terminal_code ORDER BY paid_at, printed_id)
QUALIFY missing_tickets BETWEEN 1 AND 99
