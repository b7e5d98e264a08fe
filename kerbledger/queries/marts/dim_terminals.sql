SELECT DISTINCT
    format('{}-{}', terminal_code, park_code) AS terminal_pk, terminal_code AS terminal_id,
    park_code AS park_id, terminal_description, address, zone_desc AS zone_name,
    circuit_desc AS circuit_type, TIMESTAMP '2024-02-05 08:00:00' AS load_timestamp
FROM payments
