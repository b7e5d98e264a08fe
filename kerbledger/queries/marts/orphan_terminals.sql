SELECT
    format('{}-{}', terminal_id, park_id) AS terminal_pk, terminal_id, park_id,
    nullif(terminal_description, '') AS terminal_description, nullif(address, '') AS address,
    nullif(zone_name, '') AS zone_name, nullif(circuit_type, '') AS circuit_type
FROM known_terminals ANTI JOIN known_parks USING (park_id)
