SELECT
    payment_mean AS payment_method, nullif(origin, '') AS transaction_origin,
    received_at AS server_timestamp, paid_at AS terminal_timestamp, terminal_code AS terminal_id,
    (cents * 0.01)::DECIMAL(10, 2) AS amount,
    TRY_CAST(total_duration_in_mins AS INTEGER) AS total_duration_minutes,
    TRY_CAST(paid_duration_in_mins AS INTEGER) AS paid_duration_minutes,
    system_id, printed_id, zone_desc AS zone_name, circuit_desc AS circuit_type,
    park_code AS park_id, park AS park_name, terminal_description,
    nullif("type", '') AS transaction_type, address, user_type, ends_at AS end_timestamp,
    free_duration AS free_duration_mins, nullif(currency, '') AS currency, banking_id,
    nullif(product_name, '') AS product_name, nullif(user_name, '') AS user_name
FROM payments
