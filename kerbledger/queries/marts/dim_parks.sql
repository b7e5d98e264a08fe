SELECT DISTINCT park_code AS park_id, park AS park_name,
    TIMESTAMP '2024-02-05 08:00:00' AS load_timestamp
FROM payments
