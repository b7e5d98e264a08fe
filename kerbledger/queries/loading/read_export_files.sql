WITH bound AS (
    SELECT file_path, list_transform(bronze_names, lambda n: line[list_position(header, n)]) AS f
    FROM (SELECT file_path, header, unnest(lines) AS line FROM uploads WHERE len(missing) = 0),
        patterns
)
SELECT
    file_path, f[1] AS park_code, f[2] AS park_name, f[3] AS meter_desc, f[4] AS address,
    f[5] AS user_number, f[6] AS end_date, f[7] AS free_duration, f[8] AS currency,
    f[9] AS server_date, f[10] AS meter_date, f[11] AS meter_code, f[12] AS amount,
    f[13] AS payment_mean, f[14] AS total_duration, f[15] AS paid_duration, f[16] AS system_id,
    f[17] AS printed_id, f[18] AS zone_desc, f[19] AS circuit_desc, f[20] AS origin,
    f[21] AS card_trans_id
FROM bound
