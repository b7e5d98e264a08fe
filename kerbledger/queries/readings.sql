-- How the values of the tables are read. Each query's statement continues from these names.
WITH raw_deliveries AS (
    SELECT 'meter_exports' AS source, * FROM meter_exports
    UNION ALL BY NAME
    SELECT 'resent_exports' AS source, * FROM resent_exports
),
patterns AS (
    SELECT
        ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *' AS number_text,
        ' *[+-]?[0-9]+ *' AS integer_text,
        ['PARK_CODE', 'PARK_NAME', 'METER_DESC', 'ADDRESS', 'USER_NUMBER', 'END_DATE',
         'FREE_DURATION', 'CURRENCY', 'SERVER_DATE', 'METER_DATE', 'METER_CODE', 'AMOUNT',
         'PAYMENT_MEAN', 'TOTAL_DURATION', 'PAID_DURATION', 'SYSTEM_ID', 'PRINTED_ID',
         'ZONE_DESC', 'CIRCUIT_DESC', 'ORIGIN', 'CARD_TRANS_ID'] AS bronze_names
),
delivery_numbers AS (
    SELECT raw_deliveries.*, list_transform(
        [amount, total_duration, paid_duration, free_duration],
        lambda t: CASE WHEN regexp_full_match(t, number_text) THEN TRY_CAST(trim(t) AS DOUBLE) END
    ) AS numbers
    FROM raw_deliveries, patterns
),
deliveries AS (
    SELECT
        * EXCLUDE (numbers),
        numbers[1] AS euros,
        TRY_CAST(trunc(numbers[2]) AS INTEGER) AS total_seconds,
        TRY_CAST(trunc(numbers[3]) AS INTEGER) AS paid_seconds,
        TRY_CAST(trunc(numbers[4]) AS INTEGER) AS free_minutes,
        coalesce(least(euros, total_seconds, paid_seconds, free_minutes) < 0, false) AS negative,
        coalesce(paid_seconds > total_seconds, false) AS overpaid
    FROM delivery_numbers
),
standardized AS (
    SELECT
        source, negative, overpaid, nullif(amount, '') AS amount_text,
        CASE upper(payment_mean)
            WHEN 'COINS' THEN 'Coins' WHEN 'CARD' THEN 'Card' ELSE nullif(payment_mean, '')
        END AS payment_mean,
        nullif(origin, '') AS origin,
        nullif(server_date, '') AS server_time,
        nullif(meter_date, '') AS terminal_date,
        meter_code AS terminal_code,
        euros AS amount,
        coalesce(total_seconds // 3600 || ' h ' || total_seconds % 3600 // 60 || ' m', '0 h 0 m')
            AS total_duration,
        coalesce(paid_seconds // 3600 || ' h ' || paid_seconds % 3600 // 60 || ' m', '0 h 0 m')
            AS paid_duration,
        floor(total_seconds / 60)::BIGINT AS total_duration_in_mins,
        floor(paid_seconds / 60)::BIGINT AS paid_duration_in_mins,
        system_id,
        printed_id,
        nullif(zone_desc, '') AS zone_desc,
        nullif(circuit_desc, '') AS circuit_desc,
        park_code,
        nullif(park_name, '') AS park,
        nullif(meter_desc, '') AS terminal_description,
        nullif(address, '') AS address,
        '' AS "type",
        user_number AS user_type,
        nullif(end_date, '') AS end_date,
        free_minutes AS free_duration,
        nullif(currency, '') AS currency,
        nullif(card_trans_id, '') AS banking_id,
        '' AS product_name,
        '' AS user_name
    FROM deliveries
),
timed AS NOT MATERIALIZED (
    SELECT *, list_transform(
        [terminal_date, server_time, end_date],
        lambda t: CASE
            WHEN length(t) = 16 AND t NOT LIKE '%/0000 %'
                AND strftime(try_strptime(t, '%d/%m/%Y %H:%M'), '%d/%m/%Y %H:%M') = t
            THEN try_strptime(t, '%d/%m/%Y %H:%M')
        END
    ) AS times
    FROM (
        SELECT 'silver_transactions' AS source, * FROM silver_transactions
        UNION ALL BY NAME
        SELECT * FROM standardized
    )
),
all_rows AS NOT MATERIALIZED (
    SELECT
        * EXCLUDE (times) REPLACE (
            nullif(payment_mean, '') AS payment_mean,
            nullif(zone_desc, '') AS zone_desc,
            nullif(circuit_desc, '') AS circuit_desc,
            nullif(park, '') AS park,
            nullif(terminal_description, '') AS terminal_description,
            nullif(address, '') AS address,
            nullif(banking_id, '') AS banking_id
        ),
        times[1] AS paid_at,
        times[2] AS received_at,
        times[3] AS ends_at,
        times[1]::DATE AS transaction_date,
        date_trunc('week', times[1])::DATE AS week_start,
        (TRY_CAST(amount::VARCHAR AS DECIMAL(10, 2)) * 100)::BIGINT AS cents,
        system_id IS NOT NULL AND park_code IS NOT NULL AND terminal_code IS NOT NULL AS has_ids
    FROM timed
),
silver AS (SELECT * FROM all_rows WHERE source = 'silver_transactions'),
payments AS (SELECT * FROM silver WHERE has_ids),
dated_payments AS (SELECT * FROM payments WHERE paid_at IS NOT NULL),
new_rows AS (SELECT * FROM all_rows WHERE source = 'meter_exports'),
new_payments AS (SELECT * FROM new_rows WHERE has_ids AND paid_at IS NOT NULL),
whole_files AS (
    SELECT 'upload' AS kind, * FROM export_files
    UNION ALL BY NAME
    SELECT 'report' AS kind, store_name, object_key, body AS content FROM report_objects
),
csv_files AS (
    SELECT *, list_transform(
        list_filter(
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
            lambda line: line <> ''
        ),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        )
    ) AS records
    FROM whole_files
),
uploads AS (
    SELECT
        file_path, uploaded_at, content,
        records[1] AS header,
        records[2:] AS lines,
        list_sort(list_filter(
            bronze_names,
            lambda name: len(list_filter(records[1], lambda h: h = name)) IS DISTINCT FROM 1
        )) AS missing
    FROM csv_files, patterns
    WHERE kind = 'upload'
)
