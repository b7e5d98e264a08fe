WITH pointers AS (
    SELECT
        store_name,
        max(body) FILTER (object_key = 'weekly_summary/latest_report.json') AS pointer,
        CASE WHEN json_valid(pointer) THEN pointer END AS document,
        CASE WHEN json_type(document, '$.folder_name') = 'VARCHAR'
            THEN nullif(json_extract_string(document, '$.folder_name'), '') END AS folder_name
    FROM report_objects
    GROUP BY store_name
),
followed AS (
    SELECT
        p.store_name,
        folder_name,
        arg_min(records[2:], object_key) FILTER (ends_with(object_key, '.csv')) AS lines,
        CASE
            WHEN pointer IS NULL THEN 'no_pointer'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN folder_name IS NULL THEN 'no_folder_name'
            WHEN count(object_key) = 0 THEN 'empty_folder'
            WHEN lines IS NULL THEN 'no_csv'
            WHEN len(lines) = 0 THEN 'empty_report'
            ELSE 'ok'
        END AS status
    FROM pointers AS p
    LEFT JOIN csv_files AS f
        ON f.store_name = p.store_name AND starts_with(object_key, 'weekly_summary/' || folder_name)
    GROUP BY p.store_name, pointer, document, folder_name
),
numbered AS (
    SELECT store_name, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line
    FROM followed
),
figures AS (
    SELECT
        *,
        list_transform(
            line, lambda t: CASE WHEN regexp_full_match(t, number_text) THEN trim(t)::DOUBLE END
        ) AS numbers,
        list_transform(
            line,
            lambda t: CASE
                WHEN regexp_full_match(t, integer_text) THEN TRY_CAST(trim(t) AS BIGINT)
            END
        ) AS counts
    FROM numbered, patterns
)
SELECT
    store_name, coalesce(line_number, 0)::INTEGER AS line_number, status, folder_name,
    line[1] AS park, numbers[2] AS total_revenue, counts[3] AS total_transactions,
    numbers[4] AS avg_transaction_value, numbers[5] AS avg_paid_duration_mins,
    counts[6] AS card_transactions, counts[7] AS coin_transactions
FROM followed LEFT JOIN figures USING (store_name)
