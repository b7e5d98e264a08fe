WITH named AS (
    SELECT header, lines, unnest(list_distinct(header)) AS column_name FROM uploads
),
per_file AS (
    SELECT
        column_name,
        list_contains(bronze_names, column_name) AS required,
        list_position(header, column_name) AS place,
        list_filter(list_transform(lines, lambda line: line[place]), lambda v: v IS NOT NULL)
            AS filled,
        list_filter(filled, lambda v: regexp_full_match(v, number_text)) AS numbers,
        list_filter(
            numbers, lambda v: v NOT LIKE '%.%' AND TRY_CAST(trim(v) AS BIGINT) IS NOT NULL
        ) AS integers
    FROM named, patterns
)
SELECT
    column_name,
    required,
    count(*) AS files,
    count(DISTINCT place) AS positions,
    sum(len(filled))::BIGINT AS filled_values,
    sum(len(numbers))::BIGINT AS number_values,
    sum(len(integers))::BIGINT AS integer_values,
    CASE
        WHEN filled_values = 0 THEN 'string'
        WHEN integer_values = filled_values THEN 'bigint'
        WHEN number_values = filled_values THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM per_file
GROUP BY column_name, required
