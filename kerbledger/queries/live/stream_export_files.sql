SELECT
    sha256(content) AS content_hash,
    first(file_path ORDER BY uploaded_at, file_path) AS first_path,
    min(uploaded_at) AS first_uploaded_at,
    count(*) AS uploads,
    len(missing) = 0 AS accepted,
    if(len(missing) = 0, len(lines), 0) AS loaded_rows
FROM uploads
GROUP BY ALL
