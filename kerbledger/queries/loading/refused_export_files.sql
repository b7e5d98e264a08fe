SELECT file_path, array_to_string(missing, ',') AS missing_columns
FROM uploads
WHERE len(missing) > 0
