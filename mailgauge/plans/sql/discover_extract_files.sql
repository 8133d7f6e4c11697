SELECT file_name AS object_name, size_bytes, updated_at, file_name NOT LIKE '%/%' AS top_level, is_new
FROM stored_files
