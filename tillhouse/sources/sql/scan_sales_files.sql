SELECT folder, file_name, is_fallback,
       row_number() OVER (PARTITION BY folder ORDER BY file_name)::INT AS load_order,
       strlen(file_text) AS size_bytes
FROM {{sources/chosen_files}}
