SELECT file_path, len(names)::INT AS column_count,
       coalesce(array_to_string([n FOR n IN required IF NOT list_contains(names, n)], ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF NOT list_contains(required, n)], ','), '') AS extra_columns,
       list_has_all(names, required) AS is_valid
FROM {{sources/headers}}
