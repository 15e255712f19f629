-- Each chosen file with its non-empty records, each a list of unquoted fields.
WITH split AS (
    SELECT file_path, file_name,
           regexp_extract_all(
               ltrim(file_text, chr(65279)),
               '(?:"(?:[^"]|"")*")?[^,\n]*(?:,(?:"(?:[^"]|"")*")?[^,\n]*)*'
           ) AS lines
    FROM {{sources/chosen_files}}
)
SELECT file_path, file_name,
       [
           [
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
           ]
           FOR line IN lines IF line NOT IN ('', chr(13))
       ] AS records
FROM split
