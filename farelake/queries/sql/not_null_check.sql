-- uses: staged_copies
WITH files AS (
    SELECT source_file, count(*) AS file_rows,
        count(*) - count(COLUMNS('^pickup_datetime$|^.*itude$')) AS '\0'
    FROM staged_copies
    GROUP BY source_file
)
SELECT source_file, column_name, null_rows, file_rows
FROM (UNPIVOT files ON COLUMNS(* EXCLUDE (source_file, file_rows)) INTO NAME column_name VALUE null_rows)
WHERE null_rows > 0
