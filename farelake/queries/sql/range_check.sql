-- uses: staged_copies
SELECT source_file, pickup_datetime, column_name, bad_value
FROM (UNPIVOT staged_copies ON COLUMNS('itude$') INTO NAME column_name VALUE bad_value)
WHERE NOT if(column_name LIKE '%longitude', bad_value BETWEEN -74.3 AND -73.7, bad_value BETWEEN 40.5 AND 40.9)
