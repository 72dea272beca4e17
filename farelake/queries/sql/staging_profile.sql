WITH boxed AS (
    SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM rides_staging
), cells AS (
    SELECT column_name, cell.kind, cell.text,
        CASE WHEN cell.kind IN ('DOUBLE', 'INTEGER') THEN try_cast(cell.text AS DOUBLE) END AS number
    FROM (UNPIVOT boxed ON COLUMNS(*) INTO NAME column_name VALUE cell)
)
SELECT column_name, count(kind) - count(text) AS null_rows, count(*) FILTER (NOT isfinite(number)) AS non_finite_rows,
    count(DISTINCT text) FILTER (number IS NULL) + count(DISTINCT number) FILTER (isfinite(number)) AS distinct_values,
    min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value,
    (max(length(text)) FILTER (kind = 'VARCHAR'))::INT AS max_length
FROM (SELECT column_name FROM (DESCRIBE rides_staging)) LEFT JOIN cells USING (column_name)
GROUP BY column_name
