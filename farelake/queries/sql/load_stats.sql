SELECT source_file, count(*) AS records, (sum(count(*)) OVER ())::BIGINT AS total_records,
    count(*) OVER () AS total_files
FROM rides_staging
GROUP BY source_file
