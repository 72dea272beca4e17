-- uses: staged_copies, rides
SELECT ride_id, count(*) AS copies, count(DISTINCT source_file) AS source_files,
    first(source_file ORDER BY ingestion_timestamp, source_file) AS first_file,
    min(ingestion_timestamp) AS first_ingested,
    first(source_file ORDER BY ingestion_timestamp DESC, source_file) AS last_file,
    max(ingestion_timestamp) AS last_ingested
FROM staged_copies SEMI JOIN rides USING (ride_id)
GROUP BY ride_id
