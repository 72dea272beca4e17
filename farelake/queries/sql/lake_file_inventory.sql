SELECT count(*) AS raw_objects, count(*) FILTER (object_key LIKE '%.jsonl') AS jsonl_files,
    if(count(*) > 0, 'load', 'skip') AS decision
FROM lake_objects
WHERE object_key LIKE 'raw/%'
