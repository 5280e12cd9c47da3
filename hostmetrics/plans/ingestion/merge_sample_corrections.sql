WITH incoming AS (
    SELECT * EXCLUDE (line_id, is_valid, raw_line)
    FROM ingest_sample_files
    WHERE is_valid
    QUALIFY line_id = max(line_id) OVER (PARTITION BY sample_id)
),
changed AS (SELECT * FROM incoming EXCEPT SELECT * FROM host_samples)
SELECT *, CASE WHEN sample_id IN (SELECT sample_id FROM host_samples) THEN 'updated' ELSE 'inserted' END AS outcome
FROM changed
UNION ALL
SELECT DISTINCT *, 'unchanged' FROM host_samples WHERE sample_id NOT IN (SELECT sample_id FROM changed)
