WITH content AS (
    SELECT line_id, line_text, ends_with(file_name, '.jsonl') AS is_json
    FROM sample_lines
    WHERE trim(line_text, ' ') <> '' AND (is_json OR NOT starts_with(line_text, 'sample_id,'))
),
-- The nine values of a line as text. JSON strings keep their quotes, so that they never pass for numbers.
fields AS (
    SELECT line_id, is_json,
           CASE WHEN is_json THEN [nullif(it, 'null') FOR it IN json_extract(try_cast(line_text AS JSON), [
                    'sample_id', 'sampled_at', 'host_id', 'subnet', 'cpu_ratio',
                    'mem_total_bytes', 'mem_free_bytes', 'disk_total_bytes', 'disk_usable_bytes'])::VARCHAR[]]
                ELSE [nullif(it, '') FOR it IN string_split(line_text, ',')] END AS f
    FROM content
),
typed AS (
    SELECT line_id, f,
           [CASE WHEN regexp_full_match(it, '[+-]?\d+') THEN try_cast(it AS BIGINT) END FOR it IN f] AS integers,
           CASE WHEN is_json THEN trim(f[2], '"') ELSE f[2] END AS time_text,
           integers[1] AS sample_id,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                THEN try_cast(left(time_text, 26) AS TIMESTAMP) END AS sampled_at,
           integers[3] AS host_id,
           integers[4] AS subnet,
           CASE WHEN regexp_full_match(f[5], '[-+.\deE]+') OR (f[5] = 'NaN' AND NOT is_json)
                THEN try_cast(f[5] AS DOUBLE) END AS cpu_ratio,
           integers[6] AS mem_total_bytes,
           integers[7] AS mem_free_bytes,
           integers[8] AS disk_total_bytes,
           integers[9] AS disk_usable_bytes
    FROM fields
),
valid AS (
    SELECT * EXCLUDE (f, integers, time_text)
    FROM typed
    WHERE len(f) = 9 AND sample_id IS NOT NULL
      AND list_count(f) = list_count([sample_id, epoch(sampled_at), host_id, subnet, cpu_ratio] || integers[6:9])
)
SELECT line_id, sample_id IS NOT NULL AS is_valid, valid.* EXCLUDE (line_id),
       CASE WHEN sample_id IS NULL THEN line_text END AS raw_line
FROM content LEFT JOIN valid USING (line_id)
