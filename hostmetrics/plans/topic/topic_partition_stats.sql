WITH top_keys AS (
    SELECT partition_no, try(decode(msg_key)) AS top_key, count(*) AS uses
    FROM topic_records
    WHERE msg_key IS NOT NULL
    GROUP BY partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY uses DESC, msg_key) = 1
)
SELECT partition_no, count(*) AS records, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       last_offset - first_offset + 1 - records AS missing_offsets,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) - count(msg_key) AS null_keys, count(DISTINCT msg_key) AS distinct_keys,
       any_value(top_key) AS top_key, coalesce(any_value(uses), 0) AS top_key_records
FROM topic_records LEFT JOIN top_keys USING (partition_no)
GROUP BY partition_no
