-- For days that fit into one file. Where a larger day is cut is not fixed.
SELECT *, published_at::DATE AS reading_day, 1::BIGINT AS file_no,
    row_number() OVER (
        PARTITION BY published_at::DATE ORDER BY server_name NULLS FIRST, resource_name, published_at, trace_id
    ) AS row_no
FROM metric_history
