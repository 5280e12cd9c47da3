SELECT partition_no, log_offset, server_name, published_at,
       max(published_at) OVER (
           PARTITION BY partition_no, server_name ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_before,
       epoch_us(newest_before) - epoch_us(published_at) AS behind_micros
FROM decoded_messages
WHERE server_name IS NOT NULL AND published_at IS NOT NULL
QUALIFY published_at < newest_before
