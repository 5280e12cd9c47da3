-- Topic records with their value as text, taken out of its JSON string if it is in one.
SELECT *,
       try(decode(msg_value)) AS value_text,
       try(json_type(value_text)) = 'VARCHAR' AS was_wrapped,
       CASE WHEN was_wrapped THEN try(value_text ->> '$') ELSE value_text END AS plain_value,
       try_cast(plain_value AS JSON) AS envelope
FROM topic_records
