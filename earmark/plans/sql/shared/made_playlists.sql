SELECT run_id, doc ->> 'id' AS playlist_id, sent_at, receipt_id
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM publish_receipts)
WHERE step = 'create' AND status IN (200, 201) AND json_type(doc, '$.id') = 'VARCHAR'
