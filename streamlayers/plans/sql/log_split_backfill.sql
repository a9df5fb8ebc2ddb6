SELECT topic, collector, file_day, line_no, pos, mid, is_new, page_id, item, value
FROM split_messages
WHERE seq IS NULL
