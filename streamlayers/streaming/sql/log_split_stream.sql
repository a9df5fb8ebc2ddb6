SELECT topic, seq, pos, mid, is_new, page_id, item, value FROM split_messages WHERE seq IS NOT NULL
