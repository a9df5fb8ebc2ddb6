SELECT *
FROM clean_changes
WHERE row_id IS NOT NULL AND operate_type IN ('insert', 'update', 'delete', 'bootstrap-insert')
