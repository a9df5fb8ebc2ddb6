WITH requests AS (
    SELECT sink_table, row_key, count(*) AS n_requests
    FROM (SELECT unnest(['dim_user_info', 'dim_base_province', 'dim_sku_info']) AS sink_table,
              unnest([uid, area, page_item]) AS row_key
          FROM valid_records)
    WHERE row_key IS NOT NULL
    GROUP BY sink_table, row_key
)
SELECT sink_table, row_key, column_name, cell, cell IS NOT NULL AS found, n_requests
FROM requests
LEFT JOIN current_cells USING (sink_table, row_key)
