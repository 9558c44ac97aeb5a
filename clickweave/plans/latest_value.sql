WITH c AS (
    SELECT row_key,
        arg_max(value, cell_ts) FILTER (WHERE qualifier = 'latest_value') AS latest_value,
        arg_max(value, cell_ts) FILTER (WHERE qualifier = 'latest_timestamp') AS ts_text
    FROM store_cells
    WHERE table_name = 'click_history' AND family = 'cf1'
      AND qualifier IN ('latest_value', 'latest_timestamp')
    GROUP BY row_key
)
SELECT row_key, latest_value,
    CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS latest_timestamp
FROM c
WHERE latest_value IS NOT NULL
  AND (CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END) IS NOT NULL
