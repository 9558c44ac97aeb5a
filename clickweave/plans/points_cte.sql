points AS (
    SELECT row_key, TRY_CAST(substr(qualifier, 7) AS BIGINT) AS ts, value
    FROM (
        SELECT row_key, qualifier, arg_max(value, cell_ts) AS value
        FROM store_cells
        WHERE table_name = 'click_history' AND family = 'cf1' AND starts_with(qualifier, 'value_')
        GROUP BY row_key, qualifier
    )
    WHERE regexp_full_match(substr(qualifier, 7), '[+-]?[0-9]+')
      AND TRY_CAST(substr(qualifier, 7) AS BIGINT) IS NOT NULL
)
