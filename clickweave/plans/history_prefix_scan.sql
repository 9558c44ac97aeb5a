SELECT row_key, family, qualifier, value, cell_ts
FROM store_cells
WHERE table_name = 'click_history'
  AND (starts_with(row_key, '1') OR starts_with(row_key, '7'))
  AND starts_with(qualifier, 'value_')
