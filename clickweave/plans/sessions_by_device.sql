WITH {clicks}, {sessions}
SELECT session_id, f.device_class AS device_class, f.os_name AS os_name, f.os_version AS os_version, start_ts
FROM sessions
WHERE f.os_name IS NOT DISTINCT FROM 'iOS'
  AND coalesce(CASE WHEN regexp_full_match(f.os_version, '[0-9]+(\.[0-9]+)*')
      THEN list_transform(string_split(f.os_version, '.'), lambda p: TRY_CAST(p AS BIGINT)) >= [17] END, false)
