WITH readings AS (
  SELECT *, stripped(txn_date) AS written,
    CASE WHEN regexp_full_match(written, '(?i)\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2])(:[0-5]\d){1,2} [AP]M')
      THEN try_strptime(split_part(written, ' ', 1), '%m/%d/%Y') END AS am_pm,
    CASE WHEN regexp_full_match(written, '\d{4}-\d\d?-\d\d?T([01]?\d|2[0-3])(:[0-5]\d){1,2}')
      THEN try_strptime(split_part(written, 'T', 1), '%Y-%m-%d') END AS iso_t,
    CASE WHEN regexp_full_match(written, '\d\d?/\d\d?/\d\d')
      THEN try_strptime(written[:-3] || '20' || written[-2:], '%m/%d/%Y') END AS short_year,
    CASE WHEN regexp_full_match(written, '\d\d?[/.]\d\d?[/.]\d{4}')
      THEN try_strptime(written, ['%d/%m/%Y', '%d.%m.%Y']) END AS day_first,
    coalesce(txn_day, am_pm, iso_t, short_year, day_first)::DATE AS day
  FROM typed_rows(file_records) WHERE state = 'sound')
SELECT file_path,
  CASE WHEN txn_date IS NULL THEN 'missing' WHEN txn_day IS NOT NULL THEN 'usual'
    WHEN am_pm IS NOT NULL THEN 'am_pm' WHEN iso_t IS NOT NULL THEN 'iso_t'
    WHEN short_year IS NOT NULL THEN 'short_year' WHEN day_first IS NOT NULL THEN 'day_first'
    ELSE 'unreadable' END AS date_form,
  count(*) AS row_count, min(day) AS first_day, max(day) AS last_day,
  coalesce(sum(net) FILTER (is_kept AND vendor IS NOT NULL
    AND day BETWEEN DATE '2025-08-18' AND DATE '2025-08-24'), 0) AS week_net
FROM readings GROUP BY 1, 2
