-- CSV export records typed by header name.
WITH l AS (
  SELECT file_name, line_no, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f FROM csv_lines
), h AS (SELECT file_name, f AS header FROM l WHERE line_no = 1)
SELECT r.file_name, r.line_no, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'engine_id')], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'engine_id')], '') AS BIGINT) END AS engine_id, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'cycle')], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'cycle')], '') AS BIGINT) END AS cycle, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'op_setting_1')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'op_setting_1')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'op_setting_1')], '') AS DOUBLE) END AS op_setting_1, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'op_setting_2')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'op_setting_2')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'op_setting_2')], '') AS DOUBLE) END AS op_setting_2, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'op_setting_3')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'op_setting_3')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'op_setting_3')], '') AS DOUBLE) END AS op_setting_3, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_1')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_1')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_1')], '') AS DOUBLE) END AS sensor_1, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_2')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_2')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_2')], '') AS DOUBLE) END AS sensor_2, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_3')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_3')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_3')], '') AS DOUBLE) END AS sensor_3, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_4')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_4')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_4')], '') AS DOUBLE) END AS sensor_4, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_5')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_5')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_5')], '') AS DOUBLE) END AS sensor_5, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_6')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_6')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_6')], '') AS DOUBLE) END AS sensor_6, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_7')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_7')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_7')], '') AS DOUBLE) END AS sensor_7, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_8')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_8')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_8')], '') AS DOUBLE) END AS sensor_8, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_9')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_9')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_9')], '') AS DOUBLE) END AS sensor_9, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_10')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_10')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_10')], '') AS DOUBLE) END AS sensor_10, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_11')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_11')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_11')], '') AS DOUBLE) END AS sensor_11, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_12')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_12')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_12')], '') AS DOUBLE) END AS sensor_12, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_13')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_13')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_13')], '') AS DOUBLE) END AS sensor_13, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_14')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_14')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_14')], '') AS DOUBLE) END AS sensor_14, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_15')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_15')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_15')], '') AS DOUBLE) END AS sensor_15, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_16')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_16')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_16')], '') AS DOUBLE) END AS sensor_16, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_17')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_17')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_17')], '') AS DOUBLE) END AS sensor_17, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_18')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_18')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_18')], '') AS DOUBLE) END AS sensor_18, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_19')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_19')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_19')], '') AS DOUBLE) END AS sensor_19, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_20')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_20')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_20')], '') AS DOUBLE) END AS sensor_20, CASE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_21')], ''), '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(nullif(r.f[list_position(h.header, 'sensor_21')], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(nullif(r.f[list_position(h.header, 'sensor_21')], '') AS DOUBLE) END AS sensor_21
FROM l r JOIN h USING (file_name) WHERE r.line_no > 1
