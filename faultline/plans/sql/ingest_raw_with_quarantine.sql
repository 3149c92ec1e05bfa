-- Accepted landed lines as typed telemetry rows.
WITH l AS (
  SELECT file_name, line_no, line, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS s FROM raw_lines
), t AS (
  SELECT *, regexp_extract_all(s, '[^ 	]+') AS tok, len(regexp_extract_all(s, '[^ 	]+'))::BIGINT AS token_count, suffix(line, chr(13)) AS crlf FROM l
), v AS (
  SELECT *, (tok[1] IS NULL OR (CASE WHEN regexp_matches(tok[1], '^[+-]?[0-9]+$') THEN TRY_CAST(tok[1] AS BIGINT) END) IS NOT NULL) AND (tok[2] IS NULL OR (CASE WHEN regexp_matches(tok[2], '^[+-]?[0-9]+$') THEN TRY_CAST(tok[2] AS BIGINT) END) IS NOT NULL) AND (tok[3] IS NULL OR (CASE WHEN regexp_matches(tok[3], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[3], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[3] AS DOUBLE) END) IS NOT NULL) AND (tok[4] IS NULL OR (CASE WHEN regexp_matches(tok[4], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[4], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[4] AS DOUBLE) END) IS NOT NULL) AND (tok[5] IS NULL OR (CASE WHEN regexp_matches(tok[5], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[5], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[5] AS DOUBLE) END) IS NOT NULL) AND (tok[6] IS NULL OR (CASE WHEN regexp_matches(tok[6], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[6], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[6] AS DOUBLE) END) IS NOT NULL) AND (tok[7] IS NULL OR (CASE WHEN regexp_matches(tok[7], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[7], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[7] AS DOUBLE) END) IS NOT NULL) AND (tok[8] IS NULL OR (CASE WHEN regexp_matches(tok[8], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[8], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[8] AS DOUBLE) END) IS NOT NULL) AND (tok[9] IS NULL OR (CASE WHEN regexp_matches(tok[9], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[9], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[9] AS DOUBLE) END) IS NOT NULL) AND (tok[10] IS NULL OR (CASE WHEN regexp_matches(tok[10], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[10], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[10] AS DOUBLE) END) IS NOT NULL) AND (tok[11] IS NULL OR (CASE WHEN regexp_matches(tok[11], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[11], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[11] AS DOUBLE) END) IS NOT NULL) AND (tok[12] IS NULL OR (CASE WHEN regexp_matches(tok[12], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[12], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[12] AS DOUBLE) END) IS NOT NULL) AND (tok[13] IS NULL OR (CASE WHEN regexp_matches(tok[13], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[13], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[13] AS DOUBLE) END) IS NOT NULL) AND (tok[14] IS NULL OR (CASE WHEN regexp_matches(tok[14], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[14], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[14] AS DOUBLE) END) IS NOT NULL) AND (tok[15] IS NULL OR (CASE WHEN regexp_matches(tok[15], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[15], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[15] AS DOUBLE) END) IS NOT NULL) AND (tok[16] IS NULL OR (CASE WHEN regexp_matches(tok[16], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[16], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[16] AS DOUBLE) END) IS NOT NULL) AND (tok[17] IS NULL OR (CASE WHEN regexp_matches(tok[17], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[17], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[17] AS DOUBLE) END) IS NOT NULL) AND (tok[18] IS NULL OR (CASE WHEN regexp_matches(tok[18], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[18], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[18] AS DOUBLE) END) IS NOT NULL) AND (tok[19] IS NULL OR (CASE WHEN regexp_matches(tok[19], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[19], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[19] AS DOUBLE) END) IS NOT NULL) AND (tok[20] IS NULL OR (CASE WHEN regexp_matches(tok[20], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[20], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[20] AS DOUBLE) END) IS NOT NULL) AND (tok[21] IS NULL OR (CASE WHEN regexp_matches(tok[21], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[21], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[21] AS DOUBLE) END) IS NOT NULL) AND (tok[22] IS NULL OR (CASE WHEN regexp_matches(tok[22], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[22], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[22] AS DOUBLE) END) IS NOT NULL) AND (tok[23] IS NULL OR (CASE WHEN regexp_matches(tok[23], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[23], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[23] AS DOUBLE) END) IS NOT NULL) AND (tok[24] IS NULL OR (CASE WHEN regexp_matches(tok[24], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[24], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[24] AS DOUBLE) END) IS NOT NULL) AND (tok[25] IS NULL OR (CASE WHEN regexp_matches(tok[25], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[25], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[25] AS DOUBLE) END) IS NOT NULL) AND (tok[26] IS NULL OR (CASE WHEN regexp_matches(tok[26], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[26], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[26] AS DOUBLE) END) IS NOT NULL) AS all_ok FROM t
), j AS (
  SELECT *, CASE WHEN token_count = 0 THEN NULL WHEN token_count > 26 THEN 'too_many_fields' WHEN NOT all_ok THEN 'bad_number'
    WHEN token_count < 2 THEN 'missing_key' END AS reason FROM v
)
SELECT file_name, line_no, CASE WHEN regexp_matches(tok[1], '^[+-]?[0-9]+$') THEN TRY_CAST(tok[1] AS BIGINT) END AS engine_id, CASE WHEN regexp_matches(tok[2], '^[+-]?[0-9]+$') THEN TRY_CAST(tok[2] AS BIGINT) END AS cycle, CASE WHEN regexp_matches(tok[3], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[3], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[3] AS DOUBLE) END AS op_setting_1, CASE WHEN regexp_matches(tok[4], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[4], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[4] AS DOUBLE) END AS op_setting_2, CASE WHEN regexp_matches(tok[5], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[5], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[5] AS DOUBLE) END AS op_setting_3, CASE WHEN regexp_matches(tok[6], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[6], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[6] AS DOUBLE) END AS sensor_1, CASE WHEN regexp_matches(tok[7], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[7], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[7] AS DOUBLE) END AS sensor_2, CASE WHEN regexp_matches(tok[8], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[8], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[8] AS DOUBLE) END AS sensor_3, CASE WHEN regexp_matches(tok[9], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[9], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[9] AS DOUBLE) END AS sensor_4, CASE WHEN regexp_matches(tok[10], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[10], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[10] AS DOUBLE) END AS sensor_5, CASE WHEN regexp_matches(tok[11], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[11], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[11] AS DOUBLE) END AS sensor_6, CASE WHEN regexp_matches(tok[12], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[12], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[12] AS DOUBLE) END AS sensor_7, CASE WHEN regexp_matches(tok[13], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[13], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[13] AS DOUBLE) END AS sensor_8, CASE WHEN regexp_matches(tok[14], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[14], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[14] AS DOUBLE) END AS sensor_9, CASE WHEN regexp_matches(tok[15], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[15], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[15] AS DOUBLE) END AS sensor_10, CASE WHEN regexp_matches(tok[16], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[16], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[16] AS DOUBLE) END AS sensor_11, CASE WHEN regexp_matches(tok[17], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[17], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[17] AS DOUBLE) END AS sensor_12, CASE WHEN regexp_matches(tok[18], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[18], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[18] AS DOUBLE) END AS sensor_13, CASE WHEN regexp_matches(tok[19], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[19], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[19] AS DOUBLE) END AS sensor_14, CASE WHEN regexp_matches(tok[20], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[20], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[20] AS DOUBLE) END AS sensor_15, CASE WHEN regexp_matches(tok[21], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[21], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[21] AS DOUBLE) END AS sensor_16, CASE WHEN regexp_matches(tok[22], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[22], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[22] AS DOUBLE) END AS sensor_17, CASE WHEN regexp_matches(tok[23], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[23], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[23] AS DOUBLE) END AS sensor_18, CASE WHEN regexp_matches(tok[24], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[24], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[24] AS DOUBLE) END AS sensor_19, CASE WHEN regexp_matches(tok[25], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[25], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[25] AS DOUBLE) END AS sensor_20, CASE WHEN regexp_matches(tok[26], '^[Nn][Aa][Nn]$') THEN 'NaN'::DOUBLE WHEN regexp_matches(tok[26], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[26] AS DOUBLE) END AS sensor_21
FROM j WHERE token_count > 0 AND reason IS NULL
