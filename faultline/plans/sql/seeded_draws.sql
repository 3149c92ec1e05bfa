-- Per engine: keyed draws u(name, engine) = (first 13 hex digits of md5 + 0.5) / 2^52.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
), per AS (
  SELECT engine_id, count(*)::BIGINT AS n, coalesce(engine_id::VARCHAR, '') AS k FROM cur GROUP BY engine_id
), d AS (
  SELECT engine_id, n,
    (('0x' || substr(md5('42|split|' || k), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS split_draw,
    (('0x' || substr(md5('42|gradual_drift.onset|' || k), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u_do,
    (('0x' || substr(md5('42|gradual_drift.rate|' || k), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u_dr,
    (('0x' || substr(md5('42|bias_shift.onset|' || k), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u_bo,
    (('0x' || substr(md5('42|bias_shift.pct|' || k), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u_bp,
    (('0x' || substr(md5('42|coupled_fault.onset|' || k), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u_co,
    (('0x' || substr(md5('42|coupled_fault.rate|' || k), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u_cr
  FROM per
)
SELECT engine_id, n, split_draw,
  floor(n * u_do)::BIGINT AS drift_onset, 0.001 + 0.002 * u_dr AS drift_rate,
  floor(n * u_bo)::BIGINT AS bias_onset, 0.01 + 0.01 * u_bp AS bias_pct,
  floor(n * u_co)::BIGINT AS coupled_onset, 0.001 + 0.0015 * u_cr AS coupled_rate
FROM d
