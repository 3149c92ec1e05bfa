-- Per engine: how far gradual drift moves sensor_2.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
), ctx AS (
  SELECT *,
    row_number() OVER (PARTITION BY engine_id ORDER BY cycle) - 1 AS i,
    count(*) OVER (PARTITION BY engine_id) AS n,
    avg(CASE WHEN NOT isnan(sensor_2) THEN sensor_2 END) OVER (PARTITION BY engine_id) AS mu2,
    avg(CASE WHEN NOT isnan(sensor_7) THEN sensor_7 END) OVER (PARTITION BY engine_id) AS mu7,
    coalesce(engine_id::VARCHAR, '') AS k
  FROM cur
), p AS (
  SELECT *,
    floor(n * (('0x' || substr(md5('42|gradual_drift.onset|' || k), 1, 13))::BIGINT + 0.5) / 4503599627370496.0) AS s,
    0.001 + 0.002 * (('0x' || substr(md5('42|gradual_drift.rate|' || k), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS r
  FROM ctx
), dr AS (
  SELECT engine_id, s, sensor_2 AS x,
    CASE WHEN i >= s AND NOT isnan(sensor_2) THEN least(greatest(sensor_2 * (1 + r * (i - s)), 0.9 * mu2), 1.1 * mu2) ELSE sensor_2 END AS y
  FROM p
)
SELECT engine_id, count(*)::BIGINT AS n_rows, max(s)::BIGINT AS onset,
  count(*) FILTER (WHERE NOT isnan(x) AND NOT isnan(y) AND x <> y)::BIGINT AS changed_rows,
  avg(y - x) FILTER (WHERE NOT isnan(x) AND NOT isnan(y)) AS mean_shift, max(abs(y - x)) FILTER (WHERE NOT isnan(x) AND NOT isnan(y)) AS max_abs_shift
FROM dr GROUP BY engine_id
