"""Reference SQL (DuckDB dialect) for the water-plant jobs, over views named like
the raw tables. Each constant states what its job returns, in plain SQL."""

from tripwire.sources.tables import DETECTOR_SIGNALS, PLANT_SIGNALS

_ALL = ", ".join(PLANT_SIGNALS)
_DET = ", ".join(DETECTOR_SIGNALS)

# Distinct plant hours with their position and attack label, then one row per signal.
_LONG = f"""
hours AS (SELECT DISTINCT site, split, reading_time, {_ALL} FROM plant_readings),
pos AS (SELECT *, (row_number() OVER (PARTITION BY site, split ORDER BY reading_time) - 1)::INT AS idx
        FROM hours),
lab AS (SELECT p.*, CASE WHEN EXISTS (SELECT 1 FROM attack_windows a WHERE a.site = p.site AND a.split = p.split
                                       AND p.reading_time BETWEEN a.start_time AND a.end_time)
                         THEN 1 ELSE 0 END AS label FROM pos p),
unp AS (SELECT * FROM lab UNPIVOT INCLUDE NULLS (value FOR sensor IN ({_ALL}))),
long AS (SELECT site, split, lower(sensor) AS sensor, reading_time, idx, value::DOUBLE AS value, label FROM unp)
"""

READINGS_LONG_SQL = f"WITH {_LONG} SELECT * FROM long"

TIME_SLICE_SQL = """
WITH hours AS (SELECT DISTINCT site, reading_time, l_t1, f_pu10, p_j14 FROM plant_readings
               WHERE split = 'test' AND reading_time >= TIMESTAMP '2017-01-10 00:00:00'
                 AND reading_time < TIMESTAMP '2017-01-21 00:00:00'),
unp AS (SELECT * FROM hours UNPIVOT INCLUDE NULLS (value FOR sensor IN (l_t1, f_pu10, p_j14)))
SELECT site, sensor, reading_time, value::DOUBLE AS value FROM unp
"""

CONSTANT_SIGNALS_SQL = f"""
WITH {_LONG}
SELECT site, split, sensor, min(value) AS value FROM long GROUP BY site, split, sensor
HAVING count(DISTINCT value) <= 1
"""

SIGNAL_CORRELATION_SQL = f"""
WITH {_LONG},
const AS (SELECT site, split, sensor FROM long GROUP BY site, split, sensor HAVING count(DISTINCT value) <= 1),
kept AS (SELECT * FROM long l WHERE NOT EXISTS (SELECT 1 FROM const c WHERE c.site = l.site AND c.split = l.split
                                                 AND c.sensor = l.sensor)),
pairs AS (SELECT a.site, a.split, a.sensor AS sensor_a, b.sensor AS sensor_b, a.value AS x, b.value AS y
          FROM kept a JOIN kept b ON a.site = b.site AND a.split = b.split AND a.reading_time = b.reading_time
           AND a.sensor <> b.sensor
          WHERE a.value IS NOT NULL AND b.value IS NOT NULL)
SELECT site, split, sensor_a, sensor_b,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 1e-12 * avg(x * x) AND var_pop(y) > 1e-12 * avg(y * y)
       THEN corr(x, y) END AS corr
FROM pairs GROUP BY site, split, sensor_a, sensor_b
UNION ALL
SELECT a.site, a.split, a.sensor, b.sensor, NULL::DOUBLE
FROM (SELECT DISTINCT site, split, sensor FROM kept) a
JOIN (SELECT DISTINCT site, split, sensor FROM kept) b ON a.site = b.site AND a.split = b.split AND a.sensor <> b.sensor
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.site = a.site AND p.split = a.split AND p.sensor_a = a.sensor
                  AND p.sensor_b = b.sensor)
"""

_SCALED = """
stats AS (SELECT site, split, sensor, avg(value) AS m, stddev_pop(value) AS s FROM long GROUP BY ALL),
scaled AS (SELECT l.*, (l.value - st.m) / CASE WHEN st.s = 0 THEN 1 ELSE st.s END AS scaled
           FROM long l LEFT JOIN stats st ON st.site = l.site AND st.sensor = l.sensor
            AND st.split = CASE l.split WHEN 'calib' THEN 'calib' ELSE 'train' END)
"""

STANDARD_SCALE_SQL = f"WITH {_LONG}, {_SCALED} SELECT site, split, sensor, reading_time, scaled FROM scaled"

# SAX: gap-filled series of the detector signals, z-normalised, averaged over
# w overlapping segments and mapped to five symbols by fixed breakpoints.
_SAX = f"""
det AS (SELECT * FROM long WHERE sensor IN ({", ".join(f"'{s}'" for s in DETECTOR_SIGNALS)})),
filled AS (SELECT site, split, sensor, idx, reading_time, label,
  coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY site, split, sensor ORDER BY idx
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(value IGNORE NULLS) OVER (PARTITION BY site, split, sensor ORDER BY idx
                                                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS v
  FROM det),
zs AS (SELECT *, count(*) OVER s AS n,
  CASE WHEN stddev_pop(v) OVER s < 1e-6 THEN 0.0 ELSE (v - avg(v) OVER s) / stddev_pop(v) OVER s END AS z
  FROM filled WINDOW s AS (PARTITION BY site, split, sensor)),
series AS (SELECT DISTINCT site, split, sensor, n,
  CASE split WHEN 'train' THEN 500 WHEN 'calib' THEN 250 ELSE 125 END AS w FROM zs),
segs AS (SELECT site, split, sensor, n, w, i::INT AS segment, ((i * n) // w)::INT AS start_idx,
  least((i * n) // w + (n + w - 1) // w, n)::INT AS end_idx
  FROM series, range(0, w) t(i)),
sax AS (SELECT g.site, g.split, g.sensor, g.segment, g.start_idx, g.end_idx, avg(z.z) AS mean
  FROM segs g JOIN zs z ON z.site = g.site AND z.split = g.split AND z.sensor = g.sensor
   AND z.idx >= g.start_idx AND z.idx < g.end_idx
  GROUP BY ALL),
sym AS (SELECT *, (coalesce((mean >= -0.84)::INT, 0) + coalesce((mean >= -0.25)::INT, 0)
                  + coalesce((mean >= 0.25)::INT, 0) + coalesce((mean >= 0.84)::INT, 0))::INT AS symbol FROM sax),
grams AS (SELECT site, split, sensor, segment, start_idx, end_idx,
  list_value(symbol, lead(symbol) OVER (PARTITION BY site, split, sensor ORDER BY segment)) AS gram,
  lead(symbol) OVER (PARTITION BY site, split, sensor ORDER BY segment) IS NOT NULL AS full_gram
  FROM sym),
trans AS (SELECT site, split, sensor, segment,
  coalesce(lag(gram) OVER (PARTITION BY site, split, sensor ORDER BY segment), []::INT[]) AS prev, gram AS curr
  FROM grams WHERE full_gram),
model AS (SELECT site, split, sensor, prev, curr,
  count(*) / sum(count(*)) OVER (PARTITION BY site, split, sensor) AS freq
  FROM trans WHERE split IN ('train', 'calib') GROUP BY site, split, sensor, prev, curr)
"""

SAX_SYMBOLS_SQL = f"WITH {_LONG}, {_SAX} SELECT site, split, sensor, segment, start_idx, end_idx, mean, symbol FROM sym"

NGRAM_MODEL_SQL = f"WITH {_LONG}, {_SAX} SELECT * FROM model"

_NGRAM_ALARMS = """
thr AS (SELECT site, sensor, max(freq) AS t FROM model WHERE split = 'train' AND len(prev) = 0 GROUP BY ALL),
tflag AS (SELECT x.site, x.sensor, x.segment,
  CASE WHEN x.segment >= 1 AND ((tr.freq IS NULL AND ca.freq IS NULL) OR ca.freq < th.t) THEN 1 ELSE 0 END AS flag
  FROM trans x
  LEFT JOIN model tr ON tr.split = 'train' AND tr.site = x.site AND tr.sensor = x.sensor AND tr.prev = x.prev
   AND tr.curr = x.curr
  LEFT JOIN model ca ON ca.split = 'calib' AND ca.site = x.site AND ca.sensor = x.sensor AND ca.prev = x.prev
   AND ca.curr = x.curr
  LEFT JOIN thr th ON th.site = x.site AND th.sensor = x.sensor
  WHERE x.split = 'test'),
segflag AS (SELECT s.site, s.sensor, s.start_idx, s.end_idx, coalesce(f.flag, 0) AS flag
  FROM sym s LEFT JOIN tflag f ON f.site = s.site AND f.sensor = s.sensor AND f.segment = s.segment
  WHERE s.split = 'test'),
alarms AS (SELECT d.site, d.sensor, d.reading_time, d.idx, coalesce(max(f.flag), 0)::INT AS flag
  FROM det d LEFT JOIN segflag f ON f.site = d.site AND f.sensor = d.sensor AND d.idx >= f.start_idx
   AND d.idx < f.end_idx
  WHERE d.split = 'test' GROUP BY d.site, d.sensor, d.reading_time, d.idx),
merged AS (SELECT site, reading_time, min(idx) AS idx, max(flag) AS flag, sum(flag)::BIGINT AS sensors
  FROM alarms GROUP BY site, reading_time)
"""

NGRAM_ALARMS_SQL = f"WITH {_LONG}, {_SAX}, {_NGRAM_ALARMS} SELECT * FROM alarms"

MERGED_ALARMS_SQL = f"WITH {_LONG}, {_SAX}, {_NGRAM_ALARMS} SELECT * FROM merged"

_EPISODES = """
hl AS (SELECT DISTINCT site, split, idx, reading_time, label FROM long),
isl AS (SELECT *, idx - row_number() OVER (PARTITION BY site, split ORDER BY idx) AS run FROM hl WHERE label = 1),
eps AS (SELECT site, split, (row_number() OVER (PARTITION BY site, split ORDER BY min(idx)) - 1)::INT AS episode,
  min(idx)::INT AS start_idx, (max(idx) + 1)::INT AS end_idx, min(reading_time) AS start_time,
  max(reading_time) AS end_time FROM isl GROUP BY site, split, run)
"""

ATTACK_EPISODES_SQL = f"WITH {_LONG}, {_EPISODES} SELECT * FROM eps"

_RECON = f"""
recon AS (SELECT site, reading_time, min(idx)::INT AS idx, avg(scaled * scaled) AS error,
  (avg(scaled * scaled) > 1)::INT AS flag
  FROM scaled WHERE split = 'test' AND sensor IN ({", ".join(f"'{s}'" for s in DETECTOR_SIGNALS)})
  GROUP BY site, reading_time HAVING count(scaled) = {len(DETECTOR_SIGNALS)})
"""

RECONSTRUCTION_ALARMS_SQL = f"WITH {_LONG}, {_SCALED}, {_RECON} SELECT * FROM recon"

_FIRST = """
test_eps AS (SELECT * FROM eps WHERE split = 'test'),
fd AS (SELECT e.site, e.episode, e.start_idx, e.end_idx,
  (SELECT min(a.idx) FROM recon a WHERE a.site = e.site AND a.flag = 1 AND a.idx >= e.start_idx
    AND a.idx < e.end_idx)::INT AS first_idx FROM test_eps e)
"""

FIRST_DETECTION_SQL = f"""WITH {_LONG}, {_SCALED}, {_RECON}, {_EPISODES}, {_FIRST}
SELECT site, episode, start_idx, end_idx, first_idx, (first_idx - start_idx)::INT AS delay,
  (first_idx IS NOT NULL)::INT AS detected,
  sum((first_idx IS NOT NULL)::INT) OVER (PARTITION BY site)::BIGINT AS episodes_detected
FROM fd"""

_SCORED = """
truth AS (SELECT DISTINCT site, reading_time, label FROM long WHERE split = 'test'),
scored AS (SELECT r.site, r.reading_time, r.idx, r.flag, t.label FROM recon r
           JOIN truth t ON t.site = r.site AND t.reading_time = r.reading_time)
"""

DETECTION_SCORE_SQL = f"""WITH {_LONG}, {_SCALED}, {_RECON}, {_EPISODES}, {_SCORED},
cm AS (SELECT site, count(*) FILTER (flag = 1 AND label = 1)::BIGINT AS tp,
  count(*) FILTER (flag = 1 AND label <> 1)::BIGINT AS fp, count(*) FILTER (flag <> 1 AND label = 1)::BIGINT AS fn,
  count(*) FILTER (flag <> 1 AND label <> 1)::BIGINT AS tn FROM scored GROUP BY site),
fd AS (SELECT e.site, e.start_idx, e.end_idx,
  (SELECT min(a.idx) FROM scored a WHERE a.site = e.site AND a.flag = 1 AND a.idx >= e.start_idx
    AND a.idx < e.end_idx) AS first_idx FROM eps e WHERE e.split = 'test'),
ttd AS (SELECT site, 1 - avg(CASE WHEN first_idx IS NULL THEN 1.0
  ELSE (first_idx - start_idx) / (end_idx - start_idx) END) AS s_ttd FROM fd GROUP BY site),
s AS (SELECT cm.*, ttd.s_ttd,
  (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END + CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END) / 2 AS s_cm
  FROM cm LEFT JOIN ttd USING (site))
SELECT site, tp, fp, fn, tn, s_ttd, s_cm, (s_ttd + s_cm) / 2 AS score FROM s"""

RUNNING_PRECISION_RECALL_SQL = f"""WITH {_LONG}, {_SCALED}, {_RECON}, {_SCORED},
r AS (SELECT site, reading_time,
  sum((flag = 1 AND label = 1)::INT) OVER w AS hits, sum((flag = 1)::INT) OVER w AS alarms,
  sum((label = 1)::INT) OVER w AS attacks
  FROM scored WINDOW w AS (PARTITION BY site ORDER BY reading_time ROWS UNBOUNDED PRECEDING))
SELECT site, reading_time, CASE WHEN alarms = 0 THEN 1.0 ELSE hits / alarms END AS precision,
  CASE WHEN attacks = 0 THEN 1.0 ELSE hits / attacks END AS recall FROM r"""

ALARM_OVERLAP_SQL = f"""WITH {_LONG}, {_SCALED}, {_RECON}, {_SCORED}
SELECT site, reading_time, CASE WHEN flag = 1 AND label = 1 THEN 'both' WHEN flag = 1 THEN 'alarm_only'
  ELSE 'attack_only' END AS kind
FROM scored WHERE flag = 1 OR label = 1"""

SAX_DETECTION_SCORES_SQL = f"""WITH {_LONG}, {_SAX}, {_NGRAM_ALARMS}, {_EPISODES},
truth AS (SELECT DISTINCT site, reading_time, label FROM long WHERE split = 'test'),
both_levels AS (SELECT site, sensor, reading_time, idx, flag FROM alarms
  UNION ALL SELECT site, NULL, reading_time, idx, flag FROM merged),
scored AS (SELECT b.*, t.label FROM both_levels b JOIN truth t ON t.site = b.site AND t.reading_time = b.reading_time),
cm AS (SELECT site, sensor, count(*) FILTER (flag = 1 AND label = 1)::BIGINT AS tp,
  count(*) FILTER (flag = 1 AND label <> 1)::BIGINT AS fp, count(*) FILTER (flag <> 1 AND label = 1)::BIGINT AS fn,
  count(*) FILTER (flag <> 1 AND label <> 1)::BIGINT AS tn FROM scored GROUP BY site, sensor),
fd AS (SELECT c.site, c.sensor, e.start_idx, e.end_idx,
  (SELECT min(a.idx) FROM scored a WHERE a.site = c.site AND a.sensor IS NOT DISTINCT FROM c.sensor AND a.flag = 1
    AND a.idx >= e.start_idx AND a.idx < e.end_idx) AS first_idx
  FROM cm c JOIN eps e ON e.site = c.site AND e.split = 'test'),
ttd AS (SELECT site, sensor, 1 - avg(CASE WHEN first_idx IS NULL THEN 1.0
  ELSE (first_idx - start_idx) / (end_idx - start_idx) END) AS s_ttd,
  count(first_idx)::BIGINT AS episodes_detected FROM fd GROUP BY site, sensor),
s AS (SELECT cm.*, coalesce(ttd.episodes_detected, 0)::BIGINT AS episodes_detected, ttd.s_ttd,
  (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END + CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END) / 2 AS s_cm
  FROM cm LEFT JOIN ttd ON ttd.site = cm.site AND ttd.sensor IS NOT DISTINCT FROM cm.sensor)
SELECT site, sensor, tp, fp, fn, tn, episodes_detected, s_ttd, s_cm, (s_ttd + s_cm) / 2 AS score FROM s"""
