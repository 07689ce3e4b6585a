"""Reference SQL (DuckDB dialect) for the flow jobs, over views named like the raw tables."""

DISTINCT_FLOWS = "flows AS (SELECT DISTINCT * FROM netflows)"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ENDPOINT = rf"^({_OCTET}(?:\.{_OCTET}){{3}})(?::(.+))?$"

FLOW_TEXT_PARSE_SQL = rf"""
WITH t AS (
  SELECT source_file, line_no, line,
         regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok
  FROM flow_text
  WHERE regexp_replace(line, '\s+', '', 'g') <> ''
), p AS (
  SELECT source_file, line_no, tok, len(tok) AS n,
    try_strptime(tok[1] || ' ' || tok[2], '%Y-%m-%d %H:%M:%S.%g') AS start_time,
    TRY_CAST(tok[3] AS DOUBLE) AS duration, tok[4] AS protocol,
    regexp_extract(tok[5], '{_ENDPOINT}', 1) AS src_ip, regexp_extract(tok[5], '{_ENDPOINT}', 2) AS sp,
    tok[6] AS direction,
    regexp_extract(tok[7], '{_ENDPOINT}', 1) AS dst_ip, regexp_extract(tok[7], '{_ENDPOINT}', 2) AS dp,
    tok[8] AS flags, TRY_CAST(tok[9] AS INTEGER) AS tos, TRY_CAST(tok[10] AS BIGINT) AS packets,
    TRY_CAST(tok[11] AS BIGINT) AS bytes, TRY_CAST(tok[12] AS BIGINT) AS flows, tok[13] AS label
  FROM t WHERE tok[1] IS DISTINCT FROM 'Date'
)
SELECT source_file, line_no, start_time, duration, protocol, src_ip,
  CASE WHEN sp = '' THEN 'na' ELSE sp END AS src_port, direction, dst_ip,
  CASE WHEN dp = '' THEN 'na' ELSE dp END AS dst_port, flags, tos, packets, bytes, flows, label
FROM p
WHERE n = 13 AND start_time IS NOT NULL AND duration IS NOT NULL AND src_ip <> '' AND dst_ip <> ''
  AND tos IS NOT NULL AND packets IS NOT NULL AND bytes IS NOT NULL AND flows IS NOT NULL
"""

FLOW_LOG_NORMALISE_SQL = f"""
WITH {DISTINCT_FLOWS}
SELECT flow_id, capture, row_number() OVER (PARTITION BY capture ORDER BY start_time, flow_id) - 1 AS seq,
  start_time, duration, protocol, src_addr, src_port, dst_addr, dst_port, flags, tos, packets, bytes, flows, label
FROM flows
"""

NON_BACKGROUND_SQL = f"""
WITH {DISTINCT_FLOWS}
SELECT flow_id, label FROM flows WHERE label IS DISTINCT FROM 'Background'
"""

HOST_PEER_FREQUENCIES_SQL = f"""
WITH {DISTINCT_FLOWS},
inf AS (SELECT host_addr FROM host_roles WHERE role = 'infected'),
hf AS (
  SELECT i.host_addr AS host,
         CASE WHEN f.src_addr = i.host_addr THEN f.dst_addr ELSE f.src_addr END AS peer, f.start_time
  FROM flows f JOIN inf i ON f.src_addr = i.host_addr OR f.dst_addr = i.host_addr),
g AS (SELECT host, peer, count(*) AS flows, min(start_time) AS first_seen FROM hf GROUP BY host, peer)
SELECT host, peer, flows, round_even(100.0 * flows / sum(flows) OVER (PARTITION BY host), 2) AS pct, first_seen
FROM g
"""

TOP_PEERS_SQL = f"""
WITH hp AS ({HOST_PEER_FREQUENCIES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY flows DESC, first_seen, peer) AS rank FROM hp)
SELECT host, rank::INT AS rank, peer, flows, pct FROM r WHERE rank <= 10
"""

FLOW_WINDOWS_SQL = f"""
WITH {DISTINCT_FLOWS},
g AS (
  SELECT date_trunc('minute', start_time) AS window_start, src_addr,
    sum(packets)::BIGINT AS packets, sum(bytes)::BIGINT AS bytes, sum(flows)::BIGINT AS flows,
    count(DISTINCT dst_addr) AS dst_ips, count(DISTINCT src_port) AS src_ports,
    count(DISTINCT dst_port) AS dst_ports
  FROM flows GROUP BY ALL)
SELECT g.*, CASE WHEN EXISTS (SELECT 1 FROM host_roles r WHERE r.role = 'infected' AND r.host_addr = g.src_addr)
  THEN 1 ELSE 0 END AS label
FROM g
"""

HOST_ROLLUP_SQL = f"""
WITH w AS ({FLOW_WINDOWS_SQL})
SELECT src_addr, count(*) AS windows, sum(packets)::BIGINT AS packets, sum(bytes)::BIGINT AS bytes,
  sum(flows)::BIGINT AS flows, sum(dst_ips)::BIGINT AS dst_ips, sum(src_ports)::BIGINT AS src_ports,
  sum(dst_ports)::BIGINT AS dst_ports, max(label) AS label
FROM w GROUP BY src_addr
"""

_CODED = f"""
{DISTINCT_FLOWS},
lf AS (SELECT * FROM flows WHERE label IS DISTINCT FROM 'Background'),
firsts AS (
  SELECT protocol, start_time, flow_id FROM (
    SELECT protocol, start_time, flow_id,
           row_number() OVER (PARTITION BY protocol ORDER BY start_time, flow_id) AS r FROM lf) WHERE r = 1),
pc AS (SELECT protocol, (row_number() OVER (ORDER BY start_time, flow_id) - 1)::INT AS protocol_code FROM firsts),
cuts AS (SELECT quantile_cont(packets::DOUBLE, [0.25, 0.5, 0.75]) AS c FROM lf),
b AS (
  SELECT lf.flow_id, lf.start_time, lf.src_addr, lf.dst_addr, pc.protocol_code,
         len(list_filter(cuts.c, lambda x: x < lf.packets))::INT AS value_bin
  FROM lf JOIN pc USING (protocol), cuts),
coded AS (
  SELECT *, (protocol_code * (max(value_bin) OVER () + 1) + value_bin)::INT AS code FROM b)
"""

FLOW_DISCRETIZATION_SQL = f"""
WITH {_CODED}
SELECT flow_id, protocol_code, value_bin, code FROM coded
"""

SLIDING_SEQUENCES_SQL = f"""
WITH {_CODED},
hc AS (
  SELECT r.host_addr AS host, c.flow_id, c.start_time, c.code
  FROM coded c JOIN host_roles r ON c.src_addr = r.host_addr OR c.dst_addr = r.host_addr),
ordered AS (
  SELECT host, code,
    row_number() OVER (PARTITION BY host ORDER BY start_time, flow_id) - 1 AS position,
    count(*) OVER (PARTITION BY host) AS n,
    list(code) OVER (PARTITION BY host ORDER BY start_time, flow_id
                     ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS codes
  FROM hc)
SELECT host, position::INT AS position, codes FROM ordered WHERE position <= n - 4 - 1
"""

_COHORTS = f"""
{DISTINCT_FLOWS},
tagged AS (
  SELECT f.*, coalesce(s.role, '') AS sr, coalesce(d.role, '') AS dr
  FROM flows f LEFT JOIN host_roles s ON f.src_addr = s.host_addr LEFT JOIN host_roles d ON f.dst_addr = d.host_addr),
cohort_flows AS (
  SELECT 'infected' AS cohort, * FROM tagged WHERE src_addr = '10.250.1.11' OR dst_addr = '10.250.1.11'
  UNION ALL
  SELECT 'normal', * FROM tagged
  WHERE (sr = 'normal' AND dr <> 'infected') OR (dr = 'normal' AND sr <> 'infected'))
"""

COHORT_FLOW_STATS_SQL = f"""
WITH {_COHORTS},
long AS (
  UNPIVOT (SELECT cohort, duration::DOUBLE AS duration, tos::DOUBLE AS tos, packets::DOUBLE AS packets,
                  bytes::DOUBLE AS bytes, flows::DOUBLE AS flows FROM cohort_flows)
  ON duration, tos, packets, bytes, flows INTO NAME feature VALUE value)
SELECT cohort, feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
  max(value) AS max
FROM long GROUP BY cohort, feature
"""

PROTOCOL_SHARES_SQL = f"""
WITH {_COHORTS},
g AS (SELECT cohort, protocol, count(*) AS flows FROM cohort_flows GROUP BY ALL)
SELECT cohort, protocol, flows, 100.0 * flows / sum(flows) OVER (PARTITION BY cohort) AS share FROM g
"""

PERTURB_FLOWS_SQL = f"""
WITH {DISTINCT_FLOWS},
steps(step, dp, db) AS (VALUES (1, 1, 1), (2, 10, 16), (3, 15, 64), (4, 30, 256), (5, 100, 1024)),
sets(feature_set, up, ub) AS (VALUES ('packets', 1, 0), ('bytes', 0, 1), ('both', 1, 1))
SELECT feature_set, step::INT AS step, flow_id, packets + up * dp AS packets, bytes + ub * db AS bytes
FROM flows, steps, sets WHERE label = 'Botnet'
"""

CONTROL_SERVERS_SQL = f"""
WITH {DISTINCT_FLOWS},
ends AS (
  SELECT src_addr AS addr, dst_addr AS peer, start_time FROM flows WHERE src_addr <> dst_addr
  UNION ALL SELECT dst_addr, src_addr, start_time FROM flows WHERE src_addr <> dst_addr),
marked AS (SELECT e.*, coalesce(r.role = 'infected', false) AS infected
           FROM ends e LEFT JOIN host_roles r ON r.host_addr = e.peer),
counted AS (
  SELECT addr, count(DISTINCT peer) FILTER (infected) AS infected_hosts,
    count(DISTINCT peer) FILTER (NOT infected) AS other_hosts, count(*) FILTER (infected) AS flows,
    min(start_time) FILTER (infected) AS first_seen, max(start_time) FILTER (infected) AS last_seen
  FROM marked WHERE addr NOT IN (SELECT host_addr FROM host_roles) GROUP BY addr),
rated AS (
  SELECT *, infected_hosts / (SELECT count(DISTINCT peer) FROM marked WHERE infected) AS reach,
    infected_hosts / (infected_hosts + other_hosts) AS exclusivity
  FROM counted WHERE infected_hosts > 0)
SELECT *, (infected_hosts >= 2 AND reach >= 0.5 AND exclusivity >= 0.5)::INT AS is_control FROM rated
"""

CONTROL_SERVER_SWEEP_SQL = f"""
WITH servers AS (SELECT addr FROM ({CONTROL_SERVERS_SQL}) WHERE is_control = 1),
parsed AS ({FLOW_TEXT_PARSE_SQL}),
contacts AS (
  SELECT *, CASE WHEN src_ip IN (FROM servers) THEN src_ip ELSE dst_ip END AS server,
    CASE WHEN src_ip IN (FROM servers) THEN dst_ip ELSE src_ip END AS host
  FROM parsed WHERE (src_ip IN (FROM servers)) <> (dst_ip IN (FROM servers)))
SELECT source_file, host, any_value(role) AS role, count(DISTINCT server) AS servers, count(*) AS flows,
  sum(bytes)::BIGINT AS bytes, min(start_time) AS first_contact
FROM contacts LEFT JOIN host_roles ON host_addr = host GROUP BY source_file, host
"""
