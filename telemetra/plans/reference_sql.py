"""Reference SQL for DuckDB stating what several jobs return.

Each constant computes one job's result over the tables registered as views
``edge_logs``, ``raw_messages`` and ``bus_messages`` (DuckDB session time zone
UTC).  They parse JSON with DuckDB's own functions, independently of the Spark
code, and the tests compare the two.  Timestamps are returned as UTC.
"""

# Canonical events read from sensor.parsed: records whose value is a JSON object.
_PARSED_EVENTS = r"""
ev0 AS (
  SELECT *, CASE WHEN coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false)
    THEN value END AS jv
  FROM bus_messages WHERE topic = 'sensor.parsed'
),
ev AS (
  SELECT topic, "partition", "offset", "timestamp",
    try_cast(json_extract_string(jv, '$.edgeIngestTime') AS TIMESTAMPTZ) AS edge_ingest_time,
    json_extract_string(jv, '$.tenantId') AS tenant_id,
    json_extract_string(jv, '$.lineId') AS line_id,
    json_extract_string(jv, '$.process') AS process,
    json_extract_string(jv, '$.devEui') AS dev_eui,
    json_extract_string(jv, '$.deviceType') AS device_type,
    json_extract_string(jv, '$.metric') AS metric,
    try_cast(json_extract_string(jv, '$.valueNum') AS DOUBLE) AS value_num,
    try_cast(json_extract_string(jv, '$.batteryMv') AS INTEGER) AS battery_mv,
    json_extract_string(jv, '$.batteryStatus') AS battery_status,
    json_extract_string(jv, '$.sourceId') AS source_id
  FROM ev0 WHERE jv IS NOT NULL
),
wt AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE device_type WHEN 'PACK_SCALE' THEN 'production' ELSE 'yield' END AS kpi_type,
    tenant_id, line_id, value_num,
    date_trunc('millisecond', coalesce(edge_ingest_time, "timestamp")) AS record_time
  FROM ev WHERE metric = 'WEIGHT' AND device_type IN ('PACK_SCALE', 'UNIT_SCALE')
),
win AS (
  SELECT *,
    make_timestamp((epoch_us(record_time) // 86400000000) * 86400000000) AS window_start,
    make_timestamp((epoch_us(record_time) // 86400000000 + 1) * 86400000000) AS window_end
  FROM wt
),
marked AS (
  SELECT *,
    max(record_time) OVER (PARTITION BY kpi_type, tenant_id, line_id
                           ORDER BY "timestamp", "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM win
)
"""

# Daily total pack-scale weight per tenant, line and UTC day, every weighing counted.
PRODUCTION_PER_DAY = "WITH " + _PARSED_EVENTS + r"""
SELECT tenant_id, line_id, window_start, window_end, coalesce(sum(value_num), 0.0) AS total_weight
FROM win WHERE kpi_type = 'production'
GROUP BY tenant_id, line_id, window_start, window_end
"""

# Daily share of unit weights in [13, 15] per tenant, line and UTC day.
YIELD_PER_DAY = "WITH " + _PARSED_EVENTS + r"""
SELECT tenant_id, line_id, window_start, window_end,
  count(*) FILTER (WHERE value_num >= 13.0 AND value_num <= 15.0 AND NOT isnan(value_num)) AS ok,
  count(value_num) - count(*) FILTER (WHERE value_num >= 13.0 AND value_num <= 15.0 AND NOT isnan(value_num)) AS no,
  CASE WHEN count(value_num) = 0 THEN 0.0 ELSE
    (count(*) FILTER (WHERE value_num >= 13.0 AND value_num <= 15.0 AND NOT isnan(value_num)))::DOUBLE
      / count(value_num) END AS yield_ratio
FROM win WHERE kpi_type = 'yield'
GROUP BY tenant_id, line_id, window_start, window_end
"""

# Weighings of sensor.parsed with their stream time.
WEIGHINGS = "WITH " + _PARSED_EVENTS + r"""
SELECT topic, "partition", "offset", kpi_type, tenant_id, line_id, value_num, record_time FROM wt
"""

# Late-row marking: dropped once window_end + 2 minutes <= running max of record_time.
LATE_MARKS = "WITH " + _PARSED_EVENTS + r"""
SELECT topic, "partition", "offset", kpi_type,
  NOT (window_end + INTERVAL 2 MINUTE <= stream_time) AS kept
FROM marked
"""

# Final daily KPI values of the live job (late rows dropped).
LIVE_DAILY_KPIS = "WITH " + _PARSED_EVENTS + r"""
SELECT tenant_id, line_id, kpi_type,
  CASE kpi_type WHEN 'production' THEN 'total_weight' ELSE 'yield_ratio' END AS kpi_key,
  window_start, window_end,
  CASE kpi_type WHEN 'production' THEN coalesce(sum(value_num), 0.0)
    ELSE CASE WHEN count(value_num) = 0 THEN 0.0 ELSE
      (count(*) FILTER (WHERE value_num >= 13.0 AND value_num <= 15.0 AND NOT isnan(value_num)))::DOUBLE
        / count(value_num) END END AS value_num,
  NULL::VARCHAR AS value_text, NULL::BOOLEAN AS value_bool
FROM marked WHERE NOT (window_end + INTERVAL 2 MINUTE <= stream_time)
GROUP BY tenant_id, line_id, kpi_type, window_start, window_end
"""

# Dropped weighings per KPI type, tenant, line and day.
LATE_WEIGHINGS = "WITH " + _PARSED_EVENTS + r"""
SELECT kpi_type, tenant_id, line_id, window_start, count(*) AS dropped,
  coalesce(sum(value_num), 0.0) AS dropped_weight,
  max((epoch_us(stream_time) - epoch_us(window_end)) // 1000000) AS max_delay
FROM marked WHERE window_end + INTERVAL 2 MINUTE <= stream_time
GROUP BY kpi_type, tenant_id, line_id, window_start
"""

# Day-to-date KPI after each kept weighing, in arrival order.
RUNNING_KPIS = "WITH " + _PARSED_EVENTS + r""",
kept AS (SELECT * FROM marked WHERE NOT (window_end + INTERVAL 2 MINUTE <= stream_time)),
run AS (
  SELECT *,
    sum(value_num) OVER w AS s,
    count(*) FILTER (WHERE value_num >= 13.0 AND value_num <= 15.0 AND NOT isnan(value_num)) OVER w AS ok,
    count(value_num) OVER w AS n
  FROM kept
  WINDOW w AS (PARTITION BY kpi_type, tenant_id, line_id, window_start
               ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT topic, "partition", "offset", kpi_type, tenant_id, line_id, window_start,
  CASE kpi_type WHEN 'production' THEN coalesce(s, 0.0)
    ELSE CASE WHEN n = 0 THEN 0.0 ELSE ok::DOUBLE / n END END AS value_num
FROM run
"""

# Catalog of source ids among canonical events.
SOURCE_CATALOG = "WITH " + _PARSED_EVENTS + r"""
SELECT source_id, count(*) AS rows, count(DISTINCT dev_eui) AS devices,
  min(edge_ingest_time) AS first_edge_time, max(edge_ingest_time) AS last_edge_time,
  count(*) FILTER (WHERE value_num IS NULL OR isnan(value_num)) AS null_values
FROM ev GROUP BY source_id
"""

# Latest battery reading per device.
BATTERY_LATEST = "WITH " + _PARSED_EVENTS + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dev_eui
              ORDER BY edge_ingest_time DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rk,
         count(*) OVER (PARTITION BY dev_eui) AS readings
  FROM ev WHERE dev_eui IS NOT NULL AND edge_ingest_time IS NOT NULL AND battery_mv IS NOT NULL
)
SELECT dev_eui, tenant_id, line_id, edge_ingest_time, battery_mv, battery_status, readings FROM ranked WHERE rk = 1
"""

# Records delivered more than once on any topic.
REDELIVERIES = r"""
WITH m AS (
  SELECT topic, key, value, "offset", "timestamp" FROM raw_messages
  UNION ALL SELECT topic, key, value, "offset", "timestamp" FROM bus_messages
)
SELECT topic, key, value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
  (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 1000 AS spread
FROM m GROUP BY topic, key, value HAVING count(*) >= 2
"""

# KPI events of kpi.event, window bounds optional.
_KPI_EVENTS = r"""
ke0 AS (
  SELECT *, CASE WHEN coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false)
    THEN value END AS jv
  FROM bus_messages WHERE topic = 'kpi.event'
),
ke AS (
  SELECT topic, "partition", "offset", "timestamp",
    try_cast(json_extract_string(jv, '$.snapshotTime') AS TIMESTAMPTZ) AS snapshot_time,
    json_extract_string(jv, '$.tenantId') AS tenant_id,
    json_extract_string(jv, '$.lineId') AS line_id,
    json_extract_string(jv, '$.kpiType') AS kpi_type,
    json_extract_string(jv, '$.kpiKey') AS kpi_key,
    try_cast(json_extract_string(jv, '$.valueNum') AS DOUBLE) AS value_num,
    try_cast(json_extract_string(jv, '$.windowStart') AS TIMESTAMPTZ) AS window_start,
    try_cast(json_extract_string(jv, '$.windowEnd') AS TIMESTAMPTZ) AS window_end
  FROM ke0 WHERE jv IS NOT NULL
)
"""

# Rows of derived.kpi, one per KPI update record.
KPI_ROWS = "WITH " + _KPI_EVENTS + r"""
SELECT topic, "partition", "offset", snapshot_time, tenant_id, line_id, kpi_type, kpi_key, value_num,
  window_start, window_end FROM ke
"""

# Latest KPI value per tenant, line, KPI type and window.
LATEST_KPIS = "WITH " + _KPI_EVENTS + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, line_id, kpi_type, window_start
      ORDER BY snapshot_time DESC NULLS LAST, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rk,
    count(*) OVER (PARTITION BY tenant_id, line_id, kpi_type, window_start) AS updates
  FROM ke WHERE window_start IS NOT NULL
)
SELECT tenant_id, line_id, kpi_type, window_start, window_end, kpi_key, value_num, snapshot_time, updates
FROM ranked WHERE rk = 1
"""

# Rows replayed per edge log file (no cutoff: every row).
REPLAY_COUNTS = r"""
SELECT source_file, count(*) AS replayed_rows FROM edge_logs
WHERE try_cast(received_at AS TIMESTAMPTZ) > TIMESTAMPTZ '1970-01-01 00:00:00+00'
GROUP BY source_file
"""

# Device key found in each edge row's payload text.
DEVICE_KEYS = r"""
SELECT source_file, id, nullif(regexp_extract(payload, '"devEui"\s*:\s*"([^"]+)"', 1), '') AS device_key
FROM edge_logs
"""

# Raw records parsed: envelope, uplink, frame and reading, with the outcome.
_RAW_PARSED = r"""
env AS (
  SELECT topic, "partition", "offset", "timestamp", key, value,
    (value IS NULL OR (value <> '' AND NOT json_valid(value))) AS bad_json,
    coalesce(json_type(CASE WHEN value <> '' AND json_valid(value) THEN value END) = 'OBJECT', false) AS is_obj
  FROM raw_messages WHERE topic IN ('sensor.env.raw', 'sensor.scale.raw', 'machine.raw')
),
env1 AS (SELECT *, CASE WHEN is_obj THEN value END AS jv FROM env),
env2 AS (
  SELECT *, json_extract_string(jv, '$.received_at') AS recv FROM env1
),
env3 AS (
  SELECT *,
    CASE WHEN regexp_full_match(recv, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
         THEN try_cast(recv AS TIMESTAMPTZ) END AS recv_ts
  FROM env2
),
env4 AS (
  SELECT *, bad_json OR (recv IS NOT NULL AND recv <> '' AND recv_ts IS NULL) AS env_failed FROM env3
),
env5 AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, env_failed,
    CASE WHEN NOT env_failed THEN recv_ts END AS edge_ingest_time,
    CASE WHEN NOT env_failed THEN json_extract_string(jv, '$.tenant_id') END AS tenant_id,
    CASE WHEN NOT env_failed THEN json_extract_string(jv, '$.line_id') END AS line_id,
    CASE WHEN NOT env_failed THEN json_extract_string(jv, '$.process') END AS process,
    CASE WHEN NOT env_failed THEN json_extract_string(jv, '$.device_type') END AS device_type,
    CASE WHEN NOT env_failed THEN json_extract_string(jv, '$.metric') END AS metric,
    CASE WHEN NOT env_failed THEN json_extract_string(jv, '$.payload') END AS payload
  FROM env4
),
up AS (
  SELECT *,
    (payload IS NOT NULL AND payload <> '' AND NOT json_valid(payload)) AS bad_payload,
    coalesce(json_type(CASE WHEN payload <> '' AND json_valid(payload) THEN payload END) = 'OBJECT', false) AS pobj
  FROM env5
),
up1 AS (SELECT *, CASE WHEN pobj THEN payload END AS jp FROM up),
up2 AS (
  SELECT *,
    nullif(CASE WHEN json_exists(jp, '$.eventTime')
         THEN json_extract_string(jp, '$.eventTime') ELSE json_extract_string(jp, '$.time') END, '') AS dev_text,
    json_type(jp, '$.fCnt') AS fcnt_type,
    try_cast(json_extract_string(jp, '$.fCnt') AS DOUBLE) AS fcnt_num,
    json_extract_string(jp, '$.fCnt') AS fcnt_text
  FROM up1
),
up3 AS (
  SELECT *,
    CASE WHEN regexp_full_match(dev_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
         THEN try_cast(dev_text AS TIMESTAMPTZ) END AS dev_ts
  FROM up2
),
up4 AS (
  SELECT *, env_failed OR bad_payload OR (dev_text IS NOT NULL AND dev_ts IS NULL) AS failed FROM up3
),
up5 AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, failed,
    edge_ingest_time, tenant_id, line_id, process, device_type, metric,
    CASE WHEN NOT failed THEN dev_ts END AS event_time,
    CASE WHEN NOT failed THEN json_extract_string(jp, '$.deviceInfo.devEui') END AS dev_eui,
    CASE WHEN NOT failed THEN json_extract_string(jp, '$.deviceInfo.deviceName') END AS device_name,
    CASE WHEN failed OR fcnt_type IS NULL THEN NULL
         WHEN fcnt_type = 'BOOLEAN' THEN CASE WHEN fcnt_text = 'true' THEN 1 ELSE 0 END
         WHEN fcnt_num > -2147483649 AND fcnt_num < 2147483648 THEN trunc(fcnt_num)::INTEGER
         ELSE 0 END AS f_cnt,
    CASE WHEN NOT failed THEN json_extract_string(jp, '$.data') END AS data,
    CASE WHEN NOT failed AND json_type(jp, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN json_extract_string(jp, '$.value')::DOUBLE END AS seeded
  FROM up4
),
fr AS (
  SELECT *,
    CASE WHEN regexp_full_match(data, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?')
         THEN hex(from_base64(data || repeat('=', CASE WHEN right(data, 1) = '=' THEN 0
                                                       ELSE (4 - length(data) % 4) % 4 END))) END AS hx
  FROM up5
),
fr2 AS (
  SELECT *, CASE WHEN length(hx) >= 12 THEN ('0x' || substr(hx, 1, 4))::INTEGER END AS w0,
    CASE WHEN length(hx) >= 12 THEN ('0x' || substr(hx, 5, 4))::INTEGER END AS w1,
    CASE WHEN length(hx) >= 12 THEN ('0x' || substr(hx, 9, 4))::INTEGER END AS w2
  FROM fr
),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, failed,
    event_time, edge_ingest_time, tenant_id, line_id, process, dev_eui, device_type, metric, device_name,
    w0 & 16383 AS battery_mv,
    ['ULTRA_LOW', 'LOW', 'OK', 'GOOD'][(w0 >> 14) + 1] AS battery_status,
    (CASE WHEN w1 >= 32768 THEN w1 - 65536 ELSE w1 END) / 100.0 AS temperature,
    w2 / 10.0 AS humidity,
    f_cnt,
    CASE WHEN w0 IS NOT NULL AND metric = 'TEMP' THEN (CASE WHEN w1 >= 32768 THEN w1 - 65536 ELSE w1 END) / 100.0
         WHEN w0 IS NOT NULL AND metric = 'HUMIDITY' THEN w2 / 10.0
         WHEN w0 IS NOT NULL AND metric = 'BATTERY_MV' THEN (w0 & 16383)::DOUBLE
         ELSE seeded END AS value_num,
    CASE WHEN failed THEN 'PARSE_FAILED'
         WHEN edge_ingest_time IS NULL OR dev_eui IS NULL OR metric IS NULL THEN 'NULL_EVENT'
         ELSE 'VALID' END AS outcome,
    CASE WHEN failed THEN NULL WHEN edge_ingest_time IS NULL THEN 'edge_ingest_time'
         WHEN dev_eui IS NULL THEN 'dev_eui' WHEN metric IS NULL THEN 'metric' END AS detail,
    epoch_ms(edge_ingest_time) AS t
  FROM fr2
),
keyed AS (
  SELECT topic, "partition", "offset", dev_eui, f_cnt, t,
    row_number() OVER (PARTITION BY dev_eui, f_cnt ORDER BY "timestamp", topic, "partition", "offset") AS rn
  FROM parsed WHERE NOT failed AND dev_eui IS NOT NULL AND f_cnt IS NOT NULL AND t IS NOT NULL
),
chain AS (
  SELECT dev_eui, f_cnt, rn, t AS anchor, true AS kept, topic, "partition", "offset" FROM keyed WHERE rn = 1
  UNION ALL
  SELECT k.dev_eui, k.f_cnt, k.rn,
    CASE WHEN k.t - c.anchor > 1800000 THEN k.t ELSE c.anchor END,
    k.t - c.anchor > 1800000, k.topic, k."partition", k."offset"
  FROM chain c JOIN keyed k ON k.dev_eui = c.dev_eui AND k.f_cnt = c.f_cnt AND k.rn = c.rn + 1
),
decided AS (
  SELECT p.*, coalesce(c.kept, true) AS kept
  FROM parsed p LEFT JOIN chain c ON p.topic = c.topic AND p."partition" = c."partition" AND p."offset" = c."offset"
  WHERE NOT p.failed
)
"""

# Outcome and missing field of every raw record, before dedup.
RAW_OUTCOMES = "WITH RECURSIVE " + _RAW_PARSED + r"""
SELECT topic, "partition", "offset", outcome, detail FROM parsed
"""

# Decoded frame fields of every raw record.
RAW_FRAMES = "WITH RECURSIVE " + _RAW_PARSED + r"""
SELECT topic, "partition", "offset", battery_mv, battery_status, temperature, humidity FROM parsed
"""

# Dedup decision of every raw record that parsed.
DEDUP_DECISIONS = "WITH RECURSIVE " + _RAW_PARSED + r"""
SELECT topic, "partition", "offset", kept FROM decided
"""

# Canonical events of the parser job: parsed, kept by dedup and valid.
PARSER_CANONICAL_EVENTS = "WITH RECURSIVE " + _RAW_PARSED + r"""
SELECT topic, "partition", "offset", event_time, edge_ingest_time, tenant_id, line_id, process, dev_eui,
  device_type, metric, device_name, value_num, NULL::BOOLEAN AS value_bool, f_cnt, battery_mv, battery_status,
  temperature, humidity,
  concat_ws('.', coalesce(tenant_id, 'UNKNOWN'), coalesce(line_id, 'UNKNOWN'), coalesce(process, 'UNKNOWN'),
            coalesce(device_type, 'UNKNOWN'), coalesce(metric, 'UNKNOWN')) AS source_id
FROM decided WHERE kept AND outcome = 'VALID'
"""

# Dead letters of the parser job (processing time left out).
PARSER_DEAD_LETTERS = "WITH RECURSIVE " + _RAW_PARSED + r"""
SELECT topic, "partition", "offset", 'PARSE_FAILED' AS reason, coalesce(value, 'null') AS raw, value AS original,
  NULL::VARCHAR AS detail
FROM parsed WHERE failed
UNION ALL
SELECT topic, "partition", "offset", 'NULL_EVENT', NULL, value, detail FROM decided
WHERE kept AND outcome = 'NULL_EVENT'
"""

# Envelope fields of every raw record.
RAW_ENVELOPES = "WITH RECURSIVE " + _RAW_PARSED + r"""
SELECT topic, "partition", "offset", edge_ingest_time, tenant_id, line_id, process, device_type, metric, payload,
  CASE WHEN env_failed THEN 'PARSE_FAILED' END AS parse_error
FROM env5
"""

# Uplink fields of every raw record.
RAW_UPLINKS = "WITH RECURSIVE " + _RAW_PARSED + r"""
SELECT topic, "partition", "offset", event_time, dev_eui, device_name, f_cnt, data, seeded AS value_num,
  CASE WHEN failed THEN 'PARSE_FAILED' END AS parse_error
FROM up5
"""

# Reading of every record that parsed.
METRIC_VALUES = "WITH RECURSIVE " + _RAW_PARSED + r"""
SELECT topic, "partition", "offset", metric, value_num FROM parsed WHERE NOT failed
"""

# Stream time of every raw record and every sensor.parsed record.
EVENT_TIMES = "WITH RECURSIVE " + _RAW_PARSED + r""",
bus AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false)
      THEN try_cast(json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.edgeIngestTime') AS TIMESTAMPTZ)
      END AS edge_ingest_time
  FROM bus_messages WHERE topic = 'sensor.parsed'
),
both_kinds AS (
  SELECT topic, "partition", "offset", "timestamp", edge_ingest_time FROM env5
  UNION ALL SELECT topic, "partition", "offset", "timestamp", edge_ingest_time FROM bus
)
SELECT topic, "partition", "offset", date_trunc('millisecond', coalesce(edge_ingest_time, "timestamp")) AS record_time,
  edge_ingest_time IS NULL AS from_broker
FROM both_kinds
"""

# Records per topic and UTC day by final outcome of the parser job.
OUTCOME_SUMMARY = "WITH RECURSIVE " + _RAW_PARSED + r""",
final AS (
  SELECT p.topic, p."timestamp", p.edge_ingest_time,
    CASE WHEN p.failed THEN 'parse_failed' WHEN NOT d.kept THEN 'duplicate'
         WHEN p.outcome = 'NULL_EVENT' THEN 'null_event' ELSE 'valid' END AS o
  FROM parsed p LEFT JOIN decided d ON p.topic = d.topic AND p."partition" = d."partition" AND p."offset" = d."offset"
)
SELECT topic, CAST(date_trunc('millisecond', coalesce(edge_ingest_time, "timestamp")) AS DATE) AS day,
  count(*) AS records, count(*) FILTER (WHERE o = 'parse_failed') AS parse_failed,
  count(*) FILTER (WHERE o = 'duplicate') AS duplicate, count(*) FILTER (WHERE o = 'null_event') AS null_event,
  count(*) FILTER (WHERE o = 'valid') AS valid
FROM final GROUP BY 1, 2
"""

# Per device: keyed records, kept, dropped, most copies of one counter, distinct counters.
DEDUP_AUDIT = "WITH RECURSIVE " + _RAW_PARSED + r""",
per_counter AS (
  SELECT dev_eui, f_cnt, count(*) AS copies, count(*) FILTER (WHERE kept) AS kept FROM decided
  WHERE dev_eui IS NOT NULL AND f_cnt IS NOT NULL AND edge_ingest_time IS NOT NULL GROUP BY 1, 2
)
SELECT dev_eui, sum(copies)::BIGINT AS keyed, sum(kept)::BIGINT AS kept, (sum(copies) - sum(kept))::BIGINT AS dropped,
  max(copies) AS max_copies, count(*) AS counters
FROM per_counter GROUP BY dev_eui
"""

# Daily KPIs from the raw topics: canonical events, weighings, late dropping by raw arrival.
RAW_DAILY_KPIS = "WITH RECURSIVE " + _RAW_PARSED + r""",
w AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE device_type WHEN 'PACK_SCALE' THEN 'production' ELSE 'yield' END AS kpi_type,
    tenant_id, line_id, value_num, date_trunc('millisecond', edge_ingest_time) AS record_time
  FROM decided WHERE kept AND outcome = 'VALID' AND metric = 'WEIGHT' AND device_type IN ('PACK_SCALE', 'UNIT_SCALE')
),
win AS (
  SELECT *, make_timestamp((epoch_us(record_time) // 86400000000) * 86400000000) AS window_start,
    make_timestamp((epoch_us(record_time) // 86400000000 + 1) * 86400000000) AS window_end,
    max(record_time) OVER (PARTITION BY kpi_type, tenant_id, line_id ORDER BY "timestamp", topic, "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM w
)
SELECT tenant_id, line_id, kpi_type,
  CASE kpi_type WHEN 'production' THEN 'total_weight' ELSE 'yield_ratio' END AS kpi_key, window_start, window_end,
  CASE kpi_type WHEN 'production' THEN coalesce(sum(value_num), 0.0)
    ELSE CASE WHEN count(value_num) = 0 THEN 0.0 ELSE
      (count(*) FILTER (WHERE value_num >= 13.0 AND value_num <= 15.0 AND NOT isnan(value_num)))::DOUBLE
        / count(value_num) END END AS value_num
FROM win WHERE NOT (window_end + INTERVAL 2 MINUTE <= stream_time)
GROUP BY tenant_id, line_id, kpi_type, window_start, window_end
"""

# Edge log rows with their receive time as an instant.
_EDGE_ROWS = r"""
edge AS (
  SELECT source_file, id,
    CASE WHEN regexp_full_match(received_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})')
         THEN try_cast(received_at AS TIMESTAMPTZ) END AS received_at,
    topic, tenant_id, line_id, process, device_type, metric, payload
  FROM edge_logs
)
"""

EDGE_ROWS = "WITH " + _EDGE_ROWS + "SELECT * FROM edge"

# The first 1000 rows of each file, oldest first, ties by id.
EARLIEST_ROWS = "WITH " + _EDGE_ROWS + r""",
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY received_at, id) AS rn FROM edge
  WHERE received_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
)
SELECT source_file, rn::INTEGER AS rn, id, received_at, topic, payload FROM numbered WHERE rn <= 1000
"""

# Pages of at most 1000 rows per file in receive order.
PAGE_PLAN = "WITH " + _EDGE_ROWS + r""",
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY received_at, id) AS rn FROM edge
  WHERE received_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
),
paged AS (SELECT *, ((rn - 1) // 1000 + 1)::INTEGER AS page FROM numbered)
SELECT source_file, page, count(*)::INTEGER AS rows,
  arg_min(received_at, rn) AS first_received_at, arg_min(id, rn) AS first_id,
  arg_max(received_at, rn) AS last_received_at, arg_max(id, rn) AS last_id
FROM paged GROUP BY source_file, page
"""

# Per edge log file: rows, rows received earlier than a row written before them, and the largest lag.
LATE_WRITTEN_ROWS = "WITH " + _EDGE_ROWS + r""",
scanned AS (
  SELECT source_file, received_at,
    max(received_at) OVER (PARTITION BY source_file ORDER BY id, received_at
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM edge WHERE received_at IS NOT NULL
)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE received_at < latest) AS late_rows,
  max(CASE WHEN received_at < latest THEN (epoch_us(latest) - epoch_us(received_at)) // 1000 END) AS max_lag_ms
FROM scanned GROUP BY source_file
"""
