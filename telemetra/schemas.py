"""Column lists of the records and serving tables, and JSON field names on the bus."""

from __future__ import annotations

# The 17 canonical event fields, in message order, with their JSON names.
CANONICAL_FIELDS = (
    ("event_time", "eventTime", "timestamp"),
    ("edge_ingest_time", "edgeIngestTime", "timestamp"),
    ("tenant_id", "tenantId", "string"),
    ("line_id", "lineId", "string"),
    ("process", "process", "string"),
    ("dev_eui", "devEui", "string"),
    ("device_type", "deviceType", "string"),
    ("metric", "metric", "string"),
    ("device_name", "deviceName", "string"),
    ("value_num", "valueNum", "double"),
    ("value_bool", "valueBool", "boolean"),
    ("f_cnt", "fCnt", "int"),
    ("battery_mv", "batteryMv", "int"),
    ("battery_status", "batteryStatus", "string"),
    ("temperature", "temperature", "double"),
    ("humidity", "humidity", "double"),
    ("source_id", "sourceId", "string"),
)
CANONICAL_COLUMNS = tuple(c for c, _, _ in CANONICAL_FIELDS)

# KPI event fields with their JSON names; window bounds are optional on older records.
KPI_FIELDS = (
    ("snapshot_time", "snapshotTime", "timestamp"),
    ("tenant_id", "tenantId", "string"),
    ("line_id", "lineId", "string"),
    ("kpi_type", "kpiType", "string"),
    ("kpi_key", "kpiKey", "string"),
    ("value_num", "valueNum", "double"),
    ("value_text", "valueText", "string"),
    ("value_bool", "valueBool", "boolean"),
    ("window_start", "windowStart", "timestamp"),
    ("window_end", "windowEnd", "timestamp"),
)

# Dead-letter fields with their JSON names.
DEAD_LETTER_FIELDS = (
    ("raw", "raw", "string"),
    ("reason", "reason", "string"),
    ("occurred_at", "occurredAt", "timestamp"),
    ("detail", "detail", "string"),
    ("original", "original", "string"),
)

# Envelope fields written by the edge publisher, in order.
ENVELOPE_FIELDS = ("received_at", "tenant_id", "line_id", "process", "device_type", "metric", "payload")
ROUTING_FIELDS = ("tenant_id", "line_id", "process", "device_type", "metric")

# Message columns, the shape of a record on any topic.
MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")
POSITION = ("topic", "partition", "offset")

# The nine columns every raw serving table starts with.
SHARED_SERVING_COLUMNS = (
    "event_time", "edge_ingest_time", "tenant_id", "line_id", "process",
    "device_type", "metric", "dev_eui", "device_name",
)

# Edge log rows as the gateways store them, plus the file they came from.
EDGE_LOG_COLUMNS = ("source_file", "id", "received_at", "topic", "tenant_id", "line_id", "process",
                    "device_type", "metric", "payload")
