"""Parsing of raw topic records into canonical sensor events.

A raw record's value is an envelope (gateway receive time, five routing fields
and the device uplink as text).  The uplink carries device time, identity,
frame counter, a base64 sensor frame and, for scales and machines, a reading.
Every step keeps all input rows; failures are marked, never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.frames import decode_frame, frame_bytes
from telemetra.functions.identity import source_id
from telemetra.functions.json_parse import with_parsed_json
from telemetra.functions.times import parse_instant
from telemetra.schemas import CANONICAL_COLUMNS, ROUTING_FIELDS
from telemetra.settings import DEFAULT_VALUE_PATH, ensure_parser_settings

PARSE_FAILED = "PARSE_FAILED"
NULL_EVENT = "NULL_EVENT"
VALID = "VALID"

_CORRUPT = "_corrupt"
# Strict JSON, as the devices' JSON library reads it.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

ENVELOPE_SCHEMA = (
    "received_at string, tenant_id string, line_id string, process string, "
    "device_type string, metric string, payload string, " + f"{_CORRUPT} string"
)

_UPLINK_FIELDS = ("eventTime", "time", "deviceInfo", "fCnt", "data")
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _not_json(text: Column, parsed: str) -> Column:
    """True when the text is not JSON at all (a valid non-object value is not an error)."""
    return (F.col(parsed)[_CORRUPT].isNotNull() & F.try_parse_json(text).isNull()) | F.col(f"{parsed}_broken")


def parse_envelope(raw: DataFrame, value_col: str = "value", zoneless: bool = False) -> DataFrame:
    """Add edge_ingest_time, the five routing fields, payload and parse_error.

    parse_error is PARSE_FAILED for a null value, text that is not JSON, or a
    non-empty received_at that is not an ISO instant with seconds and a zone; the
    other added columns are then null.  An empty value or a JSON value that is not
    an object gives nulls and no error.  With ``zoneless``, a time without a zone is UTC.
    """
    ensure_parser_settings(raw.sparkSession)
    v = F.col(value_col)
    df = with_parsed_json(raw, v, ENVELOPE_SCHEMA, JSON_OPTIONS, "_env")
    received = F.col("_env.received_at")
    # Each intermediate is its own column so the optimizer evaluates it once per row.
    df = df.withColumn("_edge_time", parse_instant(received, zoneless=zoneless))
    df = df.withColumn("_failed", (
        v.isNull()
        | _not_json(v, "_env")
        | (received.isNotNull() & (received != "") & F.col("_edge_time").isNull())
    ))
    ok = ~F.col("_failed")
    cols = {"edge_ingest_time": F.when(ok, F.col("_edge_time"))}
    for name in ROUTING_FIELDS + ("payload",):
        cols[name] = F.when(ok, F.col(f"_env.{name}"))
    cols["parse_error"] = F.when(F.col("_failed"), F.lit(PARSE_FAILED))
    return _finish(df, cols, ("_env", "_env_broken", "_edge_time", "_failed"))


def _finish(df: DataFrame, cols: dict[str, Column], scratch: tuple[str, ...]) -> DataFrame:
    """One projection that sets ``cols`` and leaves out the scratch columns."""
    keep = [F.col(f"`{c}`") for c in df.columns if c not in cols and c not in scratch]
    return df.select(*keep, *[c.alias(n) for n, c in cols.items()])


def _split_path(path: str) -> tuple[str, str]:
    if not path.startswith("$."):
        raise ValueError(f"value path must start with '$.': {path}")
    head, _, rest = path[2:].partition(".")
    return head, ("$." + rest) if rest else "$"


def parse_uplink(df: DataFrame, value_path: str | None = DEFAULT_VALUE_PATH, zoneless: bool = False) -> DataFrame:
    """Add event_time, dev_eui, device_name, f_cnt, data and the seeded value_num.

    Works on the ``payload`` and ``parse_error`` columns of parse_envelope.  A
    malformed payload or a non-empty unparseable device time sets PARSE_FAILED.
    ``eventTime`` wins whenever the key exists, even holding null; otherwise
    ``time`` is used.  The frame counter is lenient: numbers truncate toward zero,
    numeric text is read as a number, booleans give 1 or 0, and JSON null, other
    text or values beyond 32 bits give 0; only an absent counter is null.
    ``value_num`` is the JSON number at ``value_path``, or null.
    """
    ensure_parser_settings(df.sparkSession)
    fields = list(_UPLINK_FIELDS)
    head, rest = (None, None)
    if value_path:
        head, rest = _split_path(value_path)
        if head not in fields:
            fields.append(head)
    schema = ", ".join(f"`{f}` variant" for f in fields) + f", {_CORRUPT} string"
    payload = F.col("payload")
    df = with_parsed_json(df, payload, schema, JSON_OPTIONS, "_up")

    def text(field: str, path: str = "$") -> Column:
        return F.try_variant_get(F.col(f"_up.`{field}`"), path, "string")

    df = df.withColumns({
        "_dev_text": F.nullif(
            F.when(F.col("_up.eventTime").isNotNull(), text("eventTime")).otherwise(text("time")), F.lit("")
        ),
        "_fd": F.try_variant_get(F.col("_up.fCnt"), "$", "double"),
    })
    df = df.withColumn("_dev_time", parse_instant(F.col("_dev_text"), zoneless=zoneless))
    already = F.col("parse_error").isNotNull()
    df = df.withColumn("_fail_here", ~already & (
        (payload.isNotNull() & _not_json(payload, "_up"))
        | (F.col("_dev_text").isNotNull() & F.col("_dev_time").isNull())
    ))
    ok = ~already & ~F.col("_fail_here")

    fd = F.col("_fd")
    in_range = (fd > F.lit(-2147483649.0)) & (fd < F.lit(2147483648.0))
    truncated = F.when(fd >= 0, F.floor(fd)).otherwise(F.ceil(fd))
    f_cnt = F.when(F.col("_up.fCnt").isNull(), F.lit(None)).when(in_range, truncated).otherwise(F.lit(0)).cast("int")

    if value_path:
        seeded = F.col(f"_up.`{head}`")
        if rest != "$":
            seeded = F.try_variant_get(seeded, rest, "variant")
        is_number = F.schema_of_variant(seeded).rlike(_NUMERIC_VARIANT)
        value_num = F.when(is_number, F.try_variant_get(seeded, "$", "double"))
    else:
        value_num = F.lit(None).cast("double")

    cols = {
        "event_time": F.when(ok, F.col("_dev_time")),
        "dev_eui": F.when(ok, text("deviceInfo", "$.devEui")),
        "device_name": F.when(ok, text("deviceInfo", "$.deviceName")),
        "f_cnt": F.when(ok, f_cnt),
        "data": F.when(ok, text("data")),
        "value_num": F.when(ok, value_num),
        "parse_error": F.when(already | F.col("_fail_here"), F.lit(PARSE_FAILED)),
    }
    return _finish(df, cols, ("_up", "_up_broken", "_dev_text", "_dev_time", "_fd", "_fail_here"))


def decode_sensor_frames(df: DataFrame, data_col: str = "data") -> DataFrame:
    """Add battery_mv, battery_status, temperature and humidity decoded from the frame.

    Invalid, empty or short frames give four nulls; the record stays valid.
    """
    d = df.withColumn("_frame", frame_bytes(F.col(data_col)))
    return _finish(d, decode_frame(F.col("_frame")), ("_frame",))


def select_metric_value(df: DataFrame) -> DataFrame:
    """Set value_num from the metric: decoded TEMP, HUMIDITY or BATTERY_MV, else the seeded value."""
    metric = F.col("metric")
    decoded = F.col("battery_mv").isNotNull()
    value = (
        F.when(decoded & (metric == "TEMP"), F.col("temperature"))
        .when(decoded & (metric == "HUMIDITY"), F.col("humidity"))
        .when(decoded & (metric == "BATTERY_MV"), F.col("battery_mv").cast("double"))
        .otherwise(F.col("value_num"))
    )
    return df.withColumn("value_num", value)


def classify(df: DataFrame) -> DataFrame:
    """Add outcome (VALID, PARSE_FAILED or NULL_EVENT) and detail, the first missing field."""
    missing = (
        F.when(F.col("edge_ingest_time").isNull(), F.lit("edge_ingest_time"))
        .when(F.col("dev_eui").isNull(), F.lit("dev_eui"))
        .when(F.col("metric").isNull(), F.lit("metric"))
    )
    failed = F.col("parse_error").isNotNull()
    outcome = F.when(failed, F.lit(PARSE_FAILED)).when(missing.isNotNull(), F.lit(NULL_EVENT)).otherwise(F.lit(VALID))
    return df.withColumns({"outcome": outcome, "detail": F.when(~failed, missing)})


def parse_raw_records(raw: DataFrame, value_path: str | None = DEFAULT_VALUE_PATH) -> DataFrame:
    """Envelope, uplink, frame and reading of every raw record, with its outcome; no dedup."""
    df = parse_envelope(raw)
    return classify(parse_records_after_envelope(df, value_path))


def parse_records_after_envelope(df: DataFrame, value_path: str | None = DEFAULT_VALUE_PATH, zoneless: bool = False) -> DataFrame:
    """The steps after the envelope, for rows whose envelope columns are already known."""
    return select_metric_value(decode_sensor_frames(parse_uplink(df, value_path, zoneless)))


def canonical_columns() -> list[Column]:
    """The 17 canonical fields of a parsed record; value_bool is never set by the parser."""
    cols = []
    for name in CANONICAL_COLUMNS:
        if name == "value_bool":
            cols.append(F.lit(None).cast("boolean").alias(name))
        elif name == "source_id":
            cols.append(
                source_id(F.col("tenant_id"), F.col("line_id"), F.col("process"), F.col("device_type"),
                          F.col("metric")).alias(name)
            )
        else:
            cols.append(F.col(name))
    return cols


def to_canonical(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records projected to the canonical event, with the ``keep`` columns first."""
    return parsed.filter(F.col("outcome") == VALID).select(*keep, *canonical_columns())
