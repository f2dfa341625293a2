"""Retransmission dedup on a stream, with the anchor of each key kept in state.

Records are grouped by a hash bucket of their (dev_eui, f_cnt) key, so one
Python call decides many keys; each key's anchor is an entry of a map state
held in RocksDB, and only the entries a micro-batch touches are read or
written.  Within a micro-batch records are decided in arrival order, starting
from the anchors left by earlier batches, so the result equals the batch dedup
wherever micro-batches split.  State grows with the number of keys;
``evict_after_ms`` (off by default) expires an entry that long after its last
update, which bounds state on long runs but lets a later copy pass again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators.dedup import DEDUP_KEY, RAW_ARRIVAL
from telemetra.settings import DEDUP_TTL_MS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_BUCKETS = 256
# Helper columns handed to the Python processor (names must not start with "_").
TIME_MS, BUCKET = "dedup_time_ms", "dedup_bucket"


def ttl_dedup_processor(order: list[str], ttl_ms: int, evict_after_ms: int | None):
    """A processor keeping a record unless it is within the TTL of its key's last kept record.

    The class is built here, not at module level, so that it travels to the
    Python workers by value and they need not import this package.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor

    class TtlDedup(StatefulProcessor):
        def init(self, handle) -> None:
            self.anchors = handle.getMapState("anchors", "dev_eui string, f_cnt int", "anchor long", evict_after_ms)

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            # Only what decides is put together and sorted; the rows themselves stay in the pieces they came in.
            pieces = list(rows)
            deciding = list(dict.fromkeys([*order, "dev_eui", "f_cnt", TIME_MS]))
            pdf = pd.concat([p[deciding] for p in pieces], ignore_index=True).sort_values(order, kind="mergesort")
            known: dict = {}
            changed: set = set()
            kept = np.zeros(len(pdf), bool)
            for row, dev, cnt, t in zip(pdf.index, pdf["dev_eui"], pdf["f_cnt"], pdf[TIME_MS]):
                k = (dev, int(cnt))
                if k not in known:
                    stored = self.anchors.getValue(k) if self.anchors.containsKey(k) else None
                    known[k] = stored[0] if stored is not None else None
                anchor = known[k]
                if anchor is None or t - anchor > ttl_ms:
                    known[k] = int(t)
                    changed.add(k)
                    kept[row] = True
            for k in changed:
                self.anchors.updateValue(k, (known[k],))
            del pdf
            begin = 0
            for piece in pieces:
                yield piece.drop(columns=[TIME_MS, BUCKET]).assign(kept=kept[begin : begin + len(piece)])
                begin += len(piece)

        def close(self) -> None:
            pass

    return TtlDedup()


def dedup_stream(
    parsed: DataFrame,
    key: Sequence[str] = DEDUP_KEY,
    time_col: str = "edge_ingest_time",
    order: Sequence[str] = RAW_ARRIVAL,
    ttl_ms: int = DEDUP_TTL_MS,
    evict_after_ms: int | None = None,
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Parsed records (parse_error null) with ``kept``; records without a full key are kept."""
    spark = parsed.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    ok = parsed.filter(F.col("parse_error").isNull()).withColumn(TIME_MS, F.unix_millis(F.col(time_col)))
    has_key = F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull() & F.col(TIME_MS).isNotNull()
    keyed = ok.filter(has_key).withColumn(BUCKET, F.pmod(F.xxhash64(*key), F.lit(buckets)))
    free = ok.filter(~has_key).drop(TIME_MS).withColumn("kept", F.lit(True))
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in free.schema.fields)
    decided = keyed.groupBy(BUCKET).transformWithStateInPandas(
        ttl_dedup_processor(list(order), ttl_ms, evict_after_ms), out_schema, "Append",
        "ProcessingTime" if evict_after_ms else "None",
    )
    return decided.unionByName(free)
