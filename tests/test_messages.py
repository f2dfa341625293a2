"""Messages written by topic."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from telemetra.sinks.messages import OPEN_TOPICS, read_written, write_messages
from telemetra.sources.spread import spread

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def test_topics_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    """Files of several topics are open at once, so that no task sorts its rows; more topics than that are whole too."""
    seen, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(spark.conf.get(WRITERS)), write(self, *a, **k))[1])
    before = spark.conf.get(WRITERS)
    topic = F.concat(F.lit("topic-"), F.col("id") % (2 * OPEN_TOPICS))
    rows = spark.range(0, 1000, 1, 2).select(topic.alias("topic"), F.col("id").cast("string").alias("key"), F.lit("v").alias("value"))
    for _ in range(2):
        write_messages(rows, str(tmp_path / "out"), 0)
    assert seen == [str(OPEN_TOPICS)] * 2 and spark.conf.get(WRITERS) == before
    got = read_written(spark, str(tmp_path / "out")).select("topic", "key", "value")
    assert sorted(got.collect()) == sorted(rows.collect())


def test_small_inputs_are_spread_without_a_sort(spark, tmp_path):
    spark.range(1000).withColumn("name", F.lit("a")).coalesce(1).write.parquet(str(tmp_path / "in"))
    rows = spread(spark.read.parquet(str(tmp_path / "in")), "name", "id")
    assert "RoundRobin" not in rows._jdf.queryExecution().executedPlan().toString()
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and sum(sizes) == 1000 and max(sizes) < 400
