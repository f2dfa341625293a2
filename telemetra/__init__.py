"""Factory sensor telemetry on Spark.

The package turns raw gateway logs and message-bus records into canonical sensor
events, daily production and yield KPIs and four serving tables, using the same
DataFrame operators in batch and in Structured Streaming.

Layout:
    functions/  column expressions (time parsing, frame decoding, JSON encoding)
    sources/    readers for edge log files and message topics
    operators/  DataFrame-to-DataFrame steps (parse, dedup, KPIs, routing, reports)
    sinks/      message and serving-table writers
    plans/      whole jobs composed from the operators, run over a table folder
    streaming/  the same jobs as checkpointed Structured Streaming queries
"""

__version__ = "0.1.0"
