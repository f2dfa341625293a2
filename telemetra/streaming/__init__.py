"""The jobs as checkpointed Structured Streaming queries.

Each query keeps its progress and state in a checkpoint folder, so a stopped
query resumes where it left off.  Sinks write micro-batches under their batch
id, which makes a replayed batch replace, not repeat, its output.
"""
