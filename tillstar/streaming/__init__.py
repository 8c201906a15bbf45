"""Structured Streaming jobs over delivered extract files.

Per-delivery jobs keep their state as small tables written per micro-batch
(``batch_id=<n>`` folders, overwritten if a batch is retried), so a restart from
the streaming checkpoint neither loses nor repeats a delivery. The hourly
revenue job keeps its state in Spark's own streaming state store.
"""
