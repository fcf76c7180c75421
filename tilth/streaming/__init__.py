"""Tables updated incrementally by Structured Streaming as loads arrive.

A load may revise an hour of any year, so late data is always accepted and no stream has a watermark.
Per-day and per-load state is kept in Spark's state store. Per-hour state would be as large as the data,
so it is kept in the target tables themselves, and each micro-batch is merged into them.
"""
