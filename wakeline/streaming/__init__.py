"""Structured Streaming jobs on a live feed.

Progress is tracked in Spark checkpoints, and results are written to plain directories. State that scales with hours or
vessels lives in Spark's state store. Jobs that must accept arbitrarily late data set no watermark. They store state
that scales with ping volume in date-partitioned directories, and each micro-batch reads only the partitions it affects.
"""
