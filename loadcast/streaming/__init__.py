"""Structured Streaming jobs over the delivery feed and the upload landing directory.

Corrections can arrive months late and must still be applied, so no watermark could safely evict
streaming state. The jobs instead keep their state in the date-partitioned tables they maintain,
and each micro-batch reads and rewrites only the affected partitions. Idempotent batch handlers,
combined with source checkpointing, give exactly-once results across restarts.
"""
