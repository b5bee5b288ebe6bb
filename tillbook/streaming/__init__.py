"""Structured Streaming jobs.

Store uploads can arrive days late and the change feed contains duplicates, so these jobs never
drop late data. The state store holds counters, bit flags and serial numbers, never tickets or
documents. Those are stored in partitioned tables; each micro-batch reads only affected partitions.
"""
