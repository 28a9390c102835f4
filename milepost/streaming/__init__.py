"""Structured Streaming jobs that process reports as they arrive in an input directory.

Spark's watermark and state store handle all buffering. Rules that need a track's reports in order
run the batch operators on each micro-batch, since per-key state would send a hot track to one task.
They store each track's latest reports in a keyed table and access only the tracks in the batch.
"""
