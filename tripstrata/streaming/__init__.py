"""Structured Streaming jobs. Each run processes all new data since the previous run, then stops.

No watermarks are used, because duplicates and reversals must be handled however late they arrive.
State that grows with trip volume is therefore kept in tables partitioned by pickup day instead of
a state store, and each micro-batch reads only the partitions it has rows for.
"""
