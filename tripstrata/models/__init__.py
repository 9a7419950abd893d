"""Statistical models of the trips in the Gold layer.

Spark aggregates trips into exact counts and sums whose cardinality is bounded by the 265 zones, the
hours or the calendar. Models are fitted on the driver from these aggregates alone, so a fit scans
the fact table once and its result does not depend on partitioning.
"""
