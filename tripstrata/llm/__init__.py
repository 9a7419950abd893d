"""Operators that prepare a text corpus for training a language model.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Each operator reads only
its documented columns. Operators that add columns overwrite input columns of the same name and pass
all others through.

Intermediate results are materialized as Parquet under ``spark.checkpoint.dir``, so losing an executor
reruns only its active tasks. Per-key aggregates are materialized there before being joined back to
their rows: both sides of the join are then plain shuffles, so AQE can split skewed partitions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
