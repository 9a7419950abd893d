"""Reusable DataFrame operators, parameterized by columns, keys and rules.

None of them forces a broadcast. Spark broadcasts a join side when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise. Large inputs are pre-aggregated
before joins wherever that does not change the result.
"""
