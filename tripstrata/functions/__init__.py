"""Column functions that use only Spark built-ins.

A ``str`` argument is a column name or a SQL expression. Functions applied to every column of
a wide record are written as SQL strings, which need one JVM call per expression instead of one
per operator.
"""
