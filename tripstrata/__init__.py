"""A Spark pipeline that transforms monthly taxi trip files into an audited star schema.

``sources`` reads and writes tables, ``layers`` defines the Bronze, Silver and Gold
transformations, and ``plans`` contains the jobs that run them. ``quality``, ``reports`` and
``models`` analyze the output, and ``streaming`` updates tables incrementally as records
arrive. ``functions`` and ``operators`` provide generic utilities with no taxi-specific logic.
"""

__version__ = "0.2.0"
