"""sensorflow: keyed event processing on Apache Spark.

Batch and Structured Streaming jobs over sensor readings, text feeds, card
transactions and metric tags: parsing and routing, word counts, rolling and
windowed aggregates, stateful alerts, and delivery to files, Kafka, Redis,
search indexes and JDBC tables.

Subpackages:

- ``sources``    read the raw tables and feeds (batch and streaming)
- ``functions``  column expressions: tokenizing, field parsing, number text
- ``operators``  DataFrame -> DataFrame building blocks
- ``streaming``  keyed state functions and streaming jobs
- ``sinks``      writers for files, Kafka, Redis, search indexes and JDBC
- ``plans``      the named jobs, each a function of (spark, data_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
