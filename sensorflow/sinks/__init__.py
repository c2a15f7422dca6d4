"""Writers for files, Kafka, Redis hashes, search indexes and JDBC tables.

Each sink has a payload function (DataFrame -> DataFrame of exactly what is
sent) and a writer.  Writers that talk to external services go through
``write_partitions``: one client per partition and batched requests, with
the client supplied by a factory so that tests can substitute a fake.
"""
from sensorflow.sinks.kafka import json_tag_messages, reading_text_messages, write_kafka
from sensorflow.sinks.partitions import write_partitions
from sensorflow.sinks.redis import latest_hash_fields, write_redis_hash
from sensorflow.sinks.search import reading_documents, write_search_index
from sensorflow.sinks.jdbc import upserted_table, write_jdbc_upsert

__all__ = [
    "json_tag_messages",
    "latest_hash_fields",
    "reading_documents",
    "reading_text_messages",
    "upserted_table",
    "write_jdbc_upsert",
    "write_kafka",
    "write_partitions",
    "write_redis_hash",
    "write_search_index",
]
