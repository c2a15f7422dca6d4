"""Raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns what it keeps,
with the same columns; the last returns token pieces.  ``run`` writes every
stage as Parquet below ``spark.checkpoint.dir`` and reads it back, so a lost
executor costs at most one stage's tasks.

Ids may be null or shared: stages that keep or drop documents judge every row
by its own text.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.contamination import contaminated_documents
from sensorflow.llm.packing import pack_documents
from sensorflow.llm.quality import quality_scores
from sensorflow.llm.repeats import remove_repeats
from sensorflow.llm.simhash import simhash_groups
from sensorflow.session import new_run_dir
from sensorflow.sources.tables import read_table


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, equal only for rows with the same id, null or not, and the same text."""
    return docs.withColumn("row_key", F.struct("doc_id", F.xxhash64("text").alias("text")))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    keyed = _with_row_key(docs)
    good = quality_scores(keyed, id_col="row_key").where("kept").select("row_key")
    return keyed.join(good, "row_key", "left_semi").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    A null id counts as the smallest.  Rows with the same id and text are one
    document and stay together.
    """
    keyed = _with_row_key(docs)
    groups = simhash_groups(keyed, id_col="row_key", shingle=4, max_bits=4)
    first = groups.where("row_key = component_id").select("row_key")
    return keyed.join(first, "row_key", "left_semi").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds too.

    Documents without an id come first, each on its own.  Other rows that share
    an id are taken as copies of one document.
    """
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    own = F.lit(-(1 << 62)) - F.shiftrightunsigned(F.xxhash64("text"), 2)  # below any usual id
    numbered = docs.withColumn("given_id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", own))
    cut = remove_repeats(numbered, length=50, carry=[*others, "given_id"], as_text=True).withColumn("doc_id", F.col("given_id"))
    return cut.withColumn("text", F.col("kept")).withColumn("n_chars", F.length("kept").cast("long")).select(docs.columns)


def benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed = _with_row_key(docs)
    leaks = contaminated_documents(keyed, read_table(spark, data_dir, "benchmark"), id_col="row_key")
    return keyed.join(leaks.select("row_key"), "row_key", "left_anti").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into sequences of 1,024."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
