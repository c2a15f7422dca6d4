"""Text-corpus jobs over the tables of a data folder, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.contamination import contaminated_documents
from sensorflow.llm.languages import identify_languages, train_languages
from sensorflow.llm.licenses import scan_licenses
from sensorflow.llm.main_text import extract_main_text
from sensorflow.llm.packing import pack_documents
from sensorflow.llm.quality import quality_scores
from sensorflow.llm.ranking import search_documents
from sensorflow.llm.repeats import remove_repeats
from sensorflow.llm.shingle_join import similar_documents
from sensorflow.llm.simhash import simhash_groups
from sensorflow.llm.warc import archive_round_trip
from sensorflow.session import new_run_dir
from sensorflow.sources.tables import read_table


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: places of license phrases, and the licenses that phrases and notices name."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in seekable bundles, and describe each page as its record reads back."""
    return archive_round_trip(spark, read_table(spark, data_dir, "pages"), new_run_dir(spark, "warc"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language, from a model that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: text statistics, the fixed lower limits, and the verdict of the voting rules."""
    return quality_scores(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the matching item and its overlap."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint over 4-word shingles and its group at 4 differing bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, cut and packed into sequences of 1,024."""
    return pack_documents(read_table(spark, data_dir, "documents"), capacity=1024)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes removed because an earlier document holds the same 50 bytes, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its distinct 3-word shingles and its group at 90% of them in common."""
    return similar_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), top=20)
