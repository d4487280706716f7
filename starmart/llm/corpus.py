"""Corpus table readers, plus the word definition and holdout split shared by all text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_count

from starmart.sources.datasets import read_source_as_stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``(doc_id, text, lang, source, n_chars)``."""
    return read_source_as_stored(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``(doc_id, quality, toxic)``, for annotated documents only."""
    return read_source_as_stored(spark, data_dir, "labels")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``(vec_id, embedding, label)``."""
    return read_source_as_stored(spark, data_dir, "embeddings")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: ``(conv_id, turn, role, text)``, one row per turn."""
    return read_source_as_stored(spark, data_dir, "conversations")


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a row is in the holdout set, the third of ids excluded from training and used for evaluation."""
    return crc32(utf8(col(id_column).cast("string"))) % 3 == 1
