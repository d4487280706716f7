"""From raw documents to training tokens: filter by quality and language, drop near copies, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared storage and read back as the
next stage's ``docs``, so losing an executor never triggers recomputation of earlier stages::

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///tokens

With ``--work-dir``, stage outputs are persisted there instead, and a restarted run skips completed stages.

Every stage processes texts without truncation and returns empty output for empty input. All but the last leave row
contents unchanged and pass through any extra columns, regardless of their names.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import corpus
from starmart.llm.language_id import train_language_model
from starmart.llm.quality import train_quality_model
from starmart.llm.queries import (
    QUALITY_THRESHOLD,
    build_standard_mix,
    tokenise_and_verify,
)
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.stages import resume_stages, run_stages, write_stage
from starmart.session import create_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows scoring at least 0.5 on a quality model trained on the labels in ``sf_dir``.

    All rows are kept if there are no labels. Only the text is scored, with null treated as empty, so duplicate rows
    get the same result and other columns may be null.
    """
    model = train_quality_model(
        docs, corpus.read_labels(spark, sf_dir).where(~corpus.is_held_out())
    )
    return docs.where(model.score("text") >= QUALITY_THRESHOLD)


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose text is unambiguously identified as one of the languages in the ``lang`` column.

    Texts that are null, contain no letters or tie between two languages are dropped. A row's own ``lang`` may be
    null, but the result is empty if the column contains no languages. Duplicate rows get the same result.
    """
    model = train_language_model(docs.where(~corpus.is_held_out()))
    return docs.where(~model.identify("text")["ambiguous"])


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping the row with the smallest id per group.

    Null and empty texts form a single group. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero, one or two times according to its source's weight.

    Null is treated as a separate source, null and empty texts are dropped, and duplicate rows are sampled together.
    """
    return build_standard_mix(docs).whole_documents(docs)


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and digests for verifying the tokens and the decoded text.

    Null or empty text yields no tokens. Duplicate rows are encoded once, but every occurrence is returned.
    """
    return tokenise_and_verify(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_clear_language),
    ("simhash_near_dedup", keep_one_of_each_copy),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory. Empty input produces empty output."""
    return run_stages(spark, STAGES, sf_dir)


def write_tokens(
    spark: SparkSession, data_dir: str, output: str, work_dir: str | None = None
) -> None:
    """Run all stages, writing the last directly to the new directory ``output``. ``work_dir`` enables resuming."""
    *upstream, final_stage = STAGES
    docs = (
        resume_stages(spark, upstream, data_dir, work_dir)
        if work_dir
        else run_stages(spark, upstream, data_dir)
    )
    write_stage(spark, final_stage, docs, data_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    parser.add_argument(
        "--work-dir",
        help="a folder that keeps each stage's result, from which a stopped run resumes",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    with create_session("corpus pipeline") as spark:
        write_tokens(spark, args.data_dir, args.output, args.work_dir)


if __name__ == "__main__":
    main()
