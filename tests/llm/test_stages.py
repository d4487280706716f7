"""Running and resuming stages, with stand-in stages on documents that are made up for the test."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from starmart.llm.stages import resume_stages, run_stages
from starmart.runtime import materialize
from tests.support import assert_rows


def make_drop_multiples_stage(divisor, calls):
    def stage(spark, docs, data_dir):
        calls.append(divisor)
        return docs.where(col("doc_id") % divisor != 0)

    return f"without_{divisor}", stage


@pytest.fixture
def corpus_dir(spark, tmp_path):
    spark.range(10, numPartitions=1).toDF("doc_id").write.parquet(
        str(tmp_path / "corpus" / "documents.parquet")
    )
    return str(tmp_path / "corpus")


def test_completed_stage_deletes_intermediate_files_but_keeps_corpus(spark, corpus_dir):
    input_files = []

    def stage(spark, docs, data_dir):
        materialized_df = materialize(docs)
        input_files.extend(
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (docs, materialized_df)
        )
        return materialized_df

    assert (
        run_stages(spark, [("first", stage), ("second", stage)], corpus_dir).count()
        == 10
    )
    assert [file.exists() for file in input_files] == [True, False, False, False]


def test_run_resumes_from_failed_stage_and_restarts_when_corpus_changes(
    spark, corpus_dir, tmp_path
):
    calls, work_dir = [], str(tmp_path / "work")
    stages = [make_drop_multiples_stage(2, calls), make_drop_multiples_stage(3, calls)]
    failing_stage = "without_3", lambda spark, docs, data_dir: docs.where(
        assert_true(col("doc_id") < 5, "lost").isNull()
    )
    with pytest.raises(Exception, match="lost"):
        resume_stages(spark, [stages[0], failing_stage], corpus_dir, work_dir)

    for _ in range(2):
        assert_rows(
            resume_stages(spark, stages, corpus_dir, work_dir), [(1,), (5,), (7,)]
        )
    assert calls == [2, 3]

    spark.range(11, 12).toDF("doc_id").write.mode("append").parquet(
        f"{corpus_dir}/documents.parquet"
    )
    assert_rows(
        resume_stages(spark, stages, corpus_dir, work_dir), [(1,), (5,), (7,), (11,)]
    )
    assert calls == [2, 3, 2, 3]
