"""Tests that results are unchanged when Spark tasks fail and are retried."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import TaskContext

import corpus_pipeline
from crossledger.llm import batches, reports
from tests.support import assert_same_rows

JOBS = (
    corpus_pipeline.run,
    reports.quality_sample,
    reports.token_counts,
    reports.language_scores,
    reports.archived_pages,
)


def test_python_task_retries_do_not_drop_or_duplicate_rows(
    spark, planted, monkeypatch, tmp_path
):
    def run_all_jobs() -> list[pa.Table]:
        def run_job(job) -> pa.Table:
            df = job(spark, planted)
            array_columns = [
                name for name, dtype in df.dtypes if dtype.startswith("array")
            ]
            return df.withColumns(
                {name: df[name].cast("string") for name in array_columns}
            ).toArrow()

        with ThreadPoolExecutor(len(JOBS)) as pool:
            return list(pool.map(run_job, JOBS))

    def fail_first_attempt(input_batches, task_batches=batches._task_batches):
        """Yield all batches, then fail on the task's first attempt, when nearly all of its work is done."""
        yield from task_batches(input_batches)
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / f"stage-{TaskContext.get().stageId()}").touch()
            raise OSError("the worker is gone")

    baseline_results = run_all_jobs()
    monkeypatch.setattr(batches, "_task_batches", fail_first_attempt)
    for actual, expected in zip(run_all_jobs(), baseline_results):
        assert expected.num_rows > 0
        assert_same_rows(actual, expected)
    assert len(list(tmp_path.iterdir())) > 20
