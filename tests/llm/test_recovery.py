"""Tests that results are unchanged when every job loses shuffle output mid-run, as on executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from wordtide.llm import queries


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once per job to force recomputation. Yield the affected job IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    host = spark_env.blockManager().blockManagerId().host()
    affected_job_ids, stop_event = set(), Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnHost(host)
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()


def count_retried_stages(spark: SparkSession, job_ids: set[int]) -> int:
    status_tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job in map(status_tracker.getJobInfo, job_ids)
        if job
        for stage_id in job.stageIds
    }
    return sum(
        stage.currentAttemptId > 0
        for stage in map(status_tracker.getStageInfo, stage_ids)
        if stage
    )


@pytest.mark.parametrize(
    "query", [queries.token_records, queries.near_vectors, corpus_pipeline.run]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    expected = sorted(query(spark, small_dir).collect())
    with losing_shuffles(spark) as affected_job_ids:
        actual = sorted(query(spark, small_dir).collect())
    assert count_retried_stages(spark, affected_job_ids) > 0
    assert expected and actual == expected
