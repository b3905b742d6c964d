"""Test that operators return the same rows when Spark recomputes lost shuffle output."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import corpus_pipeline
from firmscore.llm import queries
from tests.support import assert_same_rows


@contextmanager
def losing_shuffle_output(spark) -> Iterator[list[int]]:
    """Simulate executor loss by unregistering all shuffle output during some jobs.

    On exit, the yielded list contains the IDs of the stages that were retried.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    affected_jobs = set()
    retried_stages = []

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.005):
            # Spark aborts a stage after repeated failures, so disrupt each job at most once.
            if (
                active_jobs := set(status_tracker.getActiveJobsIds())
            ) and affected_jobs.isdisjoint(active_jobs):
                affected_jobs.update(active_jobs)
                map_output_tracker.removeOutputsOnExecutor("driver")
                stop_event.wait(0.3)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield retried_stages
    finally:
        stop_event.set()
        thread.join()
    stages = (
        status_tracker.getStageInfo(n)
        for job in affected_jobs
        for n in status_tracker.getJobInfo(job).stageIds
    )
    retried_stages += [
        stage.stageId for stage in stages if stage and stage.currentAttemptId
    ]


def test_results_are_unchanged_after_shuffle_output_loss(spark, small):
    jobs = [corpus_pipeline.run, queries.repeated_passages, queries.tiled_neighbours]
    baseline_results = [job(spark, small).collect() for job in jobs]
    with losing_shuffle_output(spark) as retried_stages:
        for job, expected in zip(jobs, baseline_results):
            assert_same_rows(job(spark, small), expected)
    assert retried_stages
