"""Streaming results are unaffected by micro-batch boundaries, crashes and restarts."""

from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from streamlayers.jobs import STREAMING_JOBS
from streamlayers.sources.tables import CHANGE_TOPIC, LOG_TOPIC
from streamlayers.specs import has_spec
from streamlayers.storage import cached
from streamlayers.streaming import state
from streamlayers.streaming.change_routing import db_change_intake_stream
from streamlayers.streaming.log_split import log_split_stream, raw_log_landing_stream
from streamlayers.streaming.parsed_layer import db_parse_stream, log_parse_stream
from streamlayers.streaming.runner import StreamJob
from streamlayers.streaming.settings import CATCH_UP_SETTINGS
from tests.odd_shop import generate_fuzz_tables, perturb_arrival_times
from tests.warehouse import add_file, assert_meets_spec, count_rows, write_tables

CRASH = "simulated crash"


@pytest.fixture(scope="module")
def crashing_stages():
    """Make each stage fail once, after writing a micro-batch but before committing it."""
    add_stage = StreamJob.add_stage
    crashed_stages = set()

    def add_crashing_stage(job, name, df, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and (job.output, name) not in crashed_stages:
                crashed_stages.add((job.output, name))
                raise RuntimeError(CRASH)

        add_stage(job, name, df, write_and_crash)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "add_stage", add_crashing_stage)
        yield


def run_with_restarts(job, spark, source: str, output_dir):
    """Start a job afresh after each simulated crash, with one file per micro-batch."""
    settings = replace(
        CATCH_UP_SETTINGS, output=str(output_dir), batch_limit=1, fold_every=1
    )
    while True:
        try:
            return job(spark, source, settings)
        except StreamingQueryException as exc:
            if CRASH not in str(exc):
                raise


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_result_is_unaffected_by_batching_crashes_and_restarts(
    spark, tmp_path, crashing_stages, side_by_side, job
):
    def check(job) -> None:
        job_dir = tmp_path / job.__name__
        tables = generate_fuzz_tables(seed=2)
        topics = {
            name: perturb_arrival_times(tables[name])
            for name in (LOG_TOPIC, CHANGE_TOPIC)
        }
        initial_rows = {topic: rows[:230] for topic, rows in topics.items()}
        source = write_tables(job_dir / "source", **tables | initial_rows)

        for increment in (slice(230, 470), slice(470, None)):
            for topic, rows in topics.items():
                add_file(source, topic, rows[increment][::-1])
            result_df = run_with_restarts(job, spark, source, job_dir / "output")

        if has_spec(job):
            assert_meets_spec(job, result_df, source)
        else:
            assert count_rows(result_df.toArrow()) == count_rows(
                job(spark, source).toArrow()
            )

    side_by_side(check)


@pytest.mark.parametrize(
    "job",
    [
        raw_log_landing_stream,
        db_change_intake_stream,
        log_parse_stream,
        db_parse_stream,
    ],
)
def test_file_sinks_recover_from_crash_before_commit(
    spark, odd_shop, tmp_path, side_by_side, job
):
    def check(job) -> None:
        output_dir = tmp_path / job.__name__
        run_with_restarts(job, spark, odd_shop, output_dir)
        # Delete the commit log to simulate a crash between writing a batch and committing it.
        commits = list(output_dir.glob("checkpoint/*/commits/*"))
        for commit in commits:
            commit.unlink()

        assert_meets_spec(
            job, run_with_restarts(job, spark, odd_shop, output_dir), odd_shop
        )
        assert commits and all(commit.exists() for commit in commits)

    side_by_side(check)


def test_batch_recovers_from_lost_cache_and_shuffle_files(spark, tmp_path, monkeypatch):
    jsc, evicted_rdd_ids = spark.sparkContext._jsc, []

    @contextmanager
    def cache_and_simulate_executor_loss(df):
        with cached(df):
            for rdd_id in jsc.getPersistentRDDs():
                jsc.env().blockManager().master().removeRdd(rdd_id, True)
                evicted_rdd_ids.append(rdd_id)
            jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
            yield df

    monkeypatch.setattr(state, "cached", cache_and_simulate_executor_loss)
    log = generate_fuzz_tables(seed=3)[LOG_TOPIC]
    source = write_tables(tmp_path / "source", ods_base_log=log[:300])
    add_file(source, LOG_TOPIC, log[300:])

    result_df = run_with_restarts(log_split_stream, spark, source, tmp_path / "output")

    assert evicted_rdd_ids
    assert_meets_spec(log_split_stream, result_df, source)
