"""Test that each job's output matches its SQL specification."""

import pytest

from streamlayers.jobs import BATCH_JOBS, JOBS
from streamlayers.specs import has_spec
from tests.odd_shop import generate_fuzz_tables
from tests.warehouse import assert_meets_spec, write_tables


@pytest.mark.parametrize("job", [job for job in JOBS.values() if has_spec(job)])
def test_matches_spec_on_typical_input(spark, small_shop, side_by_side, job):
    side_by_side(lambda job: assert_meets_spec(job, job(spark, small_shop), small_shop))


@pytest.mark.parametrize("job", [job for job in BATCH_JOBS if has_spec(job)])
def test_matches_spec_on_fuzzed_input(spark, odd_shop, side_by_side, job):
    side_by_side(lambda job: assert_meets_spec(job, job(spark, odd_shop), odd_shop))


@pytest.fixture(scope="module")
def empty_shop(tmp_path_factory) -> str:
    rules = generate_fuzz_tables(seed=1)["table_process"]
    return write_tables(tmp_path_factory.mktemp("empty_shop"), table_process=rules)


@pytest.mark.parametrize("job", JOBS.values())
def test_handles_empty_input(spark, empty_shop, side_by_side, job):
    def check(job) -> None:
        if has_spec(job):
            assert_meets_spec(job, job(spark, empty_shop), empty_shop)
        else:
            assert job(spark, empty_shop).isEmpty()

    side_by_side(check)
