"""Tests comparing sketch estimates with exact results."""

import pytest

from streamlayers.plans.sketches import (
    DWELL_QUANTILES,
    estimate_devices_between,
    page_dwell_quantiles_approx,
    rolling_devices_approx,
)
from streamlayers.sinks.tables import read_published
from streamlayers.streaming.counts import item_reach_approx_stream
from tests.warehouse import query_expected_rows, collect_sorted_tuples


@pytest.fixture(params=["large_shop", "odd_shop"])
def source(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int, rel_tol: float = 0.05, abs_tol: int = 2):
    return pytest.approx(count, rel=rel_tol, abs=abs_tol)


def test_device_estimates_are_within_five_percent(spark, source, tmp_path):
    records = query_expected_rows(source, rolling_devices_approx, "channel_activity")
    devices, day_numbers, record_counts = {}, {}, {}
    for day, day_number, channel, mid in records:
        day_numbers[day] = day_number
        devices.setdefault((day_number, channel), set()).add(mid)
        record_counts[day, channel] = record_counts.get((day, channel), 0) + 1

    def count_active_devices(channel, last_day: str, n_days: int) -> int:
        daily_devices = (
            devices.get((day_numbers[last_day] - lag, channel), ())
            for lag in range(n_days)
        )
        return len(set().union(*daily_devices))

    rows = rolling_devices_approx(spark, source, str(tmp_path)).collect()

    assert {(row.day, row.channel): row.n_records for row in rows} == record_counts
    for row in rows:
        assert row.devices_1d == approx_count(
            count_active_devices(row.channel, row.day, 1)
        )
        assert row.devices_7d == approx_count(
            count_active_devices(row.channel, row.day, 7)
        )
    sketches_df = read_published(spark, f"{tmp_path}/device_summaries")
    for channel, estimate in estimate_devices_between(
        sketches_df, "20240302", "20240305"
    ).collect():
        assert estimate == approx_count(count_active_devices(channel, "20240305", 4))


def test_dwell_quantiles_are_observed_values_within_rank_error(spark, source):
    groups = query_expected_rows(source, page_dwell_quantiles_approx, "dwell_times")

    rows = collect_sorted_tuples(page_dwell_quantiles_approx(spark, source))

    assert [row[:4] for row in rows] == [
        (*key, len(durations), durations[-1]) for *key, durations in groups
    ]
    for row, (_, _, durations) in zip(rows, groups):
        for estimate, quantile in zip(row[4:], DWELL_QUANTILES.values()):
            ranks = [
                rank
                for rank, duration in enumerate(durations, 1)
                if duration == estimate
            ]
            assert (
                min(abs(rank - quantile * len(durations)) for rank in ranks)
                <= len(durations) / 200 + 1
            )


def test_item_reach_is_within_five_percent(spark, source):
    exact = query_expected_rows(source, item_reach_approx_stream, "exact_item_reach")

    rows = collect_sorted_tuples(item_reach_approx_stream(spark, source))

    assert rows == [
        (item, n_displays, approx_count(reach)) for item, n_displays, reach in exact
    ]
