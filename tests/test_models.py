"""Tests for model quality on holdout data and for invariants that hold on any input."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from streamlayers.models import recommendations
from streamlayers.models.clicks import ClickModel, display_click_model
from streamlayers.models.recommendations import item_recommendations
from streamlayers.models.returns import (
    build_first_day_features,
    load_return_model,
    new_visitor_return_model,
    score_returns,
)
from streamlayers.models.scripts import scripted_device_detect
from streamlayers.models.segments import COUNT_COLUMNS, assign_segments, device_segments
from streamlayers.operators.app_log import build_impressions
from streamlayers.sinks.tables import read_published
from streamlayers.sources.feeds import read_valid_records
from tests.odd_shop import generate_fuzz_tables
from tests.warehouse import (
    query_expected_rows,
    message,
    record,
    collect_sorted_tuples,
    write_tables,
)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_click_model_meets_auc_and_calibration_thresholds(spark, large_shop, tmp_path):
    scores = display_click_model(spark, large_shop, str(tmp_path)).toArrow().to_pandas()

    auc = compute_roc_auc(scores.clicked, scores.p_click)
    assert auc >= 0.68
    assert scores.p_click.mean() == pytest.approx(scores.clicked.mean(), rel=0.15)
    assert read_published(spark, f"{tmp_path}/quality").first().auc == pytest.approx(
        auc, abs=1e-3
    )


def test_click_scores_cover_holdout_without_label_leakage(spark, odd_shop, tmp_path):
    scores = display_click_model(spark, odd_shop, str(tmp_path))
    holdout = query_expected_rows(odd_shop, display_click_model, "recent_displays")
    assert (
        collect_sorted_tuples(scores.where("p_click BETWEEN 0 AND 1").drop("p_click"))
        == holdout
    )

    holdout_start = min(seq for (seq,) in collect_sorted_tuples(scores, "seq"))
    masked_log = [
        (
            seq,
            arrived_at,
            (
                value.replace("click", "other")
                if value and seq >= holdout_start
                else value
            ),
        )
        for seq, arrived_at, value in generate_fuzz_tables(seed=1)["ods_base_log"]
    ]
    masked_scores = display_click_model(
        spark, write_tables(tmp_path / "blind", ods_base_log=masked_log)
    )
    impressions = build_impressions(read_valid_records(spark, odd_shop, items=True))
    reloaded_scores = ClickModel.load(spark, f"{tmp_path}/model").score(impressions)

    expected = pytest.approx(
        np.array(collect_sorted_tuples(scores, "seq", "pos", "p_click"))
    )
    for rescored in (
        masked_scores,
        reloaded_scores.where(reloaded_scores.seq >= holdout_start),
    ):
        assert (
            np.array(collect_sorted_tuples(rescored, "seq", "pos", "p_click"))
            == expected
        )


def test_return_model_beats_random_baseline(spark, large_shop):
    scores = new_visitor_return_model(spark, large_shop).toArrow().to_pandas()

    assert len(scores) >= 500
    assert compute_roc_auc(scores.returned, scores.p_return) >= 0.58


def test_return_scores_cover_mature_cohorts_and_are_reproducible(
    spark, small_shop, tmp_path
):
    scores = new_visitor_return_model(spark, small_shop, str(tmp_path))

    holdout = query_expected_rows(
        small_shop, new_visitor_return_model, "settled_cohorts"
    )
    assert (
        collect_sorted_tuples(scores.where("p_return BETWEEN 0 AND 1").drop("p_return"))
        == holdout
    )
    features = build_first_day_features(
        read_valid_records(spark, small_shop), return_days=3
    )
    reloaded_scores = score_returns(
        load_return_model(spark, f"{tmp_path}/model"), features
    )
    assert set(collect_sorted_tuples(scores, "mid", "p_return")) <= set(
        collect_sorted_tuples(reloaded_scores, "mid", "p_return")
    )


def test_return_probability_defaults_to_half_without_training_cohorts(spark, tmp_path):
    log = [message(1, record("a", "1")), message(2, record("b", day=4), days=4)]

    scores = new_visitor_return_model(spark, write_tables(tmp_path, ods_base_log=log))

    assert collect_sorted_tuples(scores) == [
        ("a", "20240301", False, pytest.approx(0.5))
    ]


def test_segments_have_low_within_cluster_variance(spark, large_shop):
    devices = device_segments(spark, large_shop).toArrow().to_pandas()

    features = np.log1p(devices[COUNT_COLUMNS])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(devices.segment).mean().to_numpy()
    distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert set(devices.segment) == set(range(5))
    assert (distances.argmin(axis=1) == devices.segment).mean() >= 0.95
    assert (
        distances[devices.index, devices.segment].sum()
        <= 0.4 * (features**2).to_numpy().sum()
    )


def test_segments_report_activity_and_saved_model_reproduces_them(
    spark, odd_shop, tmp_path
):
    devices = device_segments(spark, odd_shop, str(tmp_path))

    activity = query_expected_rows(odd_shop, device_segments, "device_activity")
    assert collect_sorted_tuples(devices.drop("segment")) == activity
    model = read_published(spark, f"{tmp_path}/model").first()
    assert collect_sorted_tuples(
        assign_segments(devices.drop("segment"), model)
    ) == collect_sorted_tuples(devices)


def test_devices_with_identical_features_share_a_segment(spark, tmp_path):
    log = [message(seq, record(f"m{seq}")) for seq in range(7)]

    devices = device_segments(spark, write_tables(tmp_path, ods_base_log=log))

    assert collect_sorted_tuples(devices, "segment") == [(0,)] * 7


def validate_recommendations(
    spark, source: str, output: str | None = None
) -> tuple[int, int, int]:
    """Validate each device's list; return (devices evaluated, hits, popularity baseline hits)."""
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommended = defaultdict(list)
    for mid, item, is_recent in query_expected_rows(
        source, item_recommendations, "item_views"
    ):
        (holdout_items if is_recent else train_items)[mid].add(item)
    viewer_counts = Counter(item for items in train_items.values() for item in items)
    by_popularity = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))

    for mid, rank, item in collect_sorted_tuples(
        item_recommendations(spark, source, output)
    ):
        recommended[mid].append(item)
        assert mid in train_items and rank == len(recommended[mid])

    evaluated = hits = popularity_hits = 0
    for mid, seen in train_items.items():
        unseen = [item for item in by_popularity if item not in seen]
        assert (
            len(set(recommended[mid]) & set(unseen))
            == len(recommended[mid])
            == len(unseen[:10])
        )
        evaluated += bool(holdout_items[mid] - seen)
        hits += bool(holdout_items[mid] & set(recommended[mid]))
        popularity_hits += bool(holdout_items[mid] & set(unseen[:10]))
    return evaluated, hits, popularity_hits


def test_recommendations_beat_popularity_baseline(spark, large_shop, tmp_path):
    evaluated, hits, popularity_hits = validate_recommendations(
        spark, large_shop, str(tmp_path)
    )

    assert evaluated >= 500
    assert hits >= 1.05 * popularity_hits
    metrics = read_published(spark, f"{tmp_path}/quality")
    assert collect_sorted_tuples(metrics) == [(evaluated, hits, popularity_hits)]


def test_recommendations_are_complete_when_hot_devices_are_sharded(
    spark, odd_shop, monkeypatch
):
    monkeypatch.setattr(recommendations, "VIEWS_PER_SHARD", 3)
    monkeypatch.setattr(recommendations, "RANKS_PER_STRETCH", 4)

    validate_recommendations(spark, odd_shop)


def test_scripted_devices_are_detected_by_timing_not_volume(spark, tmp_path):
    rng = random.Random(4)

    def make_page_views(
        mid: str, n_pages: int, sample_dwell_ms, report_dwell: bool = True
    ) -> list[dict]:
        offset_ms, records = rng.randrange(10_000), []
        for _ in range(n_pages):
            dwell_ms = int(sample_dwell_ms())
            records.append(
                record(
                    mid,
                    ms=offset_ms,
                    page={"during_ms": dwell_ms if report_dwell else None},
                )
            )
            offset_ms += dwell_ms
        return records

    def sample_human_dwell_ms() -> float:
        return rng.lognormvariate(9, 1)

    values = [
        *make_page_views("fast script", 60, lambda: rng.uniform(50, 900)),
        *make_page_views("slow script", 60, lambda: rng.gauss(20_000, 300)),
        *make_page_views("silent script", 60, lambda: 5000, report_dwell=False),
        *make_page_views("person", 60, sample_human_dwell_ms),
        *make_page_views("person whose app resends", 30, sample_human_dwell_ms) * 3,
        *make_page_views("person in a hurry", 3, lambda: 400),
        *(
            page
            for _ in range(50)
            for page in make_page_views("shared placeholder", 20, sample_human_dwell_ms)
        ),
        record("never browsed", start={"entry": "icon"}),
    ]
    log = [message(seq, value) for seq, value in enumerate(values)]

    devices = scripted_device_detect(
        spark, write_tables(tmp_path, ods_base_log=log)
    ).collect()

    assert len(devices) == 8
    assert all(0 <= row.score <= 1 for row in devices)
    assert all(row.is_scripted == row.mid.endswith("script") for row in devices)
