"""Test drift statistics against brute force on distributions that are hard to bin or sketch."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.builders import collect_sorted_tuples
from tickerloom.operators import drift, sketches
from tickerloom.operators.distributions import ks_distances, stability_bins
from tickerloom.schemas import INDICATORS

TODAY = date(2025, 4, 30)
NUM_ROWS = 40_000


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    months = rng.integers(1, 5, NUM_ROWS)
    normal = rng.normal(size=NUM_ROWS)
    distributions = [
        normal + 0.2 * months,
        rng.normal(size=NUM_ROWS),
        np.full(NUM_ROWS, 7.0),
        rng.integers(0, months + 1).astype(float),
        5000 + 0.001 * normal * months,
        rng.standard_cauchy(NUM_ROWS) * 1e4,
        np.where(normal > 2, np.inf, np.where(normal > -0.5, 0.0, normal)),
        np.where(months == 4, -np.inf, normal),
        months * 10.0 + rng.random(NUM_ROWS),
    ]
    pdf = pd.DataFrame(dict(zip(INDICATORS, distributions))).round(6)
    return pdf.assign(
        ticker="A", date=[date(2025, month, 15) for month in months], month=months
    )


@pytest.fixture(scope="module")
def samples(spark, frame):
    return drift.drift_samples(
        spark.createDataFrame(pa.Table.from_pandas(frame)), TODAY
    )


def split_baseline_and_current(
    frame: pd.DataFrame, feature: str, month: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    finite_pdf = frame[np.isfinite(frame[feature])]
    return np.sort(finite_pdf[finite_pdf.month < month][feature]), np.sort(
        finite_pdf[finite_pdf.month == month][feature]
    )


def exact_ks_distance(baseline: np.ndarray, current: np.ndarray) -> float:
    points = np.concatenate([baseline, current])
    ecdfs = [
        np.searchsorted(sample, points, "right") / len(sample)
        for sample in (baseline, current)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_baseline_includes_thirty_day_cutoff_date(samples):
    default_window_df = (
        drift.drift_samples(samples, date(2025, 4, 14))
        .select("date", "period")
        .distinct()
    )
    assert dict(default_window_df.collect())[date(2025, 3, 15)] == "baseline"
    extended_window_df = (
        drift.drift_samples(samples, date(2025, 4, 14), 31)
        .select("date", "period")
        .distinct()
    )
    assert dict(extended_window_df.collect())[date(2025, 3, 15)] == "current"


def test_ks_distance_is_exact(samples, frame):
    unpivoted_df = drift.unpivot_features(drift.normalize_features(samples), "period")
    distances = dict(ks_distances(unpivoted_df).collect())
    expected = {
        name: exact_ks_distance(*split_baseline_and_current(frame, name))
        for name in INDICATORS
        if name != "macd"
    }
    assert distances == pytest.approx(expected, abs=1e-12)


def test_psi_bins_are_exact(samples, frame):
    bins_df = stability_bins(
        drift.unpivot_features(drift.normalize_features(samples), "period")
    )
    bins_pdf = bins_df.toArrow().to_pandas().sort_values("bin")
    assert set(bins_pdf.feature) == set(INDICATORS) - {"macd"}
    for name, group in bins_pdf.groupby("feature"):
        baseline, current = split_baseline_and_current(frame, name)
        edges = baseline[[-(-k * len(baseline) // 10) - 1 for k in range(1, 10)]]
        baseline_counts = np.bincount(np.searchsorted(edges, baseline), minlength=10)
        current_counts = np.bincount(np.searchsorted(edges, current), minlength=10)
        assert (list(group.baseline_rows), list(group.current_rows)) == (
            list(baseline_counts),
            list(current_counts),
        )
        np.testing.assert_allclose(group.upper_edge, [*edges, np.nan])
        b = np.maximum(baseline_counts / baseline_counts.sum(), 1e-4)
        c = np.maximum(current_counts / current_counts.sum(), 1e-4)
        np.testing.assert_allclose(
            group.psi, ((c - b) * np.log(c / b)).sum(), atol=1e-12
        )


def test_quantile_rank_error_is_within_tolerance(samples, frame):
    estimates = sketches.feature_quantiles(samples).collect()
    assert len(estimates) == (2 * len(INDICATORS) - 1) * len(sketches.PERCENTILES)
    for row in estimates:
        values = split_baseline_and_current(frame, row.feature)[row.period == "current"]
        count = len(values)
        quantile = row.percentile / 100
        rank_bounds = np.floor((quantile - 0.001) * count), np.ceil(
            (quantile + 0.001) * count
        )
        lower_bound, upper_bound = values[
            np.clip(rank_bounds, 1, count).astype(int) - 1
        ]
        assert row.value_count == count
        assert lower_bound <= row.estimate <= upper_bound


def test_monthly_ks_distance_estimates_are_within_tolerance(samples, frame):
    estimates = sketches.monthly_drift_distance(samples).collect()
    assert len(estimates) == 3 * len(INDICATORS) - 1
    for row in estimates:
        baseline, current = split_baseline_and_current(
            frame, row.feature, row.month_start.month
        )
        assert (row.baseline_rows, row.current_rows) == (len(baseline), len(current))
        assert row.ks_distance == pytest.approx(
            exact_ks_distance(baseline, current), abs=0.01
        )


def test_approx_distinct_title_counts_are_within_five_percent(table):
    titles_by_month = {
        1: ["", " ", "é", "e\N{COMBINING ACUTE ACCENT}", "É", ""],
        2: [f"title {i % 30_000}" for i in range(40_000)],
        4: [f"title {i}" for i in range(20_000, 45_000)],
    }
    rows = [
        {"ticker": "A", "published": datetime(2025, month, 28, 23, 59), "title": title}
        for month, titles in titles_by_month.items()
        for title in titles
    ]
    estimates = collect_sorted_tuples(sketches.scoring_load(table("news", rows)), "*")
    assert [(row[0].month, row[1]) for row in estimates] == [
        (1, 6),
        (2, 40_000),
        (4, 25_000),
    ]
    assert [row[2] for row in estimates] == pytest.approx([5, 30_000, 25_000], rel=0.05)
    assert [row[3] for row in estimates] == pytest.approx([5, 30_005, 45_005], rel=0.05)
