"""Tests for reports, using a small market dataset with hand-computed expected rows.

Ticker A closes at 10 on even day offsets and at 11 on odd day offsets in January 2025. Days 20 to
30 have feature rows, even days precede a price increase, and days 29 and 30 form the test set.
Day 22 has zero volume, which makes day 23's volume change infinite.
"""

import math
import statistics

import pytest

from tests import builders as made
from tests.builders import (
    make_article,
    make_asset,
    make_bar,
    day,
    make_headline,
    make_landed_bar,
    noon_timestamp,
    make_prediction,
    collect_sorted_tuples,
)
from tickerloom.cli import get_all_plans
from tickerloom.plans.context import open_store
from tickerloom.runtime.literals import create_literal_df

DOWN_DAY_RETURN = 10 / 11 - 1
MA_7, MA_21 = 73 / 7, 220 / 21


def macd_after(num_bars: int) -> float:
    """Return the expected MACD after `num_bars` alternating closes, the last of which is 10."""
    weights = [
        [((span - 1) / (span + 1)) ** lag for lag in range(num_bars)]
        for span in (12, 26)
    ]
    fast, slow = (
        sum(span_weights[1::2]) / sum(span_weights) for span_weights in weights
    )
    return fast - slow


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    alternating_bars = [make_bar("A", offset, 10 + offset % 2) for offset in range(31)]
    alternating_bars[22] = make_bar("A", 22, 10, volume=0)
    other_bars = [
        make_bar("B", 0, 5),
        make_bar("B", 1, None),
        make_bar("B", 4, 20),
        make_bar("OLD", 0, 3, high=1, low=2),
    ]
    offsets_by_title = {"quiet": 3, "profit": 21, "loss": 21, "soars": 24, "fraud": 29}
    scores = [
        (20, 0.9),
        (21, 0.95),
        (22, 0.2),
        (26, 1.0),
        (30, 0.4),
        (20, 0.1),
        (23, -1.0),
    ]
    landed_keys = [
        (None, 31),
        ("OLD", 31),
        ("A", 900),
        ("A", 30),
        ("B", 2),
        ("A", 31),
        ("A", 31),
    ]
    landed_bars = [
        make_landed_bar(arrival_id, *key, 7.0)
        for arrival_id, key in enumerate(landed_keys)
    ]
    prices_csv = (
        f"Date,Open,High,Low,Close,Volume\n{day(31)},1,1,1,9,1\n{day(32)},1,1,1,8,1"
    )
    metrics = [{"name": "accuracy", "value": 0.75}]
    requests = [
        (1, "B", 1),
        (1, "B", 1),
        (2, "B", 2),
        (3, "a", 3),
        (4, None),
        (5, "OLD", 5),
    ]
    return made.write_data_dir(
        tmp_path_factory.mktemp("market"),
        assets=[
            make_asset("A"),
            make_asset("B"),
            make_asset("NEW", "new coin", "crypto"),
        ],
        prices=alternating_bars + other_bars,
        news=[
            make_headline("A", offset, title)
            for title, offset in offsets_by_title.items()
        ],
        sentiment_lexicon=made.LEXICON,
        prediction_log=[
            *(
                make_prediction(prediction_id, "A", *score)
                for prediction_id, score in enumerate(scores)
            ),
            make_prediction(9, "A", 21, 0.5, run="r2"),
        ],
        training_runs=[
            {"run_id": "r1", "metrics": metrics, "created_at": noon_timestamp(21)}
        ],
        forecast_requests=[made.make_request(*row) for row in requests],
        vendor_bars=[*landed_bars, landed_bars[5]],
        bar_downloads=[
            {"ticker": "A", "fetched_at": made.LOADED_AT, "body": prices_csv}
        ],
        news_responses=[
            made.make_response(
                1,
                "A",
                [make_article("soars"), make_article("new"), make_article("new"), None],
            ),
            made.make_response(2, "A", "not json"),
            made.make_response(3, "OLD", [make_article("new")]),
        ],
    )


@pytest.fixture(scope="module")
def report(spark, data):
    """Return a helper that runs a plan and collects selected rows and columns for approx checks."""

    def run_plan(
        plan_name: str, columns: str = "*", where: str = "true", **plan_kwargs
    ) -> list:
        rows = collect_sorted_tuples(
            get_all_plans()[plan_name](spark, data, **plan_kwargs).where(where),
            *columns.split(),
        )
        return [
            tuple(
                pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row
            )
            for row in rows
        ]

    return run_plan


def test_training_set_audit(report):
    assert report("training_set_audit") == [
        ("all", 11, day(20), day(30), 5, 6, 5 / 11, 6 / 5, 1, 9, 900 / 11),
        ("test", 2, day(29), day(30), 0, 2, 0.0, None, 0, 1, 50.0),
        ("train", 9, day(20), day(28), 5, 4, 5 / 9, 4 / 5, 1, 8, 800 / 9),
    ]


def test_feature_matrix(report):
    rows = report("feature_matrix", "date split target weight features")
    train_positives = [
        (day(offset), "train", 1, 3 / 5) for offset in (20, 22, 24, 26, 28)
    ]
    train_negatives = [(day(offset), "train", 0, 1.0) for offset in (21, 25, 27)]
    test_rows = [(day(offset), "test", 0, 1.0) for offset in (29, 30)]
    assert [row[:4] for row in rows] == sorted(
        train_positives + train_negatives + test_rows
    )
    volatility = statistics.stdev([DOWN_DAY_RETURN] * 4 + [0.1] * 3)
    day_24_features = [
        DOWN_DAY_RETURN,
        MA_7,
        MA_21,
        MA_7 / MA_21,
        50,
        volatility,
        -3 / 13,
        0.5,
        macd_after(25),
        25,
    ]
    assert rows[3][4] == pytest.approx(day_24_features)


def test_train_test_split_boundary(report):
    assert report(
        "chronological_split", "date split cutoff_date", f"date >= '{day(28)}'"
    ) == [
        (day(28), "train", day(28)),
        (day(29), "test", day(28)),
        (day(30), "test", day(28)),
    ]
    assert report("purged_split", where=f"date >= '{day(27)}'") == [
        ("A", day(27), day(28), "train", 0),
        ("A", day(28), day(29), "purged", 1),
        ("A", day(29), day(30), "test", 0),
        ("A", day(30), None, "unlabeled", None),
    ]
    last_train_rows = [
        ("train", position, day(23 + position)) for position in range(1, 6)
    ]
    test_rows = [("test", 1, day(29)), ("test", 2, day(30))]
    assert report("split_preview", "split position date") == test_rows + last_train_rows


def test_confusion_matrix_and_quality(report):
    assert report("confusion_matrix") == [(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 1, 2)]
    assert report("quality_over_time") == [
        (day(19), 4, 0, *[0.5] * 6),
        (day(26), 1, 1, *[1.0] * 6),
    ]
    assert report("quality_by_ticker") == [("A", "stocks", 5, 0.6, 0.6, False, 2 / 3)]


def test_calibration_and_decay(report):
    populated_bins = {
        2: (1, 0.2, 1.0, 0.64),
        5: (1, 0.5, 0.0, 0.25),
        9: (3, 0.95, 2 / 3, 0.9125 / 3),
    }
    expected_bins = [
        (bin_index, *populated_bins.get(bin_index, (0, None, None, None)))
        for bin_index in range(10)
    ]
    assert report("confidence_calibration") == expected_bins
    assert report("model_decay") == [
        ("r1", -1, 1, 1.0, 0.75, -0.25),
        ("r1", 0, 3, 1 / 3, 0.75, 5 / 12),
    ]


def test_backtest(report):
    assert report("backtest_forecasts") == [("A", 4, 3, 0.1, 0.21, 1 / 11)]


def test_horizon_labels(report):
    assert report("horizon_labels", where=f"date = '{day(0)}' AND ticker = 'B'") == [
        ("B", day(0), 1, day(1), None),
        ("B", day(0), 7, None, None),
        ("B", day(0), 21, None, None),
    ]
    assert report(
        "horizon_labels", "horizon future_date target", f"date = '{day(10)}'"
    ) == [
        (1, day(11), 1),
        (7, day(17), 1),
        (21, None, None),
    ]


def test_headlines_and_sentiment(report):
    titles_newest_first = ["fraud", "soars", "loss", "profit", "quiet"]
    assert report("latest_headlines", "position title") == list(
        enumerate(titles_newest_first, start=1)
    )
    assert report("sentiment_coverage") == [("A", 11, 9, 900 / 11, 8, 1)]
    assert report("sentiment_trend") == [
        ("A", day(3), 1, 0.0, None),
        ("A", day(21), 2, 0.0, None),
        ("A", day(24), 3, 0.5 / 3, None),
        ("A", day(29), 2, 0.0, 0.0),
    ]


def test_dashboard(report):
    with_history, _, without_history = report("ticker_dashboard")
    indicators = (DOWN_DAY_RETURN, MA_7 / MA_21, 50.0, macd_after(31))
    assert with_history == (
        "A",
        "stocks",
        day(30),
        10,
        *indicators,
        2,
        0.0,
        "down",
        0.6,
    )
    assert without_history == ("NEW", "crypto", *[None] * 6, 0, 0.0, None, None)


def test_drift(report):
    feature_filter = "feature IN ('daily_return', 'rsi')"
    means = (DOWN_DAY_RETURN + 0.1) / 2, (3 * DOWN_DAY_RETURN + 0.2) / 5
    assert report("drift_by_ticker", where=feature_filter, today=day(55)) == [
        ("A", "daily_return", 6, 5, *means, -0.2 / math.sqrt(1.2)),
        ("A", "rsi", 6, 5, 50.0, 50.0, None),
    ]
    assert report(
        "weekly_drift_history", where="feature = 'daily_return'", today=day(55)
    ) == [
        (day(23), "daily_return", 0, 4, None),
        *((day(friday), "daily_return", 0, 11, None) for friday in (30, 37, 44)),
        (day(51), "daily_return", 2, 9, (4 / 9 - 1 / 2) / math.sqrt(1 / 2)),
    ]
    assert report("concept_drift", where=feature_filter) == [
        (day(0), "daily_return", 10, 0.5, -1.0),
        (day(0), "rsi", 10, 0.5, None),
    ]


def test_alerts_and_concept_drift_read_from_specified_store(
    spark, data, report, table, tmp_path
):
    store = open_store(spark, data, str(tmp_path))
    store.prices.append(table("prices", [make_bar("A", 31, 11)]).drop("id"))
    get_all_plans()["feature_table"](spark, data, store.location)
    forecast = make_prediction(0, "A", 30, 0.1, run="own") | {
        "prediction_date": day(31)
    }
    store.forecasts.upsert(
        create_literal_df(spark, [forecast], store.forecasts.spec.schema)
    )

    store_kwargs = {"store_dir": store.location}
    assert report(
        "monitoring_alerts", where="threshold != 0.25", today=day(35), **store_kwargs
    ) == [
        ("error_rate", "own", 1.0, 0.5, True),
        ("error_rate", "r1", 0.6, 0.5, True),
        ("error_rate", "r2", 0.0, 0.5, False),
        ("stale_share", "crypto", 1.0, 0.1, True),
        ("stale_share", "stocks", 0.5, 0.1, True),
    ]
    assert report(
        "concept_drift", "row_count up_rate", "feature = 'rsi'", **store_kwargs
    ) == [(11, 6 / 11)]
