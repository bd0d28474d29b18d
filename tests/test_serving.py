"""Tests for the weekly refresh and for serving forecasts and requests from its store."""

import shutil
from unittest.mock import Mock

import pytest

from tests.builders import (
    LEXICON,
    make_article,
    make_asset,
    make_bars,
    write_data_dir,
    day,
    make_landed_bar,
    random_walk,
    make_response,
    make_request,
    collect_sorted_tuples,
    write_rows,
)
from tests.failures import stopping_before_commit
from tickerloom.jobs import onboarding
from tickerloom.models import registry
from tickerloom.models.direction import DirectionModel
from tickerloom.operators.features import get_latest_rows
from tickerloom.operators.splits import filter_trainable_rows
from tickerloom.plans import drift, features, monitoring, serving, training
from tickerloom.schemas import FEATURES
from tickerloom.storage.store import Store
from tickerloom.streaming.requests import start_answering

TODAY = day(151)
NUM_TREES = 2
REQUESTS = [
    make_request(1, "A"),
    make_request(2, "a"),
    make_request(3, None),
    make_request(4, ""),
    make_request(5, "NEW"),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    history_lengths = {"A": 150, "B": 120, "UNTRACKED": 150}
    return write_data_dir(
        tmp_path_factory.mktemp("data"),
        assets=[make_asset("A"), make_asset("B"), make_asset("NEW")],
        prices=[
            row
            for seed, (ticker, length) in enumerate(history_lengths.items())
            for row in make_bars(ticker, random_walk(length, seed, momentum=0.8))
        ],
        vendor_bars=[
            make_landed_bar(1, "A", 150, 101.0),
            make_landed_bar(2, "NEW", 150, 5.0),
            make_landed_bar(3, None, 150, 5.0),
        ],
        news_responses=[
            make_response(
                1, "A", [make_article("fraud", f"{day(150)}T09:00:00Z"), None]
            )
        ],
        sentiment_lexicon=LEXICON,
        forecast_requests=[*REQUESTS, REQUESTS[0], make_request(6, "A", offset=3)],
    )


@pytest.fixture(scope="module")
def weekly(spark, data, tmp_path_factory):
    """Return the store and summary of a weekly refresh restarted after failures at three stages."""
    store_dir = str(tmp_path_factory.mktemp("weekly"))

    def run_refresh():
        return serving.weekly_refresh(spark, data, store_dir, TODAY, trees=NUM_TREES)

    for stage in ("features", "published_model", "forecasts"):
        with stopping_before_commit(stage):
            run_refresh()
    return Store(spark, store_dir), {row.ticker: row for row in run_refresh().collect()}


def test_weekly_refresh_is_idempotent_across_restarts(weekly):
    store, summary = weekly
    assert {ticker: tuple(row[1:6]) for ticker, row in summary.items()} == {
        "A": (1, 1, 131, day(150), -0.5),
        "B": (0, 0, 100, day(119), 0.0),
        "NEW": (1, 0, 0, None, None),
    }
    assert summary["B"].prediction_date == day(152)
    assert tuple(summary["NEW"][6:]) == (None, None, None)
    assert store.prices.read().count() == 422
    for table in (store.training_runs, store.rejected_bars, store.rejected_articles):
        assert table.read().count() == 1


def test_forecasts_use_published_model_and_latest_features(spark, data, weekly):
    store, summary = weekly
    _, model = registry.published_model(store)
    expected = dict(
        collect_sorted_tuples(
            model.score(get_latest_rows(store.features.read())), "ticker", "p_up"
        )
    )
    forecasts = serving.forecast_tickers(spark, data, store.location, TODAY).collect()

    assert {row.ticker: row.p_up for row in forecasts} == expected
    assert store.forecasts.read().count() == len(expected) == 3
    for row in forecasts:
        assert row.direction == ("up" if row.p_up > 0.5 else "down")
        assert row.confidence == round(max(row.p_up, 1 - row.p_up), 4)
        assert (
            row.ticker not in summary
            or row.confidence == summary[row.ticker].confidence
        )


def test_forecasting_fails_without_published_model(spark, data, tmp_path):
    with pytest.raises(FileNotFoundError, match="No model"):
        serving.forecast_tickers(spark, data, str(tmp_path))


def test_forecasting_accepts_explicit_model_path(spark, data, weekly, tmp_path):
    store, summary = weekly
    features.feature_table(spark, data, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no direction model"):
        serving.forecast_tickers(
            spark, data, str(tmp_path), TODAY, str(tmp_path / "absent")
        )
    model_path = registry.find_run(store, f"weekly-{TODAY}").model_path
    forecasts_df = serving.forecast_tickers(
        spark, data, str(tmp_path), TODAY, model_path
    )
    assert (
        dict(collect_sorted_tuples(forecasts_df, "ticker", "confidence"))["B"]
        == summary["B"].confidence
    )


def test_requests_are_answered_exactly_once_in_streaming_and_batch(
    spark, data, weekly, tmp_path
):
    store, summary = weekly
    for i, rows in enumerate([REQUESTS[:3], REQUESTS[:1], REQUESTS[1:4]]):
        write_rows(tmp_path / f"{i}.parquet", "forecast_requests", rows)
        start_answering(store, str(tmp_path)).awaitTermination()
    assert store.answers.read().count() == 4

    expected_forecast = (day(150), summary["A"].direction, summary["A"].confidence)
    null_forecast = (None, None, None, None)
    assert collect_sorted_tuples(
        serving.answer_forecast_requests(spark, data, store.location), "*"
    ) == [
        (1, "A", "ok", *expected_forecast, day(171)),
        (2, "a", "not_found", *null_forecast),
        (3, None, "invalid", *null_forecast),
        (4, "", "not_found", *null_forecast),
        (5, "NEW", "not_found", *null_forecast),
        (6, "A", "ok", *expected_forecast, day(4)),
    ]


def test_reports_read_directly_from_store(spark, data, weekly):
    store, _ = weekly
    outcomes_df = monitoring.prediction_outcomes(spark, store.location)
    assert set(collect_sorted_tuples(outcomes_df, "run_id", "actual")) == {
        (f"weekly-{TODAY}", None)
    }
    assert collect_sorted_tuples(
        training.experiment_runs(spark, store.location), "n_estimators"
    ) == [("2",)]
    stored_df = drift.drift_samples(spark, data, store.location, TODAY)
    computed_df = drift.drift_samples(spark, store.location, today=TODAY)
    assert collect_sorted_tuples(stored_df, "*") == collect_sorted_tuples(
        computed_df, "*"
    )
    latest_df = features.latest_features(spark, data, store.location, TODAY)
    assert collect_sorted_tuples(latest_df, "ticker", "age_days") == [
        ("A", 1),
        ("B", 32),
        ("UNTRACKED", 2),
    ]
    assert features.stale_features(spark, data, store.location).isEmpty()


def test_retraining_metrics_match_scored_rows_and_beat_chance(
    spark, medium_data, tmp_path
):
    store = Store(spark, str(tmp_path))
    report = training.retrain_model(
        spark, medium_data, store.location, trees=NUM_TREES
    ).first()
    scored_rows = training.score_test_rows(
        spark, medium_data, trees=NUM_TREES
    ).collect()
    features_df = store.features.read()
    assert (
        report.train_rows
        == filter_trainable_rows(
            features_df.where(features_df.date <= report.cutoff_date)
        ).count()
    )
    assert report.test_rows == len(scored_rows) > 5000
    assert report.tp + report.tn == sum(
        row.predicted == row.target for row in scored_rows
    )
    assert 0.6 < report.accuracy < 0.75


def test_importances_are_ranked(spark, data):
    rows = training.feature_importance(spark, data, NUM_TREES).collect()
    assert [(row.position, row.feature) for row in rows] == list(
        enumerate(FEATURES, start=1)
    )
    by_rank = sorted(rows, key=lambda row: row.rank)
    assert by_rank == sorted(rows, key=lambda row: (-row.importance, row.position))
    assert by_rank[0].feature == "daily_return"


def test_each_horizon_trains_only_on_labeled_rows(spark, data, tmp_path):
    forecasts_df = serving.multi_horizon_forecast(
        spark, data, str(tmp_path), trees=NUM_TREES
    )
    assert set(collect_sorted_tuples(forecasts_df, "horizon", "train_rows")) == {
        (h, 360 - 3 * h) for h in (1, 7, 21)
    }
    assert forecasts_df.where("p_up BETWEEN 0 AND 1").count() == 9
    assert len(list(tmp_path.glob("models/horizon_*/*/metadata"))) == 3


def test_ticker_filter_limits_forecasts_and_is_pushed_down(spark, data, weekly):
    store, summary = weekly
    forecasts_df = serving.forecast_tickers(
        spark, data, store.location, TODAY, tickers=["B", "ABSENT"]
    )
    assert collect_sorted_tuples(forecasts_df, "ticker", "confidence") == [
        ("B", summary["B"].confidence)
    ]
    assert store.forecasts.read().count() == 3
    latest_df = features.latest_features(spark, data, store.location, TODAY, ["B"])
    assert (
        "EqualTo(ticker,B)" in latest_df._jdf.queryExecution().executedPlan().toString()
    )


def test_importances_and_audit_use_published_model(spark, data, weekly, monkeypatch):
    store, _ = weekly
    monkeypatch.delattr(DirectionModel, "fit")
    expected = registry.published_model(store)[1].importances()
    importance_df = training.feature_importance(spark, data, store_dir=store.location)
    audit_df = serving.audit_published_model(spark, data, store.location)
    assert (
        dict(collect_sorted_tuples(importance_df, "feature", "importance")) == expected
    )
    assert dict(collect_sorted_tuples(audit_df, "feature", "importance")) == expected
    assert (
        audit_df.first().accuracy
        == registry.get_run_for_model(store).metrics["accuracy"]
    )
    with pytest.raises(FileNotFoundError, match="No model"):
        serving.audit_published_model(spark, data, data)


def test_replayed_requests_use_published_model(spark, data, weekly, tmp_path):
    store, summary = weekly
    for name in ("features", "published_model"):
        shutil.copytree(store.tables[name].path, tmp_path / name)
    answers_df = serving.stream_forecast_requests(spark, data, str(tmp_path))
    found = ("ok", summary["A"].confidence)
    not_found = ("not_found", None)
    expected = [found, not_found, ("invalid", None), not_found, not_found, found]
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            answers_df, "request_id", "status", "confidence"
        )
    ] == expected


def test_rerunning_earlier_week_keeps_newer_model_published(
    spark, data, weekly, tmp_path
):
    store_dir = str(shutil.copytree(weekly[0].location, tmp_path / "store"))
    serving.weekly_refresh(spark, data, store_dir, day(158), trees=1)
    rerun_df = serving.weekly_refresh(spark, data, store_dir, TODAY, trees=NUM_TREES)
    assert registry.published_model(Store(spark, store_dir))[0] == f"weekly-{day(158)}"
    assert {row.ticker: row for row in rerun_df.collect()} == weekly[1]


def test_restarted_onboarding_adds_only_new_tickers(spark, weekly, tmp_path):
    store = Store(spark, str(shutil.copytree(weekly[0].location, tmp_path / "store")))
    history_lengths = {"LONG": 23, "SHORT": 3, "A": 1}
    vendor_bars = [
        make_landed_bar(100 * i + days_ago, ticker, 151 - days_ago, close)
        for i, (ticker, length) in enumerate(history_lengths.items())
        for days_ago, close in enumerate(random_walk(length, i))
    ]
    positive_articles = [make_article("soars", f"{day(151)}T09:00:00Z")]
    data = write_data_dir(
        tmp_path / "data",
        assets=[make_asset(ticker) for ticker in (*history_lengths, "UNQUOTED")],
        vendor_bars=vendor_bars,
        news_responses=[
            make_response(n, t, positive_articles)
            for n, t in enumerate(("LONG", "A", "UNQUOTED"))
        ],
        sentiment_lexicon=LEXICON,
    )
    for stage in ("features", "forecasts"):
        with stopping_before_commit(stage):
            serving.onboard_tickers(spark, data, store.location, TODAY)
    report_df = serving.onboard_tickers(spark, data, store.location, TODAY)

    assert collect_sorted_tuples(
        report_df, *report_df.columns[:6], "prediction_date"
    ) == [
        ("LONG", "ok", 23, 1, 3, day(151), day(152)),
        ("SHORT", "incomplete_history", 3, 0, 0, None, None),
        ("UNQUOTED", "no_bars", 0, 1, 0, None, None),
    ]
    tables = (
        store.prices,
        store.news,
        store.features,
        store.forecasts,
        store.training_runs,
    )
    assert [table.read().count() for table in tables] == [
        422 + 26,
        1 + 2,
        361 + 3,
        3 + 1,
        1,
    ]
    latest_df = features.latest_features(spark, data, store.location, TODAY, ["LONG"])
    assert latest_df.first().sentiment_score == 0.5


def test_onboarding_builds_features_only_from_new_ticker_headlines(
    spark, weekly, tmp_path, monkeypatch
):
    store = Store(spark, str(shutil.copytree(weekly[0].location, tmp_path / "store")))
    data = write_data_dir(
        tmp_path / "data",
        assets=[make_asset("LATE")],
        vendor_bars=[make_landed_bar(1, "LATE", 151, 5.0)],
        news_responses=[
            make_response(9, "LATE", [make_article("soars", f"{day(151)}T09:00:00Z")])
        ],
        sentiment_lexicon=LEXICON,
    )
    feature_rows_spy = Mock(wraps=onboarding.feature_rows)
    monkeypatch.setattr(onboarding, "feature_rows", feature_rows_spy)
    serving.onboard_tickers(spark, data, store.location, TODAY)
    news_df = feature_rows_spy.call_args.args[1]
    assert collect_sorted_tuples(news_df, "ticker", "title") == [("LATE", "soars")]
    assert not any(store.news.path in path for path in news_df.inputFiles())
