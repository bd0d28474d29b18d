"""Tests that load jobs are idempotent and can be restarted after a failure."""

import uuid

import pytest

from tests.builders import (
    LEXICON,
    make_article,
    make_asset,
    make_bar,
    make_bars,
    day,
    make_headline,
    make_landed_bar,
    random_walk,
    make_response,
    collect_sorted_tuples,
    make_wire_article,
)
from tests.failures import stopping_before_commit
from tickerloom.cli import get_all_plans
from tickerloom.jobs import features, news, prices
from tickerloom.models.lexicon import LexiconScorer
from tickerloom.operators.features import FEATURE_COLUMNS, feature_rows


def test_price_load_is_restartable_and_idempotent(store, table):
    assets_df = table("assets", [make_asset("A")])
    raw_rows = [(1, "A", 5, 1.0), (2, "A", 5, 2.0), (3, "A", 6, 3.0), (4, None, 6, 4.0)]
    landed_df = table(
        "vendor_bars",
        [make_landed_bar(*row) for row in [*raw_rows, (5, "A", None, 5.0)]],
    )

    with stopping_before_commit("prices"):
        prices.load_prices(store, assets_df, landed_df, day(10))
    assert store.prices.read().isEmpty()
    assert prices.load_prices(store, assets_df, landed_df, day(10)).count() == 2
    assert prices.load_prices(store, assets_df, landed_df, day(10)).isEmpty()

    assert collect_sorted_tuples(store.prices.read(), "date", "close") == [
        (day(5), 1),
        (day(6), 3),
    ]
    rejected_rows = collect_sorted_tuples(
        store.rejected_bars.read(), "arrival_id", "reason"
    )
    assert rejected_rows == [(4, "missing_ticker"), (5, "missing_date")]


def test_apply_revisions_preserves_ids_and_is_idempotent(store, table):
    store.prices.append(table("prices", make_bars("A", [1, 2])))
    revisions_df = table(
        "vendor_bars",
        [make_landed_bar(1, "A", 1, 5.0), make_landed_bar(2, "A", 1, None)],
    )
    assert prices.apply_revisions(store, revisions_df).count() == 1
    assert prices.apply_revisions(store, revisions_df).isEmpty()
    assert collect_sorted_tuples(store.prices.read(), "id", "close") == [
        (1, 1),
        (2, None),
    ]


def test_malformed_lines_are_quarantined_with_raw_text(store, table):
    body = "Date,Open,High,Low,Close,Volume\n2025-01-02,1,1,1,1,1\nsoon,1,1,1,1,1"
    downloads_df = table("bar_downloads", [{"ticker": "A", "body": body}])
    for _ in range(2):
        prices.load_downloads(store, downloads_df)
    assert collect_sorted_tuples(store.downloaded_bars.read(), "line_no") == [(2,)]
    assert collect_sorted_tuples(store.rejected_lines.read(), "status", "line") == [
        ("bad_date", "soon,1,1,1,1,1")
    ]


def test_news_load_is_restartable_and_idempotent(store, table):
    assets_df = table("assets", [make_asset("A"), make_asset("B")])
    later_article = make_article("same", "2025-06-21T10:00:00Z")
    responses = [
        make_response(1, "A", [make_article("same"), later_article]),
        make_response(2, "B", [later_article]),
        make_response(3, "B", None),
    ]
    responses_df = table("news_responses", responses)

    with stopping_before_commit("news"):
        news.load_news_responses(store, assets_df, responses_df)
    assert news.load_news_responses(store, assets_df, responses_df).count() == 2
    assert news.load_news_responses(store, assets_df, responses_df).isEmpty()

    stored_rows = collect_sorted_tuples(store.news.read(), "ticker", "published")
    assert [(ticker, published.day) for ticker, published in stored_rows] == [
        ("A", 20),
        ("B", 21),
    ]
    assert collect_sorted_tuples(
        store.rejected_articles.read(), "response_id", "reason"
    ) == [(3, "no_reply")]


def test_wire_load_resumes_on_the_last_stored_day(store, table):
    store.news.append(table("news", [make_headline("A", 10, "Acme old")]))
    rows = [
        make_wire_article(1, 9, "Acme early"),
        make_wire_article(2, 10, "Acme same day"),
    ]
    inputs = (
        table("assets", [make_asset("A", "acme")]),
        table("wire_articles", rows),
        day(12),
    )
    assert collect_sorted_tuples(news.load_wire(store, *inputs), "article_id") == [(2,)]
    assert news.load_wire(store, *inputs).isEmpty()
    assert store.news.read().count() == 2


@pytest.fixture
def two_builds(table):
    """Build features before and after adding a late null-close bar, a new bar and late news."""
    scorer = LexiconScorer(table("sentiment_lexicon", LEXICON))
    bars_a = make_bars("A", [*random_walk(24, 1), 500])
    bars_b = make_bars("B", random_walk(24, 2))
    initial_prices_df = table("prices", bars_a[:-1] + bars_b[:22] + bars_b[23:])
    updated_prices_df = table(
        "prices", bars_a + bars_b[:22] + [make_bar("B", 22, None)] + bars_b[23:]
    )
    return (
        feature_rows(initial_prices_df, table("news", []), scorer),
        feature_rows(
            updated_prices_df, table("news", [make_headline("A", 21, "fraud")]), scorer
        ),
    )


def test_save_features_is_append_only(store, two_builds):
    initial_rows = collect_sorted_tuples(
        features.save_features(store, two_builds[0]), "*"
    )
    appended_df = features.save_features(store, two_builds[1])
    assert collect_sorted_tuples(appended_df, "ticker", "date") == [("A", day(24))]
    assert collect_sorted_tuples(
        store.features.read(), "*"
    ) == initial_rows + collect_sorted_tuples(appended_df, "*")


def test_refresh_features_writes_only_changed_rows(store, two_builds):
    initial_df, updated_df = two_builds
    initial_ids = collect_sorted_tuples(
        features.refresh_features(store, initial_df), "id"
    )
    with stopping_before_commit("features"):
        features.refresh_features(store, updated_df)
    written_rows = collect_sorted_tuples(
        features.refresh_features(store, updated_df), "ticker", "date", "id"
    )

    assert [row[:2] for row in written_rows] == [
        ("A", day(21)),
        ("A", day(23)),
        ("A", day(24)),
    ]
    assert [row[2:] in initial_ids for row in written_rows] == [True, True, False]
    assert collect_sorted_tuples(
        store.features.read(), *FEATURE_COLUMNS
    ) == collect_sorted_tuples(updated_df, *FEATURE_COLUMNS)
    assert ("B", day(23)) not in collect_sorted_tuples(
        store.features.read(), "ticker", "date"
    )
    assert features.refresh_features(store, updated_df).isEmpty()


@pytest.mark.parametrize(
    ("name", "is_added"),
    [
        ("append_features", "run_no = 2"),
        ("score_new_headlines", "run_no = 2"),
    ],
)
def test_rerunning_plan_on_same_store_adds_no_rows(
    spark, small_data, tmp_path, name, is_added
):
    plan = get_all_plans()[name]
    assert not plan(spark, small_data, str(tmp_path)).where(is_added).isEmpty()
    assert plan(spark, small_data, str(tmp_path)).where(is_added).isEmpty()
