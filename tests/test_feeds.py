"""Tests for parsing raw feeds. All malformed files and responses are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

from tests.builders import (
    LOADED_AT,
    make_arrow_table,
    make_article,
    make_asset,
    make_landed_bar,
    make_response,
    collect_sorted_tuples,
    make_wire_article,
)
from tickerloom.operators.matching import build_anchored_phrases, match_articles
from tickerloom.runtime.scratch import materialize
from tickerloom.sources.bar_feeds import normalize_bars, parse_downloads
from tickerloom.sources.news_replies import (
    filter_valid_articles,
    parse_responses,
    rejected_articles,
)


def make_download(body: str) -> dict:
    return {"ticker": "A", "fetched_at": LOADED_AT, "body": body}


def test_landed_prices_round_half_away_from_zero_or_become_null(table):
    closes = [1.0000005, -1.0000005, 999_999_999_999.5, 1e12, math.nan, math.inf, None]
    landed_bars = [
        make_landed_bar(arrival_id, "A", 0, close)
        for arrival_id, close in enumerate(closes)
    ]
    normalized_df = normalize_bars(table("vendor_bars", landed_bars))
    assert collect_sorted_tuples(
        normalized_df, "arrival_id", "close", "lost_values"
    ) == [
        (0, Decimal("1.000001"), 0),
        (1, Decimal("-1.000001"), 0),
        (2, Decimal("999999999999.5"), 0),
        (3, None, 4),
        (4, None, 4),
        (5, None, 4),
        (6, None, 0),
    ]


def test_two_level_headers_are_flattened(table):
    header = "Price,Volume,Close,High,Low,Open\r\nTicker,A,A,A,A,A\r\nDate,,,,,\r\n"
    body = f"{header}2025-01-02,5,4,3,2,1"
    parsed_df = parse_downloads(table("bar_downloads", [make_download(body)]))
    assert collect_sorted_tuples(
        parsed_df, "line_no", "date", "open", "low", "high", "close", "volume"
    ) == [(4, date(2025, 1, 2), 1, 2, 3, 4, 5)]


def test_parse_downloads_handles_numeric_edge_cases(table):
    expected_closes = {
        "0e100": 0,
        "1e-999999999": 0,
        "5e-7": Decimal("0.000001"),
        "0.00000049999999999999999999999999999999999999999": 0,
        "999999999999.9999994": Decimal("999999999999.999999"),
        "999999999999.9999995": None,
        "1e999999999": None,
        "1_000": None,
        "\N{ARABIC-INDIC DIGIT ONE}": None,
    }
    lines = [f"2025-01-02,1,1,1,{raw_close},1" for raw_close in expected_closes]
    body = "\n".join(["Date,Open,High,Low,Close,Volume", *lines])
    parsed_rows = collect_sorted_tuples(
        parse_downloads(table("bar_downloads", [make_download(body)])),
        "line_no",
        "close",
    )
    assert [close for _, close in parsed_rows] == list(expected_closes.values())


def test_published_timestamp_ignores_utc_offset(table):
    responses = [
        make_response(1, "A", [None, make_article("x", "2025-06-20T23:30:00.5-05:00")])
    ]
    valid_df = filter_valid_articles(
        parse_responses(table("news_responses", responses))
    )
    assert collect_sorted_tuples(valid_df, "position", "published") == [
        (1, datetime(2025, 6, 20, 23, 30, 0, 500_000))
    ]


def test_response_must_be_single_json_object(table):
    valid_body = '{"articles": []}'
    bodies = [
        f" {valid_body}\n",
        f"{valid_body}]",
        f"{valid_body},1",
        f"{valid_body},1]",
        valid_body * 2,
        f"[{valid_body}]",
    ]
    responses_df = table(
        "news_responses", [make_response(n, "A", body) for n, body in enumerate(bodies)]
    )
    rejected_df = rejected_articles(parse_responses(responses_df))
    expected = [(response_id, -1, "bad_json") for response_id in range(1, len(bodies))]
    assert (
        collect_sorted_tuples(rejected_df, "response_id", "position", "reason")
        == expected
    )


def test_duplicate_json_keys_are_parsed_regardless_of_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    body = make_response(
        1, "A", [make_article("first", author="x"), make_article("second")]
    )["body"]
    duplicate_key_bodies = [
        body.replace(f'"{key}"', f'"{key}": 0, "{key}"') for key in ("author", "status")
    ]
    responses = make_arrow_table(
        "news_responses",
        [make_response(n, "A", text) for n, text in enumerate(duplicate_key_bodies)],
    )
    parsed_df = parse_responses(session.createDataFrame(*responses))
    assert (
        collect_sorted_tuples(parsed_df, "title", "status")
        == [("first", "ok")] * 2 + [("second", "ok")] * 2
    )


def test_rejection_reason_is_first_failed_validation(table):
    articles = [
        make_article(None, "never", source=None),
        make_article("x", "never", source=None),
        make_article("x", source=None, url=1),
        make_article("x", url=1),
    ]
    rejected_df = rejected_articles(
        parse_responses(table("news_responses", [make_response(1, "A", articles)]))
    )
    reasons = ["bad_title", "bad_time", "bad_source", "bad_url"]
    assert collect_sorted_tuples(rejected_df, "position", "reason") == list(
        enumerate(reasons)
    )


def test_phrases_are_anchored_on_their_rarest_word(table):
    assets_df = table(
        "assets",
        [
            make_asset("A", "stock Zeta"),
            make_asset("B", "Ypsi stock"),
            make_asset("C", "?"),
        ],
    )
    assert collect_sorted_tuples(
        build_anchored_phrases(assets_df), "ticker", "word"
    ) == [("A", "zeta"), ("B", "ypsi")]


def test_phrase_of_common_words_still_matches(table):
    assets = [
        make_asset("A", "Acme stock"),
        make_asset("B", "stock"),
        make_asset("C", "acme STOCK group"),
    ]
    articles = [
        make_wire_article(1, 0, "Stock of Acme"),
        make_wire_article(2, 0, "Acme stocks group"),
    ]
    phrases_df = build_anchored_phrases(table("assets", assets))
    matches_df = match_articles(table("wire_articles", articles), phrases_df)
    assert collect_sorted_tuples(matches_df, "article_id", "ticker") == [
        (1, "A"),
        (1, "B"),
    ]


def test_matching_tokenizes_articles_once_and_preserves_columns(table):
    assets = [
        make_asset("A", "Acme stock"),
        make_asset("B", "stock acme"),
        make_asset("C", "acme group"),
    ]
    titles = [
        "Why stock of Acme fell",
        "Acme group stock, Acme!",
        "",
        None,
        "No group here",
    ]
    articles = [
        make_wire_article(article_id, 0, title)
        for article_id, title in enumerate(titles)
    ]
    articles_df = materialize(table("wire_articles", [*articles, articles[0]]))
    matches_df = match_articles(
        articles_df, build_anchored_phrases(table("assets", assets))
    )
    assert (
        matches_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract_all")
        == 1
    )
    assert collect_sorted_tuples(matches_df, "article_id", "ticker", "title") == [
        *((0, ticker, titles[0]) for ticker in "AB"),
        *((1, ticker, titles[1]) for ticker in "ABC"),
    ]
