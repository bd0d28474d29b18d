"""Input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted files and API responses.
"""

import json
import math
from datetime import datetime

from tests.builders import (
    LEXICON,
    LOADED_AT,
    make_article,
    make_asset,
    make_bar,
    make_bars,
    make_headline,
    make_landed_bar,
    noon_timestamp,
    make_prediction,
    random_walk,
    make_response,
    make_request,
    make_wire_article,
)

TODAY_OFFSET = 177
LATE = datetime(2025, 6, 20)
# In code point order these two sort as named; in UTF-16 order they would swap.
BEFORE_EMOJI = "\N{HALFWIDTH BLACK SQUARE}"
EMOJI = "\N{CHART WITH UPWARDS TREND}"


def _make_prices() -> list[dict]:
    weekday_bars = [
        row
        for row in make_bars("AAA", random_walk(171, 1))
        if row["date"].weekday() < 5
    ]
    bars_with_gaps = [
        row for row in make_bars("BBB", random_walk(90, 2), 80) if row["date"].day % 9
    ]
    bars_with_gaps[30] |= {"close": None, "created_at": LATE}
    bars_with_gaps[60] |= {"volume": None, "created_at": None}
    bars_with_gaps[70] |= {"high": None}
    outlier_bars = make_bars("CCC-USD", random_walk(80, 3), 95)
    outlier_bars[25] = make_bar("CCC-USD", 120, 0.0)
    outlier_bars[40] = make_bar("CCC-USD", 135, 99.0, volume=0)
    outlier_bars[50] = make_bar("CCC-USD", 145, 48.5, high=40, low=60, volume=5e12)
    outlier_bars[70] = make_bar("CCC-USD", 165, 97.0, volume=0)
    pegged_bars = [
        make_bar("PEG-USD", offset, 1.0, high=1.0, low=1.0)
        for offset in range(120, 160)
    ]
    pegged_bars += [
        make_bar("PEG-USD", 160, 1.5, high=1.0, low=1.0),
        make_bar("PEG-USD", 161, 1.0),
    ]
    zero_sum_bars = make_bars("é", [0.1, 0.2, -0.3] * 8, 140)
    for row in weekday_bars[-5:]:
        row["created_at"] = LATE
    short_history_bars = make_bars(EMOJI, [None, None, 5.0], 100) + make_bars(
        BEFORE_EMOJI, [7.0], TODAY_OFFSET + 3
    )
    return [
        *reversed(weekday_bars),
        *bars_with_gaps,
        *outlier_bars[::2],
        *pegged_bars,
        *zero_sum_bars,
        *short_history_bars,
        *outlier_bars[1::2],
    ]


def _make_news() -> list[dict]:
    titles = [
        "",
        "PROFIT soars, soars and SOARS again",
        "profit\nloss",
        "İloss and loss\N{COMBINING ACUTE ACCENT} and Élan",
        "x" * 507 + " lossless fraud",
        EMOJI * 506 + "profit fraud",
        " fraud_fraud-fraud ",
    ]
    rows = [make_headline("AAA", 100 + 9 * n, title) for n, title in enumerate(titles)]
    rows += [make_headline("BBB", 160 + n % 3, title) for n, title in enumerate(titles)]
    rows += [
        make_headline("AAA", offset, f"profit {offset}")
        for offset in (-40, 150, 151, 168, 175)
    ]
    rows += [make_headline("NOBARS", 150, "fraud") | {"created_at": None}]
    return [*rows, make_headline("AAA", 120, "late fraud") | {"created_at": LATE}]


def _make_vendor_bars() -> list[dict]:
    arrivals = [
        ("AAA", 171, None),
        ("AAA", 171, 5.0),
        ("AAA", 172, math.nan),
        ("AAA", 173, -math.inf),
        ("AAA", 174, 1e12),
        ("AAA", 175, -1.0000005),
        ("AAA", TODAY_OFFSET, 0.1234565),
        ("AAA", TODAY_OFFSET + 1, 2.0),
        ("AAA", 170, 3.0),
        ("AAA", 3, 4.0),
        ("aaa", 171, 6.0),
        ("NEW", TODAY_OFFSET - 730, 7.0),
        ("NEW", TODAY_OFFSET - 731, 8.0),
        (None, 171, 9.0),
        ("AAA", None, 9.0),
        (None, None, None),
    ]
    rows = [
        make_landed_bar(arrival_id, *arrival)
        for arrival_id, arrival in enumerate(arrivals, start=1)
    ]
    unchanged_bar = make_landed_bar(40, "PEG-USD", 120, 1.0000004) | {"volume": 1000}
    return [*rows, rows[1], rows[13], unchanged_bar]


def _make_downloads() -> list[dict]:
    bodies = [
        "Date,Open,High,Low,Close,Volume\r\n2025-06-02,1,2.,.5,1.0000005,1e3\r\n\r\n"
        "2025-02-30,1,1,1,1,1\r\n2025-6-3,1,1,1,1,1\r\n2025-06-04,1,1\r\n2025-06-21,1,1,1,5.5,1",
        "Price,Adj Close,Close,High,Low,Open,Volume,Close\nTicker,A,A,A,A,A,A,A\nDate,,,,,,,\n"
        "2025-06-25,9,-2.5E-1,NaN,inf,,1e22,8\n2025-06-25,9,1e12, 1,1d,0x1,+3,8\n",
        "Date,open,High,Low,Close,Volume\n2025-06-02,1,1,1,1,1",
        "<html>\n<p>Slow down, please</p>",
        "Date,Open,High,Low,Close,Volume",
        "",
        None,
    ]
    rows = [
        {
            "download_id": download_id,
            "ticker": "AAA",
            "fetched_at": LOADED_AT,
            "body": body,
        }
        for download_id, body in enumerate(bodies, start=1)
    ]
    return [*rows, rows[0]]


def _make_responses() -> list[dict]:
    article_without_url = {
        name: value for name, value in make_article("no url").items() if name != "url"
    }
    articles = [
        make_article(
            "fresh", "2025-06-21T23:30:00.123456-05:00", url="https://news.example/1"
        ),
        make_article("fresh", "2025-06-01T00:00:00"),
        make_article("", source={"name": None}),
        make_article('"quoted" \\ café \U0001f4c8'),
        None,
        "text",
        [make_article("nested")],
        make_article(7),
        make_article(None),
        make_article("leap", "2025-02-29T10:00:00Z"),
        make_article("spaced", "2025-06-20 10:00:00"),
        make_article("too fine", "2025-06-20T10:00:00.1234567Z"),
        make_article("midnight", "2025-06-20T24:00:00Z"),
        make_article("line end", "2025-06-20T10:00:00Z\n"),
        make_article("flat source", source="Wire"),
        make_article("nameless", source={"id": 1}),
        make_article("numbered", source={"name": 5}),
        make_article("listed url", url=[]),
        article_without_url,
    ]
    invalid_bodies = [
        None,
        "",
        "[]",
        "null",
        '{"articles": [',
        '{"articles": []} junk',
        "{},{}",
    ]
    invalid_bodies += ['{"status": "error"}', '{"articles": null}']
    invalid_bodies += ['{"articles": "[]"}', '{"articles": {}}']
    return [
        make_response(1, "AAA", articles),
        make_response(1, "AAA", articles),
        make_response(
            2, "BBB", json.dumps({"articles": [make_article("fresh")]}, indent=1) + "\n"
        ),
        make_response(3, "aaa", [make_article("fresh"), None]),
        make_response(4, "NEW", []),
        *(
            make_response(response_id, "BBB", body)
            for response_id, body in enumerate(invalid_bodies, start=5)
        ),
        make_response(
            30,
            "AAA",
            [
                make_article("fresh"),
                make_article("Fresh"),
                make_article("profit\nloss"),
            ],
        ),
    ]


def _make_wire_articles() -> list[dict]:
    rows = [
        make_wire_article(1, 175, "ACME stock soars"),
        make_wire_article(
            2, 174, "Acme's loss", description="word " * 3000 + "(stock)"
        ),
        make_wire_article(3, 176, "Acme stocks"),
        make_wire_article(4, 176, "Acme stock", lang="EN"),
        make_wire_article(5, None, "Acme stock and Böhm"),
        make_wire_article(6, 176, None, description="stock of acme and BÖHM"),
        make_wire_article(7, 176, "Bohm stock, Bo\N{COMBINING DIAERESIS}hm stock"),
        make_wire_article(8, TODAY_OFFSET - 30, "Newco profit"),
        make_wire_article(9, TODAY_OFFSET - 31, "Newco fraud"),
        make_wire_article(20, 190, "ACME stock soars"),
        make_wire_article(21, 176, "Newco fraud"),
        make_wire_article(22, 175, "Ac", description="me stock"),
    ]
    return [*rows, rows[0]]


def _make_prediction_log() -> list[dict]:
    probabilities = [
        0.0,
        0.5,
        1.0,
        0.53125,
        0.2,
        0.7,
        0.99,
        math.nan,
        -1.0,
        None,
        1.5,
        0.3,
    ]
    rows = [
        make_prediction(n + 1, "AAA", 158 + n, p_up)
        for n, p_up in enumerate(probabilities)
    ]
    rows += [
        make_prediction(n + 20, "BBB", 108 + n, p_up, "r2")
        for n, p_up in enumerate(probabilities)
    ]
    return [
        *rows,
        rows[3],
        make_prediction(40, "AAA", 165, 0.9),
        make_prediction(41, "AAA", 161, 0.1),
        make_prediction(42, "AAA", 161, 0.1, "unrecorded"),
        make_prediction(43, "PEG-USD", 130, 0.4),
        make_prediction(44, "NOBARS", 20, 0.6),
        make_prediction(45, "AAA", 170, 0.6),
    ]


def _make_runs() -> list[dict]:
    def make_run(run_id: str, experiment: str, offset: int, *metrics: tuple) -> dict:
        return {
            "run_id": run_id,
            "experiment": experiment,
            "params": [
                {"name": "max_depth", "value": "None"},
                {"name": "Max_depth", "value": "3"},
            ],
            "metrics": [{"name": name, "value": value} for name, value in metrics],
            "created_at": noon_timestamp(offset),
        }

    return [
        make_run("r1", "weekly", 162, ("f1", 0.1), ("accuracy", 0.6), ("f1", 0.5)),
        make_run("r2", "weekly", 90, ("f1", 0.5), ("accuracy", math.nan)),
        make_run("r3", "weekly", 162, ("f1", 0.4), ("recall", 0.3), ("recall", None)),
        make_run("r4", "weekly", 1, ("f1", math.nan)),
        make_run("r5", "Weekly", 1) | {"params": None, "metrics": None},
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    requested_tickers = [
        "AAA",
        "aaa",
        " AAA",
        "",
        None,
        "é",
        EMOJI,
        BEFORE_EMOJI,
        "BBB",
        "aaa",
        "Z" * 900,
    ]
    requests = [
        make_request(request_id, ticker, 170 + request_id % 5)
        for request_id, ticker in enumerate(requested_tickers)
    ]
    return {
        "assets": [
            make_asset("AAA", " ACME  acme Stock!"),
            make_asset("BBB", "Böhm stock"),
            make_asset("CCC-USD", None, "crypto"),
            make_asset("PEG-USD", "?!", "crypto"),
            make_asset("NEW", "Newco"),
        ],
        "prices": _make_prices(),
        "news": _make_news(),
        "vendor_bars": _make_vendor_bars(),
        "bar_downloads": _make_downloads(),
        "news_responses": _make_responses(),
        "wire_articles": _make_wire_articles(),
        "sentiment_lexicon": LEXICON,
        "forecast_requests": [*requests, requests[1]],
        "prediction_log": _make_prediction_log(),
        "training_runs": _make_runs(),
    }
