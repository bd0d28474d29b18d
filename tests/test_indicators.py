"""Tests for indicators and labels against hand-computed values and a pandas reference."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.builders import (
    make_bar,
    make_bars,
    collect_column,
    day,
    random_walk,
    collect_sorted_tuples,
)
from tickerloom.operators import indicators, labels
from tickerloom.operators.features import complete_bars
from tickerloom.operators.per_ticker import apply_per_ticker
from tickerloom.schemas import INDICATORS

SAWTOOTH = [100 + i + 3 * (7 * i % 5) for i in range(30)]
# Expected values computed with exact fractions, in INDICATORS order.
SAWTOOTH_INDICATORS = {
    0: (None, None, None, None, None, None, None, 0.0, None),
    1: (0.07, None, None, None, None, None, 0.1, 0.157051, None),
    7: (0.0625, 110.857143, None, None, None, 0.066696, 0.083333, 0.758152, None),
    13: (
        -0.064516,
        116.428571,
        None,
        None,
        58.333333,
        0.068848,
        0.1,
        1.327889,
        62.962963,
    ),
    20: (
        -0.0625,
        122.571429,
        115.714286,
        1.059259,
        53.846154,
        0.065388,
        -0.230769,
        2.228724,
        50,
    ),
    29: (
        0.053435,
        132.0,
        125.142857,
        1.054795,
        61.165049,
        0.060758,
        0.1,
        4.126039,
        86.363636,
    ),
}


def pandas_indicators(rows: list[dict]) -> pd.DataFrame:
    pdf = pd.DataFrame(rows)[["high", "low", "close", "volume"]].astype(float)
    close = pdf.close
    deltas = pdf.close.diff().fillna(0)

    def apply_rolling(series: pd.Series, window_size: int, func) -> pd.Series:
        return series.rolling(window_size).apply(func, raw=True)

    returns = close.ffill() / close.ffill().shift() - 1
    low = pdf.low.rolling(14).min()
    high = pdf.high.rolling(14).max()
    ma_7 = apply_rolling(close, 7, np.mean)
    ma_21 = apply_rolling(close, 21, np.mean)
    return pd.DataFrame(
        {
            "daily_return": returns,
            "ma_7": ma_7,
            "ma_21": ma_21,
            "ma_ratio": ma_7 / ma_21,
            "rsi": 100
            * apply_rolling(deltas.clip(lower=0), 14, np.sum)
            / apply_rolling(deltas.abs(), 14, np.sum),
            "volatility_7": apply_rolling(
                returns, 7, lambda values: np.std(values, ddof=1)
            ),
            "volume_change": pdf.volume.ffill() / pdf.volume.ffill().shift() - 1,
            "macd": close.ewm(span=12).mean() - close.ewm(span=26).mean(),
            "stochastic": 100 * (close - low) / (high - low),
        }
    )


def assert_matches_pandas(table, histories: list[list[dict]]) -> None:
    shuffled_rows = sorted(
        (row for rows in histories for row in rows), key=lambda row: row["date"].day
    )
    result = indicators.with_indicators(table("prices", shuffled_rows)).toArrow()
    for name in INDICATORS:
        assert not any(
            math.isnan(value) for value in result[name].drop_null().to_pylist()
        )
    actual_pdf = result.to_pandas().sort_values("date")
    for rows in histories:
        ticker_pdf = actual_pdf[actual_pdf.ticker == rows[0]["ticker"]]
        np.testing.assert_allclose(
            ticker_pdf[list(INDICATORS)], pandas_indicators(rows), rtol=1e-9, atol=1e-9
        )


def test_indicators_match_hand_computed_values(table):
    result_df = indicators.with_indicators(table("prices", make_bars("A", SAWTOOTH)))
    indicators_by_date = {
        row[0]: row[1:] for row in collect_sorted_tuples(result_df, "date", *INDICATORS)
    }
    for offset, expected in SAWTOOTH_INDICATORS.items():
        assert indicators_by_date[day(offset)] == pytest.approx(expected, abs=1e-6)


def test_long_histories_with_gaps_match_pandas(table):
    closes = random_walk(12_000, seed=5)
    closes_with_short_gaps = [
        None if offset % 97 == 0 else close for offset, close in enumerate(closes)
    ]
    closes_with_long_gap = closes[:50] + [None] * 8000 + closes[:50]
    assert_matches_pandas(
        table,
        [make_bars("A", closes_with_short_gaps), make_bars("B", closes_with_long_gap)],
    )


values = st.one_of(
    st.integers(-8, 4000).map(lambda quarters: quarters / 4), st.just(0.0)
)
day_strategy = st.tuples(values, values | st.none(), st.integers(0, 39))


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(day_strategy, min_size=25, max_size=45), min_size=2, max_size=4)
)
def test_indicators_are_computed_independently_per_ticker(table, series):
    histories = [
        [
            make_bar(
                f"T{ticker_index}", offset, close if has_close else None, volume=volume
            )
            for offset, (close, volume, has_close) in enumerate(history)
        ]
        for ticker_index, history in enumerate(series)
    ]
    assert_matches_pandas(table, histories)


def test_indicators_have_no_lookahead_bias(table):
    history = make_bars("A", random_walk(60, seed=1))
    all_rows = collect_sorted_tuples(
        indicators.with_indicators(table("prices", history)), "date", *INDICATORS
    )
    prefix_rows = collect_sorted_tuples(
        indicators.with_indicators(table("prices", history[:40])), "date", *INDICATORS
    )
    assert all_rows[:40] == prefix_rows


def test_percent_changes_handle_nulls_and_zeros(table):
    result_df = indicators.with_percent_changes(
        table("prices", make_bars("A", [10, None, 12, 0, 0, 5]))
    )
    assert collect_column(result_df, "daily_return") == pytest.approx(
        [None, 0, 0.2, -1, None, math.inf]
    )


def test_null_close_forward_fills_ema_and_decays_its_weight(table):
    result_df = indicators.with_macd(
        table("prices", make_bars("A", [None, 10, None, 12])), spans=(3, 5)
    )
    assert collect_column(result_df, "ema_3") == pytest.approx([None, 10, 10, 11.6])


@pytest.mark.parametrize("spans", [(1, 5), (2, 200)])
def test_macd_rejects_invalid_spans(table, spans):
    with pytest.raises(ValueError, match="span"):
        indicators.with_macd(table("prices", []), spans)


def test_rsi_boundary_values(table):
    rows = (
        make_bars("UP", range(1, 15))
        + make_bars("DOWN", range(15, 1, -1))
        + make_bars("FLAT", [3] * 14)
    )
    result_df = indicators.with_relative_strength(table("prices", rows))
    assert collect_sorted_tuples(
        result_df.dropna(subset="rsi"), "ticker", "date", "rsi"
    ) == [
        ("DOWN", day(13), 0.0),
        ("UP", day(13), 100.0),
    ]


def test_moving_average_windows_are_configurable(table):
    result_df = indicators.with_moving_averages(
        table("prices", make_bars("A", [1, 2, 6])), 2, 3
    )
    assert collect_sorted_tuples(result_df, "ma_2", "ma_3") == [
        (1.5, None),
        (4.0, 3.0),
        (None, None),
    ]


def test_feature_row_requires_twenty_preceding_bars(table):
    rows = make_bars("SHORT", SAWTOOTH[:20]) + make_bars("ENOUGH", SAWTOOTH[:21])
    assert collect_sorted_tuples(
        complete_bars(table("prices", rows)), "ticker", "date"
    ) == [("ENOUGH", day(20))]


def test_ties_and_unknown_outcomes_are_labelled_zero(table):
    result_df = labels.with_next_move(
        table("prices", make_bars("A", [5, 5, 6, None, 7]))
    )
    assert collect_column(result_df, "target") == [0, 1, 0, 0, 0]
    assert collect_column(result_df, "actual") == [0, 1, None, None, None]


def test_apply_per_ticker_passes_each_group_in_date_order(table):
    def compute_drawdown(history):
        peak = history.close.cummax()
        return pd.DataFrame(
            {"is_peak": history.close == peak, "fall": peak - history.close}
        )

    prices_df = table(
        "prices", make_bars("A", [5, 9, None, 7])[::-1] + make_bars("B", [100])
    )
    result_df = apply_per_ticker(
        prices_df, compute_drawdown, ["close"], "fall double, is_peak boolean"
    )
    assert collect_sorted_tuples(result_df, "ticker", "bar_no", "fall", "is_peak") == [
        ("A", 1, 0.0, True),
        ("A", 2, 0.0, True),
        ("A", 3, None, False),
        ("A", 4, 2.0, False),
        ("B", 1, 0.0, True),
    ]


def test_apply_per_ticker_raises_on_row_count_mismatch(table):
    prices_df = table("prices", make_bars("A", [5, None]))
    result_df = apply_per_ticker(
        prices_df, lambda pdf: pdf[["close"]].dropna(), ["close"], "close double"
    )
    with pytest.raises(PythonException, match="1 rows for 2 bars"):
        result_df.collect()
