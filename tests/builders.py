"""Build small input tables. All tickers, prices and headlines in the tests are made up."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.schemas import INPUT_SCHEMAS

FIRST_DAY = date(2025, 1, 1)
LOADED_AT = datetime(2025, 6, 1)
LEXICON = [
    {"word": "soars", "weight": 4},
    {"word": "profit", "weight": 2},
    {"word": "loss", "weight": -2},
    {"word": "fraud", "weight": -4},
    {"word": "élan", "weight": 1},
]


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def noon_timestamp(offset: int) -> datetime:
    return datetime.combine(day(offset), datetime.min.time()) + timedelta(hours=12)


def to_decimal(value: float | None) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.6f}")


def make_bar(
    ticker: str, offset: int, close: float | None, **values: float | None
) -> dict:
    """Make a stored bar. Unless given, high and low lie around the close and volume varies."""
    around = close or 0
    volume = 1000 + offset % 4 * 100
    usual = {"open": close, "high": around + 2, "low": around - 1, "volume": volume}
    numbers = {
        name: to_decimal(value)
        for name, value in {**usual, "close": close, **values}.items()
    }
    return {"ticker": ticker, "date": day(offset), **numbers, "created_at": LOADED_AT}


def make_bars(
    ticker: str, closes: Iterable[float | None], start: int = 0
) -> list[dict]:
    return [
        make_bar(ticker, offset, close) for offset, close in enumerate(closes, start)
    ]


def random_walk(length: int, seed: int, momentum: float = 0.0) -> list[float]:
    """Make closes in whole cents. With ``momentum``, each move tends to repeat the last."""
    rng = random.Random(seed)
    close = 100.0
    move = 0.0
    closes = []
    for _ in range(length):
        move = momentum * move + rng.gauss(0, 0.01)
        close *= 1 + move
        closes.append(round(close, 2))
    return closes


def make_landed_bar(
    arrival_id: int, ticker: str | None, offset: int | None, close: float | None
) -> dict:
    values = dict.fromkeys(("open", "high", "low", "close"), close)
    key = {"ticker": ticker, "date": None if offset is None else day(offset)}
    return {
        "arrival_id": arrival_id,
        **key,
        **values,
        "volume": 10,
        "fetched_at": LOADED_AT,
    }


def make_headline(ticker: str, offset: int, title: str) -> dict:
    return {
        "ticker": ticker,
        "published": noon_timestamp(offset),
        "title": title,
        "created_at": LOADED_AT,
    }


def make_article(
    title: object, published: object = "2025-06-20T10:00:00Z", **members: object
) -> dict:
    source = {"id": None, "name": "Made-up Wire"}
    return {
        "title": title,
        "publishedAt": published,
        "source": source,
        "url": None,
        **members,
    }


def make_response(response_id: int, ticker: str, body: Sequence | str | None) -> dict:
    """Make a landed reply from its article list, or from its raw text."""
    text = (
        json.dumps({"status": "ok", "articles": body})
        if isinstance(body, list)
        else body
    )
    return {
        "response_id": response_id,
        "ticker": ticker,
        "fetched_at": LOADED_AT,
        "body": text,
    }


def make_wire_article(
    article_id: int, offset: int | None, title: str | None, **others: object
) -> dict:
    published = None if offset is None else noon_timestamp(offset)
    return {
        "article_id": article_id,
        "published": published,
        "lang": "en",
        "title": title,
    } | others


def make_prediction(
    log_id: int, ticker: str, offset: int, p_up: float | None, run: str = "r1"
) -> dict:
    scored = {"ticker": ticker, "feature_date": day(offset), "p_up": p_up}
    return {
        "log_id": log_id,
        "run_id": run,
        **scored,
        "logged_at": noon_timestamp(offset),
    }


def make_request(request_id: int, ticker: str | None, offset: int = 170) -> dict:
    return {
        "request_id": request_id,
        "ticker": ticker,
        "requested_at": noon_timestamp(offset),
    }


def make_asset(
    ticker: str, search_terms: str | None = None, asset_class: str = "stocks"
) -> dict:
    return {"ticker": ticker, "asset_class": asset_class, "search_terms": search_terms}


def make_arrow_table(name: str, rows: Sequence[dict]) -> tuple[pa.Table, StructType]:
    """Give an input table and its schema. Rows without an id are numbered in the order given."""
    schema = INPUT_SCHEMAS[name]
    numbered = [
        {schema.names[0]: number, **row} for number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered, to_arrow_schema(schema)), schema


def write_rows(path: Path, name: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows)[0], path)


def write_data_dir(folder: Path, **tables: Sequence[dict]) -> str:
    """Write a data folder. Tables that are not given are empty."""
    for name in INPUT_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def collect_column(rows: DataFrame, name: str, order: str = "date") -> list:
    return [row[name] for row in sorted(rows.collect(), key=lambda row: row[order])]


def collect_sorted_tuples(rows: DataFrame, *names: str) -> list[tuple]:
    """Give some columns' values in a fixed order, nulls included."""
    return sorted(
        (tuple(row) for row in rows.select(*names).collect()), key=_nulls_last
    )


def _nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row]
