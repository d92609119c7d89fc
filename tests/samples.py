"""Builders for small test inputs. All symbols and prices are synthetic."""

import json
import random
from collections import namedtuple
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill import schemas

Bar = namedtuple("Bar", schemas.BAR_COLUMNS)

START = datetime(2024, 1, 2, 14, 30, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")

# Series split only at ten-minute bucket boundaries, so this spacing allows a split at any bar.
SPARSE_STEP_SECONDS = 700


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def to_arrow_table(rows, schema=schemas.BAR):
    """Build an Arrow table from dictionaries or from tuples in schema order."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.BAR):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def collect_records(df, *sort_columns):
    """Collect rows as dictionaries with UTC timestamps, sorted by the given columns."""
    return df.orderBy(*(sort_columns or ("sym", "s"))).toArrow().to_pylist()


def make_bars_from_closes(closes, sym="AAA", step=1, spread=1.0, first=0):
    return [
        Bar(
            timestamp_at((first + i) * step),
            float(c),
            c + spread,
            c - spread,
            float(c),
            sym,
        )
        for i, c in enumerate(closes)
    ]


def make_random_walk(n, sym="AAA", step=SPARSE_STEP_SECONDS):
    """Generate bars with flat periods and occasional bad closes, seeded by the symbol."""
    rng, price, flat_remaining, bars = random.Random(sym), 50.0, 0, []
    for i in range(n):
        flat_remaining = (
            rng.choice([5, 40, 90])
            if i > 30 and rng.random() < 0.01
            else max(flat_remaining - 1, 0)
        )
        open_price = price
        moves = [0 if flat_remaining else rng.randint(-9, 9) / 100 for _ in range(3)]
        price = round(price + moves[0], 2)
        high = round(max(open_price, price) + abs(moves[1]), 2)
        low = round(min(open_price, price) - abs(moves[2]), 2)
        close = rng.choice([0.0, price * 10]) if rng.random() < 0.005 else price
        bars.append(Bar(timestamp_at(i * step), open_price, high, low, close, sym))
    return bars


def make_dirty_bars():
    """Generate raw bars with every kind of defect, in random order and skewed to one symbol."""
    lengths = {"BUSY": 700, "busy": 90, "BUSY ": 29, "": 28, 'É,"Q"': 27, "ONE": 1}
    rows = [bar for sym, n in lengths.items() for bar in make_random_walk(n, sym)]
    rows += make_bars_from_closes(
        [7] * 100 + list(range(8, 108)), "FLAT-START", SPARSE_STEP_SECONDS, spread=0.0
    )
    rows += make_bars_from_closes(
        list(range(1, 41)) + [40] * 160, "FLAT-END", SPARSE_STEP_SECONDS, spread=0.0
    )
    busy_bars = rows[:700]
    rows += busy_bars[::7] + [busy_bars[3]] * 150
    rows += [bar._replace(c=bar.c + 0.5) for bar in busy_bars[5::31]]
    rows += [bar._replace(o=bar.o - 0.5, h=99.0) for bar in busy_bars[6::31]]
    rows += [
        busy_bars[50]._replace(
            s=busy_bars[50].s + timedelta(milliseconds=1), h=1.0, l=60.0
        )
    ]
    rows += [busy_bars[9]._replace(**{name: None}) for name in Bar._fields]
    rows += [
        busy_bars[10]._replace(o=NAN),
        busy_bars[11]._replace(o=INF),
        busy_bars[12]._replace(l=-INF),
    ]
    rows += [Bar(*[None] * 6)]
    random.Random(0).shuffle(rows)
    return rows


def frame_text(*bars):
    """Serialize bars as a JSON frame in the feed's format."""
    events = [
        {"ev": "A", **bar._asdict(), "s": int(bar.s.timestamp() * 1000)} for bar in bars
    ]
    return json.dumps(events)
