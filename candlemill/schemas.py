"""Schemas for all input and output tables. Column order is part of each schema."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()

PRICE_COLUMNS = ("o", "h", "l", "c")
BAR_COLUMNS = ("s", *PRICE_COLUMNS, "sym")

# The 21 indicator columns of the calc table, in schema order.
INDICATOR_COLUMNS = (
    "EMA12",
    "EMA26",
    "MACD",
    "Sig9",
    "Diff",
    "RSI",
    "BBandUp",
    "BBandDown",
    "BBandBasis",
    "TR",
    "ATR",
    "RSIOVERLINE",
    "TR14",
    "PDMI14",
    "NDMI14",
    "PDI14",
    "NDI14",
    "DI14Diff",
    "DI14Sum",
    "DX",
    "ADX",
)
CALC_COLUMNS = (*BAR_COLUMNS, *INDICATOR_COLUMNS)

# Intermediate columns excluded from the compact calc table.
INTERMEDIATE_COLUMNS = ("TR", "TR14", "PDMI14", "NDMI14")


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the nullable `columns`."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


BAR = build_schema(s=TIME, o=DOUBLE, h=DOUBLE, l=DOUBLE, c=DOUBLE, sym=TEXT)
POLLED_BAR_SCHEMA = build_schema(build_schema(polled_at=TIME), BAR)
COMPACTED_BAR_SCHEMA = build_schema(BAR, copies=LONG)
SOURCED_BAR_SCHEMA = build_schema(BAR, origin=TEXT)
TICK_BAR_SCHEMA = build_schema(BAR, n_ticks=LONG)
RELEASED_BAR_SCHEMA = build_schema(BAR, i=LONG, released_at=TIME)
REJECTED_BAR_SCHEMA = build_schema(BAR, reason=TEXT)

CALC_SCHEMA = build_schema(BAR, **dict.fromkeys(INDICATOR_COLUMNS, DOUBLE))
RUN_CALC_SCHEMA = build_schema(build_schema(conn_id=LONG), CALC_SCHEMA)
ADJUSTED_CALC_SCHEMA = build_schema(CALC_SCHEMA, split_factor=DOUBLE)
CHECKPOINT_SCHEMA = build_schema(
    BAR, i=LONG, state=ArrayType(DOUBLE), held=BooleanType(), tail=ArrayType(DOUBLE)
)
DAILY_CHECKPOINT_SCHEMA = build_schema(
    sym=TEXT, trade_date=DATE, s=TIME, state=ArrayType(DOUBLE)
)
DAY_COUNT_SCHEMA = build_schema(
    sym=TEXT, trade_date=DATE, n_rows=LONG, newest=TIME, stamp=TEXT
)
FINALIZED_DAY_SCHEMA = build_schema(trade_date=DATE, raw_load=LONG)
CLOSED_DAY_SCHEMA = build_schema(
    log_date=DATE,
    trade_date=DATE,
    n_rows=LONG,
    n_added=LONG,
    n_replaced=LONG,
    n_stored=LONG,
)

FRAME_SCHEMA = build_schema(frame_id=LONG, conn_id=LONG, received_at=TIME, value=TEXT)
FEED_BAR_SCHEMA = build_schema(
    build_schema(conn_id=LONG, received_at=TIME, frame_id=LONG, pos=INT), BAR
)
REJECTED_FRAME_SCHEMA = build_schema(
    frame_id=LONG, pos=INT, conn_id=LONG, reason=TEXT, missing=TEXT, value=TEXT
)
CONNECTION_SCHEMA = build_schema(
    conn_id=LONG, opened_at=TIME, closed_at=TIME, channels=TEXT
)
TICK_SCHEMA = build_schema(
    tick_id=LONG, sym=TEXT, ts=TIME, price=DOUBLE, received_at=TIME
)

WATCHLIST_SCHEMA = build_schema(list_id=LONG, sym=TEXT)
REQUEST_SCHEMA = build_schema(request_id=LONG, sym=TEXT, date_text=TEXT)
CORPORATE_ACTION_SCHEMA = build_schema(
    action_id=LONG, sym=TEXT, effective_date=DATE, new_shares=INT, old_shares=INT
)
CALENDAR_SCHEMA = build_schema(
    entry_id=LONG, trade_date=DATE, open_minute=INT, close_minute=INT
)
SETTING_SCHEMA = build_schema(
    setting_id=LONG,
    fast_span=INT,
    slow_span=INT,
    signal_span=INT,
    rsi_period=INT,
    band_window=INT,
    atr_span=INT,
    dmi_period=INT,
    band_width=DOUBLE,
)

ALERT_SCHEMA = build_schema(
    list_id=LONG, sym=TEXT, s=TIME, zone=INT, RSI=DOUBLE, c=DOUBLE
)
INACTIVITY_SCHEMA = build_schema(sym=TEXT, last_heard=TIME, resumed_at=TIME)
DAILY_SUMMARY_SCHEMA = build_schema(
    sym=TEXT,
    trade_date=DATE,
    first_s=TIME,
    open=DOUBLE,
    last_bar=build_schema(s=TIME, o=DOUBLE, h=DOUBLE, l=DOUBLE, c=DOUBLE),
)
