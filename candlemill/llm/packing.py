"""Pack encoded documents into training sequences, splitting only those that are too long.

Bin packing is solved globally for the corpus. Spark computes a histogram of piece lengths, `bins`
turns it into bin assignments, and each piece is joined to its assignment by length and rank.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.bins import BinAssignment, plan_bin_assignments
from candlemill.llm.columns import doc_id, let
from candlemill.plans.lookup import Lookup
from candlemill.plans.scratch import materialize

_ID_BYTES = 4
_ASSIGNMENT_SCHEMA = pa.schema(dict.fromkeys(BinAssignment._fields, pa.int64()))
_SALT_COUNT_SCHEMA = pa.schema(dict.fromkeys(["length", "n_shares"], pa.int64()))

# Salted keys are hash-partitioned, so the load only balances if each task gets several.
_SALTS_PER_TASK = 4


def split_into_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append `end_id` to each row's packed `ids` and split into pieces of up to `capacity` ids.

    Returns `doc_id`, a zero-based `piece` index, its `start` in the document, `length` and `ids`.
    Null or empty `ids` produce one piece containing only `end_id`. Duplicate rows and rows with a
    null `doc_id` are split like any other. Other columns are not read.
    """
    piece_bytes = capacity * _ID_BYTES

    def split_ids(ids: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(ids), F.lit(piece_bytes))
        return F.transform(starts, lambda start: F.substring(ids, start, piece_bytes))

    terminated_ids = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(end_id.to_bytes(_ID_BYTES, "little"))
    )
    return encoded.select(
        doc_id(), F.posexplode(let(terminated_ids, split_ids)).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / _ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, rows_per_task: int = 500_000
) -> DataFrame:
    """Assign each row a zero-based `sequence_id` and an `offset` within that sequence.

    Pieces in a sequence are contiguous and their lengths sum to at most `capacity`. Every row,
    including duplicates, gets its own position; rows of equal `length` are assigned in hash order.
    Existing `sequence_id` and `offset` columns are replaced, and all others pass through. Rows
    whose `length` is null or outside 1 to `capacity` cannot be packed and get nulls. Empty input
    returns an empty result.

    Frequent lengths are salted so that no task ranks much more than `rows_per_task` rows of one
    length. The assignment of those rows may then depend on how the input is partitioned.
    """
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    )
    row = F.struct("*").alias("row")
    rows = materialize(
        pieces.drop("sequence_id", "offset").select(
            row,
            F.zeroifnull(valid_length).alias("length"),
            F.monotonically_increasing_id().alias("id"),
        )
    )
    histogram = dict(rows.groupBy("length").count().collect())
    ranked = _rank_by_length(_salt_by_length(rows, histogram, rows_per_task))
    histogram.pop(0, None)
    plan = [
        assignment._asdict() for assignment in plan_bin_assignments(histogram, capacity)
    ]

    # The plan is safe to broadcast: it has a few rows per length, regardless of the piece count.
    assignments = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan, _ASSIGNMENT_SCHEMA)
    )
    rank = F.col("rank")
    piece_length = ranked["length"]
    join_condition = [
        piece_length == assignments["length"],
        rank >= F.col("first_rank"),
        rank < F.col("stop_rank"),
    ]
    relative_rank = rank - F.col("first_rank")
    per_bin = F.col("per_bin")
    return ranked.join(F.broadcast(assignments), join_condition, "left").select(
        "row.*",
        (F.col("first_bin") + F.call_function("div", relative_rank, per_bin)).alias(
            "sequence_id"
        ),
        (F.col("offset") + relative_rank % per_bin * piece_length).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its packed `ids` and its pieces' `doc_ids` and `offsets`.

    Trainers need the offsets to mask attention across document boundaries. Unassigned pieces are
    dropped.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = (
        packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _salt_by_length(
    rows: DataFrame, histogram: Mapping[int, int], rows_per_task: int
) -> DataFrame:
    """Add a salt column, `share`, sized by each length's frequency. Rare lengths get one salt."""
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = min(
        rows_per_task, math.ceil(sum(histogram.values()) / n_tasks / _SALTS_PER_TASK)
    )
    n_salts = [math.ceil(n_rows / rows_per_salt) for n_rows in histogram.values()]
    salt_counts = rows.sparkSession.createDataFrame(
        pa.table([[*histogram], n_salts], schema=_SALT_COUNT_SCHEMA)
    )
    salt = F.pmod(F.xxhash64("id"), "n_shares")
    return (
        rows.join(F.broadcast(salt_counts), "length")
        .withColumn("share", salt)
        .drop("n_shares")
    )


def _rank_by_length(rows: DataFrame) -> DataFrame:
    """Rank the rows of each length from 0, using per-salt row numbers plus cumulative offsets."""
    salted_key = ["length", "share"]
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col(
        "count"
    )
    salt_offsets = Lookup(
        rows.groupBy(*salted_key).count().select(*salted_key, offset.alias("before")),
        salted_key,
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*salted_key).orderBy(F.xxhash64("row"), "id")
    )
    ranked = salt_offsets.attach(rows.withColumn("place", local_rank))
    return ranked.select(
        "row", "length", (F.col("before") + F.col("place") - 1).alias("rank")
    )
