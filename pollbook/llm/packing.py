"""Split documents into token chunks (pieces) and pack them into sequences with little padding.

Spark computes a histogram of piece lengths, and ``packing_plan`` turns it into numbered slots for each length. Each
piece is then assigned to the slot that matches its index among pieces of that length. This gives a global packing
plan while each task only processes its own partition.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pollbook.llm.blocks import RecordBatches, Ragged, split_batches, ragged_arange
from pollbook.llm.documents import get_shuffle_partitions, text_or_empty
from pollbook.llm.packing_plan import SequenceLayout, plan_sequences
from pollbook.llm.subwords import read_tokenizer_definition, broadcast_encoder
from pollbook.session import materialize, repartition_if_small

# Longer sequences are planned in multi-token units to bound the number of patterns and the size of the slot table.
_MAX_UNITS = 2048


def chunk_documents(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split anything over ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).
    A null or empty text yields one piece containing only ``end_id``. Duplicate rows are chunked independently, null
    ids are preserved, other columns are ignored and empty input returns no rows. ``tokenizer`` is a path accepted by
    ``read_tokenizer_definition``.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    get_encoder = broadcast_encoder(
        documents.sparkSession, read_tokenizer_definition(tokenizer)
    )

    def chunk_batches(batches: RecordBatches) -> RecordBatches:
        for block in split_batches(batches, "text"):
            token_ids = get_encoder().encode(block["text"], end_id)
            piece_idx = ragged_arange(-(-token_ids.sizes // capacity))
            starts = piece_idx.values * capacity
            pieces = Ragged(
                token_ids.values,
                np.append(
                    token_ids.bounds[piece_idx.owners] + starts, token_ids.bounds[-1]
                ),
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(piece_idx.owners),
                    "piece": piece_idx.values.astype(np.int32),
                    "start": starts,
                    "length": pieces.sizes,
                    "ids": pieces.to_binary("<u4"),
                }
            )

    texts = repartition_if_small(
        documents.select(
            col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
        )
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _places(spark: SparkSession, plan: list[SequenceLayout]) -> DataFrame:
    """Build the slot lookup table, with one row per layout and piece size.

    Pieces of size ``units`` with an index in [``low``, ``high``) fill sequences starting at id ``first``. Each of
    those sequences holds ``each`` such pieces, after longer pieces that occupy ``ahead`` units.
    """
    rows = []
    assigned = Counter()
    first_sequence_id = 0
    for num_sequences, length_counts in plan:
        for units, per_sequence in length_counts.items():
            offset = sum(
                length * count
                for length, count in length_counts.items()
                if length > units
            )
            rows.append(
                (
                    units,
                    assigned[units],
                    assigned[units] + num_sequences * per_sequence,
                    per_sequence,
                    first_sequence_id,
                    offset,
                )
            )
            assigned[units] += num_sequences * per_sequence
        first_sequence_id += num_sequences
    columns = ["units", "low", "high", "each", "first", "ahead"]
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )


def _number_pieces_by_size(df: DataFrame) -> DataFrame:
    """Assign a zero-based index within each piece size. Salting avoids skew when one size dominates."""
    salt_offset = F.sum("count").over(
        Window.partitionBy("units").orderBy("salt")
    ) - col("count")
    offsets_df = (
        df.groupBy("units", "salt")
        .count()
        .select("units", "salt", salt_offset.alias("earlier"))
    )
    local_index = (
        row_number().over(Window.partitionBy("units", "salt").orderBy("row")) - 1
    )
    return df.join(offsets_df, ["units", "salt"]).select(
        "row", "units", (col("earlier") + local_index).alias("number")
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Sequences have no gaps and fit within ``capacity``.

    Only ``length`` is required, and it must be between 1 and ``capacity``. Other columns pass through, except that
    existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate pieces each get their own slot, and empty
    input returns no rows.
    """
    spark = pieces.sparkSession
    unit_size = -(-capacity // _MAX_UNITS)
    length = when(col("length").between(1, capacity), col("length"))
    units = when(
        length > capacity - capacity % unit_size, capacity // unit_size
    ).otherwise(ceil(length / unit_size))
    df = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), units.alias("units")
    )
    df = materialize(
        df.withColumn(
            "salt", pmod(xxhash64("row"), lit(get_shuffle_partitions(spark)))
        ),
        "pieces",
    )

    counts = dict(df.groupBy("units").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    plan = plan_sequences(
        np.array([counts.get(size, 0) for size in range(capacity // unit_size + 1)])
    )

    # The slot table is safe to broadcast: its size scales with the capacity in units, not the number of pieces.
    assigned_df = (
        _number_pieces_by_size(df)
        .join(broadcast(_places(spark, plan)), "units")
        .where((col("low") <= col("number")) & (col("number") < col("high")))
        .withColumn("sequence_id", expr("first + (number - low) div each"))
    )
    if unit_size == 1:
        # The plan has exact token lengths, so offsets can be computed without another shuffle by sequence.
        offset = expr("ahead + (number - low) % each * units")
    else:
        end_offset = F.sum("row.length").over(
            Window.partitionBy("sequence_id").orderBy(desc("units"), "number")
        )
        offset = end_offset - col("row.length")
    return assigned_df.withColumn("offset", offset).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
