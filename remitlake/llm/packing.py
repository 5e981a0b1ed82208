"""Pack tokenized documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class *k*,
and a sequence of that class has exactly *k* slots. Any piece fits any slot in its class, so tasks
fill sequences by counting instead of searching for a fit. The last class holds all short pieces and
fills its sequences by length. Documents are split so that their pieces nearly fill their slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    floor,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    repeat,
    row_number,
    sort_array,
    struct,
    unhex,
    when,
)

from remitlake.llm.batches import slice_batches
from remitlake.llm.columns import (
    unpack_input_columns,
    long_array,
    pack_input_columns,
    get_shuffle_partitions,
    text_or_empty,
    uniform,
)
from remitlake.llm.tokenizing import Encoder, supports_word_splitting
from remitlake.sources.scratch import materialize

ID_BYTES = 4
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLICE_BYTES = 4 << 20
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class HarmonicPackingConfig:
    """Sequence ``capacity``, number of size ``classes``, and minimum fill ratio of a slot.

    A higher ``min_fill`` means less padding but more splits. At 0, only documents that exceed the
    capacity are split.
    """

    capacity: int = 2048
    classes: int = 12
    min_fill: float = 0.95

    def __post_init__(self) -> None:
        if not 2 <= self.classes <= self.capacity or not 0 <= self.min_fill <= 1:
            raise ValueError(
                "classes must be from 2 to the capacity, and min_fill from 0 to 1"
            )

    def cut(self, num_tokens: int) -> list[int]:
        """Return a document's piece lengths: full sequences, then the rest split to fit slots."""
        full_sequences, remainder = divmod(num_tokens, self.capacity)
        return [self.capacity] * full_sequences + self._cuts_of_rest[remainder]

    @cached_property
    def _cuts_of_rest(self) -> list[list[int]]:
        """Lookup table from remainder length to piece lengths.

        If a remainder underfills its slot, split off the smaller slot size giving fewest pieces.
        """
        slot_sizes = [
            self.capacity // num_slots for num_slots in range(1, self.classes + 1)
        ]
        splits = [[]]
        for length in range(1, self.capacity):
            num_slots = self.capacity // length
            if (
                num_slots >= self.classes
                or length >= self.min_fill * slot_sizes[num_slots - 1]
            ):
                splits.append([length])
            else:
                candidates = (
                    [slot_size, *splits[length - slot_size]]
                    for slot_size in slot_sizes[num_slots:]
                )
                splits.append(min(candidates, key=len))
        return splits


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: HarmonicPackingConfig = HarmonicPackingConfig(),
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split it into pieces for `assign_sequences`.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and its ``ids`` as
    little-endian 32-bit integers. Null or empty texts yield only the EOS token, long texts span
    full sequences, and invalid UTF-8 is replaced with U+FFFD. All rows are processed, including
    duplicates and rows with a null id. Other columns are ignored. The tokenizer file is read once
    on the driver and broadcast.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    split_by_word = supports_word_splitting(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, _SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value, split_by_word)
            token_ids, offsets = encoder.encode(batch["text"])
            pieces = []
            for row_index, (doc_start, doc_stop) in enumerate(
                pairwise(offsets.tolist())
            ):
                doc_bytes = (
                    token_ids[doc_start:doc_stop].astype("<u4").tobytes() + eos_bytes
                )
                num_tokens = doc_stop - doc_start + 1
                for start, stop in pairwise(
                    accumulate(config.cut(num_tokens), initial=0)
                ):
                    piece_bytes = doc_bytes[start * ID_BYTES : stop * ID_BYTES]
                    pieces.append(
                        (row_index, start, stop - start, num_tokens, piece_bytes)
                    )
            row_indices, *columns = zip(*pieces, strict=True)
            yield pa.record_batch(
                [batch["doc_id"].take(np.array(row_indices)), *map(pa.array, columns)],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    text = make_valid_utf8(text_or_empty()).alias("text")
    return docs.select(col("doc_id").cast("long"), text).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def assign_sequences(
    pieces: DataFrame, config: HarmonicPackingConfig = HarmonicPackingConfig()
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Requires ``doc_id``, ``start`` and a ``length`` between 1 and the capacity. Within a size class,
    pieces are assigned in a deterministic pseudo-random order that spreads out duplicates, so the
    result is reproducible on any cluster. Only the last sequence of a class can have unused slots.
    Empty input gives empty output. Other columns pass through unless an output column of the same
    name overwrites them.
    """
    length = col("length")
    size_class = col("class")
    is_short = col("class") == config.classes
    required_cols = {name: col(name) for name in ("doc_id", "start", "length")}
    indexed = pack_input_columns(
        pieces, piece=monotonically_increasing_id(), **required_cols
    )
    materialized = materialize(indexed, compression="zstd")
    # Assignment needs only the lengths, so drop the token ids here and join them back at the end.
    classified = materialized.drop("row").withColumn(
        "class", least(floor(config.capacity / length), lit(config.classes)).cast("int")
    )
    piece_counts = dict(classified.groupBy(size_class).count().collect())
    sequence_counts = [
        -(-piece_counts.get(num_slots, 0) // num_slots)
        for num_slots in range(1, config.classes)
    ]
    first_sequence_id = long_array(accumulate(sequence_counts, initial=0))[
        size_class - 1
    ]

    # Short pieces are assigned by start position; the stride leaves room for the last one to fit.
    stride = when(
        is_short, config.capacity - config.capacity // config.classes + 1
    ).otherwise(size_class)
    with_usage = _with_cumulative_usage(
        classified.withColumn("used", when(is_short, length).otherwise(1))
    )
    sequence_id = first_sequence_id + call_function("div", col("before"), stride)
    offset = (
        F.sum(length).over(Window.partitionBy("sequence_id").orderBy("before")) - length
    )
    assignments = with_usage.withColumn("sequence_id", sequence_id).withColumn(
        "offset", offset
    )
    assigned_pieces = materialized.join(
        assignments.select("piece", "sequence_id", "offset"), "piece"
    )
    return unpack_input_columns(
        assigned_pieces, sequence_id=col("sequence_id"), offset=col("offset")
    )


def assemble_sequences(
    assigned_pieces: DataFrame,
    pad_id: int,
    config: HarmonicPackingConfig = HarmonicPackingConfig(),
) -> DataFrame:
    """Return one row per sequence: its unpadded ``tokens`` count, piece ``offsets`` and ``ids``.

    The ids are padded to the capacity unless the token count is a power of two.
    """
    num_tokens = col("tokens")
    pad_length = (
        when(bit_count(num_tokens) == 1, 0)
        .otherwise(config.capacity - num_tokens)
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            num_tokens,
            col("pieces.offset").alias("offsets"),
            concat(token_ids, padding).alias("ids"),
        )
    )


def _with_cumulative_usage(pieces: DataFrame) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``used`` within each size class.

    To avoid moving a whole class into one partition, each class is split into slices that are
    summed independently. Only the slice totals are accumulated sequentially.
    """
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "start").orderBy("length")
    )
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(pieces.sparkSession)
    sliced = pieces.withColumn(
        "draw", uniform("doc_id", "start", occurrence)
    ).withColumn("slice", floor(col("draw") * num_slices))
    used = col("used")
    class_window = Window.partitionBy("class").orderBy("slice")
    slice_window = (
        Window.partitionBy("class", "slice")
        .orderBy("draw", "doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    slice_offsets = (
        sliced.groupBy("class", "slice")
        .agg(F.sum(used).alias("used"))
        .select(
            "class", "slice", (F.sum(used).over(class_window) - used).alias("carried")
        )
    )
    return (
        sliced.withColumn("before", F.sum(used).over(slice_window) - used)
        .join(slice_offsets, ["class", "slice"])
        .withColumn("before", col("before") + col("carried"))
    )
