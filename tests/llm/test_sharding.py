"""Tests for histogram-sort sharding: load balance, slot numbering, skewed keys and shard output."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col, octet_length

from remitlake.llm import queries
from remitlake.llm.sharding import assign_shards, find_splitters, write_shards
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    uses_python_udf,
    table,
    with_conflicting_columns,
)


def shard_texts(docs, num_shards: int):
    return assign_shards(docs, num_shards, octet_length("text"), col("text"))


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_splitters_have_exact_counts_and_are_within_tolerance(spark):
    rng = random.Random(1)
    rows = [
        (rng.randrange(1 << rng.choice([12, 35, 62])), rng.randint(1, 9))
        for _ in range(4000)
    ]
    splitters = find_splitters(make_df(spark, rows, "key long, size long"), 7, 0.01)
    mean_shard_size = sum(size for _, size in rows) / 7
    assert len(splitters) == 6
    for index, splitter in enumerate(splitters, 1):
        preceding_sizes = [size for key, size in rows if key < splitter.key]
        assert (splitter.size, splitter.rows) == (
            sum(preceding_sizes),
            len(preceding_sizes),
        )
        assert abs(splitter.size - index * mean_shard_size) <= 0.01 * mean_shard_size


def test_hot_key_is_split_and_small_groups_are_colocated(spark):
    texts = ["the hot text"] * 2000 + [f"text {n:07}" for n in range(2000)] * 2
    rows = shard_texts(documents(spark, texts), 12).collect()
    assert_contiguous_slots(rows)
    assert all(
        495 <= count <= 505 for count in Counter(row.shard for row in rows).values()
    )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_text.pop("the hot text") >= 4 and set(
        shards_per_text.values()
    ) == {1}
    assert sorted(
        shard_texts(documents(spark, texts).repartition(3), 12).collect()
    ) == sorted(rows)


def test_edge_case_rows_are_assigned_slots_and_written(spark, folder):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 300_000]),
        (None, "x"),
        *[(50, "twin")] * 3,
    ]
    sharded_df = shard_texts(with_conflicting_columns(table(spark, rows)), 40)
    assert not uses_python_udf(sharded_df)
    write_shards(sharded_df, folder / "shards")
    written_rows = spark.read.parquet((folder / "shards").uri).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert_contiguous_slots(written_rows)
    assert all(0 <= row.shard < 40 and row.key == "mine" for row in written_rows)
    assert len({row.shard for row in written_rows if row.doc_id == 50}) == 1


def test_handles_single_shard_zero_size_rows_and_empty_input(spark):
    assert {row.shard for row in shard_texts(documents(spark, "abc"), 1).collect()} == {
        0
    }
    zero_size_rows = shard_texts(documents(spark, [None, "", ""]), 4).collect()
    assert len(zero_size_rows) == 3
    assert_contiguous_slots(zero_size_rows)
    assert shard_texts(documents(spark, []), 4).isEmpty()


def test_query_balances_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = queries.document_shards(spark, data_dir).collect()
    docs_by_id = collect_by_doc_id(queries.read_table(spark, data_dir, "documents"))
    shard_sizes = Counter()
    for row in rows:
        content = docs_by_id.pop(row.doc_id).text.encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        shard_sizes[row.shard] += row.size
    assert not docs_by_id and set(shard_sizes) == set(range(40))
    assert_contiguous_slots(rows)
    tolerance = max(row.size for row in rows)
    assert all(
        abs(size - shard_sizes.total() / 40) <= tolerance
        for size in shard_sizes.values()
    )
