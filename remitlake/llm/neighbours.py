"""Approximate nearest neighbour search with cross-polytope LSH (Andoni et al., 2015).

Each vector is L2-normalized, pseudo-randomly rotated, and hashed to its nearest signed axis. A pair
of these hashes identifies a bucket in a table. Queries use multi-probe lookup: across all tables,
they probe the buckets they came closest to hashing into, then rerank candidates by exact distance.

The index is partitioned by id rather than by bucket, and each block has its own tables. This
spreads hot buckets and heavily duplicated vectors across all tasks and avoids shuffling candidates.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from remitlake.llm.batches import lengths_to_offsets, segment_indices
from remitlake.llm.columns import sample_by_hash
from remitlake.operators.frames import top_n_per_group
from remitlake.sources.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)

BLOCK_VALUES = 1 << 21
_MAX_AXES = 64
_ROTATION_STEPS = 3
_VALUES_PER_CHUNK = 1 << 18
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, buckets array<int>"


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0, of power-of-two length."""
    width, stride = len(values), 1
    values = np.ascontiguousarray(values / np.float32(math.sqrt(width)))
    while stride < width:
        upper, lower = values.reshape(width // (2 * stride), 2, -1).swapaxes(0, 1)
        upper[...], lower[...] = upper + lower, upper - lower
        stride *= 2
    return values


@dataclass(frozen=True)
class CrossPolytope:
    """LSH functions for vectors of a fixed ``dimension``. Bucket ids are unique across tables."""

    dimension: int
    tables: int
    seed: int

    @property
    def _width(self) -> int:
        return 1 << (self.dimension - 1).bit_length()

    @property
    def _corners(self) -> int:
        return 2 * min(self._width, _MAX_AXES)

    def _closeness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield projections onto the signed axes in chunks, indexed by vector, table and hash."""
        shape = (_ROTATION_STEPS, self._width, 2, self.tables, 1)
        sign_flips = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        chunk_size = max(_VALUES_PER_CHUNK // sign_flips[0].size, 1)
        for start in range(0, len(vectors), chunk_size):
            chunk = vectors[start : start + chunk_size]
            chunk = chunk / np.abs(chunk).max(axis=1, keepdims=True)
            rotated = np.zeros((self._width, 1, 1, len(chunk)), np.float32)
            rotated[: self.dimension, 0, 0] = chunk.T / np.linalg.norm(chunk, axis=1)
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate([rotated[:_MAX_AXES], -rotated[:_MAX_AXES]]).T

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        axes = np.concatenate(
            [projections.argmax(axis=-1) for projections in self._closeness(vectors)]
        )
        local_buckets = axes[..., 0] * self._corners + axes[..., 1]
        return (np.arange(self.tables) * self._corners**2 + local_buckets).astype(
            np.int32
        )

    def probe_costs(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's cost per bucket: the projection gap from the query's own bucket."""
        for projections in self._closeness(queries):
            for gaps in projections.max(axis=-1, keepdims=True) - projections:
                yield (gaps[:, 0, :, None] + gaps[:, 1, None, :]).ravel()

    def candidates(
        self, queries: np.ndarray, buckets: np.ndarray, num_probes: int
    ) -> Iterator[np.ndarray]:
        """For each query, yield the indices of rows in its ``num_probes`` lowest-cost buckets."""
        bucket_sizes = np.bincount(
            buckets.ravel(), minlength=self.tables * self._corners**2
        )
        offsets = lengths_to_offsets(bucket_sizes)
        row_indices = np.argsort(buckets, axis=None) // self.tables
        last_probe = min(num_probes, len(bucket_sizes)) - 1
        for costs in self.probe_costs(queries):
            probed = np.flatnonzero(
                costs <= np.partition(costs, last_probe)[last_probe]
            )
            is_candidate = np.zeros(len(buckets), bool)
            is_candidate[
                row_indices[segment_indices(offsets[probed], bucket_sizes[probed])]
            ] = True
            yield np.flatnonzero(is_candidate)


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``vec_id``, ``embedding`` and ``buckets`` rows, with their count and hasher."""

    rows: DataFrame
    size: int
    hashing: CrossPolytope


def build_index(vectors: DataFrame, num_tables: int = 24, seed: int = 0) -> VectorIndex:
    """Build an LSH index by hashing each valid ``embedding`` into every table.

    Rows are excluded from both indexing and querying if ``vec_id`` is null, or if the vector is
    null, empty, all zeros, not of the most common dimension, or has a null or non-finite element.
    Other columns are ignored. Empty input gives an index that returns no results.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(array_size("embedding").alias("length"))
        .count()
    )
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    hasher = CrossPolytope(
        most_common["length"] if most_common else 1, num_tables, seed
    )
    valid_vectors = _filter_valid_vectors(vectors, hasher.dimension)

    @arrow_udf("array<int>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        bucket_ids = hasher.buckets(_to_matrix(embeddings).astype(float))
        offsets = np.arange(len(bucket_ids) + 1, dtype=np.int32) * num_tables
        return pa.ListArray.from_arrays(offsets, bucket_ids.ravel())

    rows, num_rows = materialize_with_count(
        valid_vectors.withColumn("buckets", compute_buckets("embedding"))
    )
    return VectorIndex(rows, num_rows, hasher)


def tune_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    sample_size: int = 200,
) -> int:
    """Return the fewest probes that reach ``target_recall`` against a full brute-force search.

    Uses at most ``sample_size`` queries. The probe count has to be measured because it depends on
    how much closer the true neighbours are than the other rows.
    """
    valid_queries = _filter_valid_vectors(queries, index.hashing.dimension)
    sampled_queries = materialize(sample_by_hash(valid_queries, "vec_id", sample_size))
    ground_truth = top_n_per_group(
        _scan(index, sampled_queries, k, None), ["query_id"], ["score", "vec_id"], k
    )
    eval_rows = (
        ground_truth.groupBy(col("query_id").alias("vec_id"))
        .agg(collect_list("buckets").alias("neighbours"))
        .join(sampled_queries, "vec_id")
        .collect()
    )
    if not eval_rows:
        return 1
    all_costs = index.hashing.probe_costs(
        np.array([row["embedding"] for row in eval_rows], float)
    )
    required_probes = np.array(
        [
            np.count_nonzero(costs <= min_cost)
            for row, costs in zip(eval_rows, all_costs, strict=True)
            for min_cost in costs[np.array(row["neighbours"])].min(axis=1)
        ]
    )
    num_probes = int(np.quantile(required_probes, target_recall, method="higher"))
    log.info(
        "%d probes give a recall of %.3f on the sample",
        num_probes,
        np.mean(required_probes <= num_probes),
    )
    return num_probes


def search(
    index: VectorIndex,
    queries: DataFrame,
    num_probes: int | None,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision Euclidean distance between the original vectors. Ties go to
    the smaller id. Self-matches by id are excluded, and duplicate ids on either side are reported
    once, at their minimum distance. A block is searched by brute force if ``num_probes`` is None or
    probing finds fewer than ``k`` rows. Each block holds about ``block_values`` vector elements.
    """
    candidates = _scan(index, queries, k, num_probes, block_values)
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_group(deduplicated, ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    if dimension is not None:
        is_valid &= array_size(vector) == dimension
    rows = vectors.select(col("vec_id").cast("long"), vector)
    return rows.filter(col("vec_id").isNotNull() & is_valid)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _scan(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    num_probes: int | None,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Search every pair of query and index blocks, keeping the top ``k`` per query from each."""
    hasher = index.hashing
    queries, num_queries = materialize_with_count(
        _filter_valid_vectors(queries, hasher.dimension).distinct()
    )
    index_blocks, query_blocks = (
        max(math.ceil(num_rows * hasher.dimension / block_values), 1)
        for num_rows in (index.size, num_queries)
    )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return _search_block(query_block, index_block, hasher, k, num_probes)

    query_rows = queries.withColumn("part", hash_to_block(query_blocks)).withColumn(
        "block", explode_blocks(index_blocks)
    )
    index_rows = index.rows.withColumn("part", explode_blocks(query_blocks)).withColumn(
        "block", hash_to_block(index_blocks)
    )
    tiles = query_rows.groupBy("part", "block").cogroup(
        index_rows.groupBy("part", "block")
    )
    return tiles.applyInArrow(search_tile, _NEIGHBOURS_SCHEMA)


def _search_block(
    query_block: pa.Table,
    index_block: pa.Table,
    hasher: CrossPolytope,
    k: int,
    num_probes: int | None,
) -> pa.Table:
    match_query_ids = []
    match_indices = []
    scores = []
    if query_block.num_rows and index_block.num_rows:
        query_ids = query_block["vec_id"].to_numpy()
        vec_ids = index_block["vec_id"].to_numpy()
        queries, vectors = (
            _to_matrix(table["embedding"].combine_chunks()).astype(float)
            for table in (query_block, index_block)
        )
        all_indices = np.arange(len(vec_ids))
        buckets = _to_matrix(index_block["buckets"].combine_chunks())
        candidate_sets = (
            hasher.candidates(queries, buckets, num_probes)
            if num_probes
            else repeat(all_indices)
        )
        for query_id, query, candidates in zip(
            query_ids, queries, candidate_sets, strict=False
        ):
            for indices in (candidates, all_indices):
                top_k = _rerank(
                    query, indices[vec_ids[indices] != query_id], vec_ids, vectors, k
                )
                if len(top_k) == k:
                    break
            match_query_ids += [query_id] * len(top_k)
            match_indices += top_k.keys()
            scores += top_k.values()
    matches = index_block.select(["vec_id", "buckets"]).take(
        pa.array(match_indices, pa.int64())
    )
    return pa.table(
        {
            "query_id": pa.array(match_query_ids, pa.int64()),
            "vec_id": matches["vec_id"],
            "score": pa.array(scores, pa.float64()),
            "buckets": matches["buckets"],
        }
    )


def _rerank(
    query: np.ndarray,
    candidates: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> dict[int, float]:
    """Map row index to exact distance for the ``k`` nearest candidates, deduplicated by id."""
    distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
    nearest_by_id: dict[int, tuple[int, float]] = {}
    for i in np.lexsort((vec_ids[candidates], distances)):
        nearest_by_id.setdefault(vec_ids[candidates[i]], (candidates[i], distances[i]))
        if len(nearest_by_id) == k:
            break
    return dict(nearest_by_id.values())
