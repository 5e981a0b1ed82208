"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997).

1. Hash every shingle with one hash function; a document's sketch is its k smallest hashes.
   Documents with identical shingle sets collapse into one *node*, so exact duplicates add no work.
2. Apply prefix filtering. Similar documents share most of their sketches, so each can drop its most
   frequent hashes and still share the posting list of a rarer one. This filters out boilerplate.
3. Compare the members of each posting list with its most central member, the *hub*. This resolves
   most clusters in linear time regardless of size. Lists with the same hub merge into a *star*.
4. Compare members that did not match the hub with the whole star, so no edge is missed. Only this
   step can be quadratic, in the number of documents that narrowly fail to match a large cluster.

Each comparison estimates similarity from the sketch of the union, then verifies it on the full
sets. Comparisons run in tiles of bounded size, each returning only a spanning forest. Joins on a
shingle set, posting list, hub or component are salted, as any of these keys may be heavily skewed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from remitlake.llm.batches import slice_batches, lengths_to_offsets
from remitlake.llm.columns import text_or_empty
from remitlake.llm.shingles import (
    SimilarityConfig,
    find_local_components,
    build_shingle_sets,
    find_similar_pairs,
)
from remitlake.operators.frames import broadcast_if_small
from remitlake.operators.graph import add_reverse_edges, connected_components
from remitlake.operators.skew import lookup_join
from remitlake.sources.scratch import materialize, materialize_result

BLOCK_SHINGLES = 500_000
_BLOCK_DOCUMENTS = 1_000
_HASHED_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, values array<long>"


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    are shingled without truncation. A ``text`` that is null or has no words has no shingles and no
    edges. To avoid ties, rows sharing an id count as one document, and all of them are returned.
    Rows with a null id have no component and are not kept. Empty input gives empty output, and
    other columns are ignored. ``block_shingles`` controls task size and does not affect the result.
    """
    spark = docs.sparkSession

    def assign_components() -> DataFrame:
        sketches = materialize(
            _hash_documents(docs, config.shingle_words, config.sketch_size)
        )
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        exact_duplicates = materialize_result(
            spark, lambda: _find_exact_duplicates(valid_sketches)
        )
        nodes = valid_sketches.join(
            exact_duplicates.filter("doc_id != node"), "doc_id", "left_anti"
        )
        postings = materialize_result(spark, lambda: _build_postings(nodes, config))
        edges = materialize_result(
            spark, lambda: _find_verified_edges(docs, postings, config, block_shingles)
        )
        doc_nodes = (
            sketches.select("doc_id", "n_shingles")
            .join(exact_duplicates, "doc_id", "left")
            .withColumn("node", coalesce("node", "doc_id"))
        )
        components = materialize_result(
            spark, lambda: _find_connected_components(edges)
        )
        return lookup_join(doc_nodes, components, ["node"], "left").select(
            "doc_id", "n_shingles", coalesce("smallest", "node").alias("component_id")
        )

    is_canonical = coalesce(col("doc_id") == col("component_id"), lit(False))
    return materialize_result(spark, assign_components).withColumn("kept", is_canonical)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, unchanged, from each cluster found by `find_near_duplicates`."""
    canonical_ids = find_near_duplicates(docs, config).filter("kept").select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return rows.withColumn("repeat", row_number).filter("repeat = 1").select("row.*")


def _hash_documents(
    docs: DataFrame, shingle_words: int, sketch_size: int | None = None
) -> DataFrame:
    """Return the size, 128-bit fingerprint and hashes of each text's shingle set.

    If ``sketch_size`` is given, only that many of the smallest hashes are returned.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            sketches = [hashes[:sketch_size] for hashes in shingle_sets]
            offsets = lengths_to_offsets([len(hashes) for hashes in sketches]).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "values": pa.ListArray.from_arrays(
                        offsets, np.concatenate(sketches)
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(hash_batches, _HASHED_SCHEMA)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map documents with identical shingle sets to the smallest id among them, as ``node``."""
    fingerprints = sketches.select("fingerprint", "doc_id")
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("*").alias("n")
    )
    duplicates = lookup_join(
        fingerprints, materialize(groups.filter("n > 1").drop("n")), ["fingerprint"]
    )
    return duplicates.groupBy("doc_id").agg(F.min("node").alias("node"))


def _build_postings(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build the inverted index: ``list``, ``node``, ``n_shingles`` and the node's ``centrality``.

    Prefix filtering is safe because, if two sketches share n hashes, the rarest of those cannot be
    among the n - 1 most frequent in either sketch.
    """
    postings = sketches.select(
        col("doc_id").alias("node"), "n_shingles", explode("values").alias("list")
    )
    shared_hashes = materialize(postings.groupBy("list").count().filter("count > 1"))
    # A union that fits in a sketch is compared exactly, so the threshold itself bounds the overlap.
    threshold_overlap = floor(col("n_shingles") * config.threshold)
    min_overlap = least(lit(config.least_shared), threshold_overlap)
    frequency_window = Window.partitionBy("node", "n_shingles").orderBy(
        desc("count"), "list"
    )
    node_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lookup_join(postings, shared_hashes, ["list"])
        .withColumns(
            {
                "place": dense_rank().over(frequency_window),
                "centrality": F.sum("count").over(node_window),
            }
        )
        .filter(col("place") >= min_overlap)
        .select("list", "node", "n_shingles", "centrality")
        .distinct()
    )


def _find_verified_edges(
    docs: DataFrame, postings: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return verified edges (``src``, ``dst``) connecting similar nodes sharing a posting list."""
    hub = F.max(struct("centrality", "node"))["node"].alias("hub")
    hubs = postings.groupBy("list").agg(hub, count("*").alias("n")).filter("n > 1")
    members = lookup_join(postings, materialize(hubs.drop("n")), ["list"])
    stars = materialize(members.select("hub", "node", "n_shingles").distinct())

    candidate_ids = broadcast_if_small(stars.select(col("node").alias("doc_id")))
    shingle_sets = _hash_documents(
        docs.join(candidate_ids, "doc_id", "left_semi"), config.shingle_words
    )
    shingle_sets = materialize(
        shingle_sets.select(col("doc_id").alias("node"), "values")
    )

    hub_candidates = stars.withColumns(
        {"label": col("node"), "is_left": col("node") == col("hub")}
    )
    hub_edges = materialize(
        _compare_blocks(hub_candidates, shingle_sets, config, block_shingles)
    )
    remaining_candidates = materialize(_build_remaining_candidates(stars, hub_edges))
    return hub_edges.union(
        _compare_blocks(remaining_candidates, shingle_sets, config, block_shingles)
    )


def _build_remaining_candidates(stars: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Put nodes not connected to their hub on the left side, and all non-hub nodes on the right.

    Nodes sharing a ``label`` are already connected, so stars with a single label are skipped.
    """
    labels = hub_edges.groupBy(col("src").alias("node")).agg(
        F.min("dst").alias("label")
    )
    non_hub_nodes = materialize(
        stars.filter("node != hub")
        .join(labels, "node", "left")
        .withColumn("label", coalesce("label", "node"))
    )
    star_status = non_hub_nodes.groupBy("hub").agg(
        (F.min("label") < F.max("label")).alias("is_divided")
    )
    sides = when(col("label") != col("hub"), lit([True, False])).otherwise(lit([False]))
    unresolved = lookup_join(
        non_hub_nodes,
        materialize(star_status.filter("is_divided").select("hub")),
        ["hub"],
    )
    return unresolved.withColumn("is_left", explode(sides))


def _compare_blocks(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Compare the left nodes of each star with its right nodes, one pair of blocks at a time."""
    is_left = col("is_left")
    block_fraction = least(
        greatest(col("n_shingles") / block_shingles, lit(1 / _BLOCK_DOCUMENTS)), lit(1)
    )
    block_counts = candidates.groupBy("hub").agg(
        ceil(F.sum(when(is_left, block_fraction))).alias("left_blocks"),
        ceil(F.sum(when(~is_left, block_fraction))).alias("right_blocks"),
    )

    def select_by_side(left_col: str, right_col: str) -> Column:
        return when(is_left, col(left_col)).otherwise(col(right_col))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, config)

    block_id = pmod(xxhash64("node"), select_by_side("left_blocks", "right_blocks"))
    opposite_block_ids = sequence(
        lit(0), select_by_side("right_blocks", "left_blocks") - 1
    )
    return (
        lookup_join(candidates, materialize(block_counts), ["hub"])
        .join(shingle_sets, "node")
        .select(
            "*", block_id.alias("own"), explode(opposite_block_ids).alias("opposite")
        )
        .withColumns(
            {
                "row": select_by_side("own", "opposite"),
                "column": select_by_side("opposite", "own"),
            }
        )
        .select("hub", "row", "column", "node", "label", "is_left", "values")
        .groupBy("hub", "row", "column")
        .applyInArrow(find_tile_edges, "src long, dst long")
    )


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return edges from each node in a tile to the first left node of its connected component."""
    is_left = tile["is_left"].to_numpy()
    hashes = tile["values"].combine_chunks()
    flat_hashes = hashes.values.to_numpy()
    shingle_sets = [
        flat_hashes[start:stop] for start, stop in pairwise(hashes.offsets.to_numpy())
    ]
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    nodes = roots = tile["node"].to_numpy()[np.concatenate([left, right])]
    if len(left) and len(right):
        labels = tile["label"].to_numpy()
        candidate_mask = np.not_equal.outer(labels[left], labels[right])
        pairs = find_similar_pairs(
            [shingle_sets[i] for i in left],
            [shingle_sets[i] for i in right],
            candidate_mask,
            config,
        )
        roots = nodes[find_local_components(len(nodes), pairs[0], len(left) + pairs[1])]
    return pa.table({"src": nodes[nodes != roots], "dst": roots[nodes != roots]})


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has an edge to the ``smallest`` node in its connected component."""
    nodes = add_reverse_edges(edges).select(col("src").alias("node")).distinct()
    components = connected_components(nodes, edges)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup_join(components, materialize(min_nodes), ["component"]).drop(
        "component"
    )
