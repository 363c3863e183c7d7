"""MinHash LSH banding of shingle sets, with exact Jaccard verification of candidate pairs."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.llm.batches import group_start_mask, flatten_lists, map_groups
from chicane.llm.components import EDGE_SCHEMA, UnionFind
from chicane.llm.passages import find_duplicates_by_key
from chicane.llm.scratch import Store
from chicane.llm.words import GOLDEN_GAMMA, mix64
from chicane.operators.frames import lookup_join, union_by_name

MEMBER_KEY = ["bucket", "node"]
SHINGLES_PER_CHUNK = 4096


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets collide if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if (banding := cls(bands, rows)).recall(threshold) >= recall:
                    return banding
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys per set. Sets begin at ``starts`` and must be non-empty."""
        seeds = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        multipliers = (mix64(seeds * GOLDEN_GAMMA) | 1).reshape(self.bands, self.rows)
        keys = np.zeros((len(starts), self.bands), np.uint64)
        for band in range(self.bands):
            for multiplier in multipliers[band]:
                min_hashes = np.minimum.reduceat(shingles * multiplier, starts)
                keys[:, band] = mix64(keys[:, band] + min_hashes)
        return keys.view(np.int64)


def build_similarity_edges(
    members: DataFrame, threshold: float, block_size: int, store: Store
) -> DataFrame:
    """Build edges connecting all sets in a bucket whose Jaccard similarity meets the threshold.

    ``members`` has distinct rows of ``bucket``, ``node``, ``n_copies`` and deduplicated
    ``shingles``. Similarity is computed exactly. Each member is first compared with its bucket's
    pivot: the node with the most copies, which is likely the original. This resolves a cluster of
    near-duplicates in linear time.

    Only members that do not match the pivot are compared with the rest, in tiles of two blocks of
    about ``block_size`` sets. A tile returns a spanning forest rather than all matching pairs. If a
    bucket has more than ``block_size`` unmatched members, only two representatives of each
    equivalence class are compared (see ``_find_equivalent_members``).
    """
    pivot = F.max(F.struct("n_copies", "node", "shingles")).alias("pivot")
    pivots = members.groupBy("bucket").agg(pivot)
    n_common = F.size(F.array_intersect("shingles", "pivot.shingles"))
    similarity = n_common / (F.size("shingles") + F.size("pivot.shingles") - n_common)
    matched_pivot = F.when(similarity >= threshold, F.col("pivot.node")).alias("other")
    compared = store(
        lookup_join(members, pivots, ["bucket"], "left")
        .where("node != pivot.node")
        .select("bucket", "node", "shingles", matched_pivot)
    )
    flagged = compared.withColumn("settled", F.col("other").isNotNull())
    equivalent_members = store(_find_equivalent_members(flagged, block_size, store))
    tiles = _assign_tiles(
        flagged.join(equivalent_members, MEMBER_KEY, "left_anti"), block_size
    )
    verify_pairs = partial(_verify_tile_pairs, threshold)
    schema = f"{EDGE_SCHEMA}, bucket bigint"
    tile_edges = store(map_groups(tiles, ["bucket", "tile"], verify_pairs, schema))
    endpoints = tile_edges.selectExpr(
        "bucket", "explode(array(node, other)) AS other"
    ).distinct()
    inferred_edges = lookup_join(
        equivalent_members, endpoints, ["bucket", "other"], "left_semi"
    )
    edge_dfs = [flagged.where("settled"), tile_edges, inferred_edges]
    return union_by_name(edges.select("node", "other") for edges in edge_dfs)


def find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return colliding nodes and their shared buckets, given distinct (node, buckets) rows."""
    collisions = find_duplicates_by_key(
        nodes.select("node", F.explode("buckets").alias("bucket")), "bucket"
    )
    return collisions.groupBy("node").agg(F.collect_list("bucket").alias("buckets"))


def _find_equivalent_members(
    members: DataFrame, block_size: int, store: Store
) -> DataFrame:
    """Map members of oversized buckets that can skip comparison to a representative, ``other``.

    Members are equivalent if they have the same size and differ only in shingles that no other
    member contains, such as texts generated from one template. They are all equally similar to any
    third set and to each other, so comparing two of them determines whether the rest are connected.
    """
    unmatched_counts = members.where("NOT settled").groupBy("bucket").count()
    large_buckets = store(unmatched_counts.where(F.col("count") > block_size))
    candidates = lookup_join(members, large_buckets, ["bucket"], "left_semi")
    unshared_xors = (
        candidates.select(*MEMBER_KEY, F.explode("shingles").alias("shingle"))
        .groupBy("bucket", "shingle")
        .agg(F.count("*").alias("n_holders"), F.min("node").alias("node"))
        .where("n_holders = 1")
        .groupBy(*MEMBER_KEY)
        .agg(F.bit_xor("shingle").alias("unshared"))
    )
    xor_expr = "aggregate(shingles, 0L, (a, b) -> a ^ b) AS whole"
    member_classes = store(
        candidates.selectExpr(
            *MEMBER_KEY, "settled", "size(shingles) AS size", xor_expr
        )
        .join(unshared_xors, MEMBER_KEY, "left")
        .selectExpr(
            *MEMBER_KEY, "xxhash64(settled, size, whole ^ zeroifnull(unshared)) AS kind"
        )
    )
    representatives = member_classes.groupBy("bucket", "kind").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    joined = lookup_join(member_classes, representatives, ["bucket", "kind"], "inner")
    return joined.where("node NOT IN (other, last)").select(*MEMBER_KEY, "other")


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate members so that each unmatched one shares a tile with all others in its bucket.

    Blocks of unmatched (not ``settled``) members are numbered first. A tile pairs one of these
    blocks with itself or with a later block.
    """
    counts = members.groupBy("bucket").agg(
        F.ceil(F.count_if(~F.col("settled")) / block_size).alias("n_open"),
        F.ceil(F.count_if("settled") / block_size).alias("n_settled"),
        F.count("*").alias("n_members"),
    )
    block_expr = "if(settled, n_open + pmod(node, n_settled), pmod(node, n_open))"
    paired_blocks_expr = "sequence(0L, if(settled, n_open, n_open + n_settled) - 1)"
    return (
        lookup_join(
            members, counts.where("n_open > 0 AND n_members > 1"), ["bucket"], "inner"
        )
        .withColumn("own", F.expr(block_expr))
        .withColumn("partner", F.explode(F.expr(paired_blocks_expr)))
        .withColumn(
            "tile",
            F.expr("shiftleft(least(own, partner), 32) + greatest(own, partner)"),
        )
        .select("bucket", "tile", "node", "shingles")
    )


def _verify_tile_pairs(
    threshold: float, batch: pa.RecordBatch, tiles: np.ndarray
) -> pa.RecordBatch:
    values, offsets = flatten_lists(batch["shingles"])
    shingles = values.to_numpy()
    all_sizes = np.diff(offsets)
    forest = UnionFind(len(batch))
    boundaries = np.append(np.flatnonzero(group_start_mask(tiles)), len(batch))
    for start, end in zip(boundaries, boundaries[1:]):
        sizes = all_sizes[start:end]
        n_common = _intersection_sizes(shingles[offsets[start] : offsets[end]], sizes)
        left, right = np.nonzero(
            n_common / (sizes + sizes[:, None] - n_common) >= threshold
        )
        forest.link(start + left[left < right], start + right[left < right])
    edge_rows = forest.spanning_links(np.arange(len(batch)))
    endpoints = {end: batch["node"].take(edge_rows[end]) for end in ("node", "other")}
    return pa.record_batch(
        endpoints | {"bucket": batch["bucket"].take(edge_rows["node"])}
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes using chunked incidence matrix products."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    row = np.repeat(np.arange(len(sizes)), sizes)[is_shared[codes]]
    chunk, col = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]], SHINGLES_PER_CHUNK
    )
    n_shared = int(is_shared.sum())
    intersections = np.zeros((len(sizes), len(sizes)))
    for chunk_idx in range(math.ceil(n_shared / SHINGLES_PER_CHUNK)):
        incidence = np.zeros(
            (len(sizes), min(n_shared, SHINGLES_PER_CHUNK)), np.float32
        )
        incidence[row[chunk == chunk_idx], col[chunk == chunk_idx]] = 1
        intersections += incidence @ incidence.T
    return intersections
