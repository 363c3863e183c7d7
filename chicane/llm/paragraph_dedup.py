"""Removes near-duplicate paragraphs using MinHash LSH.

Identical paragraphs map to one *node*. Nodes that collide in a band are joined with their shingles,
and are connected if their exact Jaccard similarity meets the threshold. Only the first occurrence
in each connected component is kept.

A passage pasted into a longer paragraph has little effect on paragraph-level similarity, so
fixed-length, content-defined *excerpts* are also nodes. They are short enough that one changed word
drops them below the threshold, so they are matched exactly and need no banding.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.llm.batches import (
    expand_ranges,
    flatten_lists,
    map_batches,
    lengths_to_offsets,
)
from chicane.llm.components import connected_components
from chicane.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_key_columns,
    whole_text,
    join_doc_text,
)
from chicane.llm.minhash import Banding, find_bucket_collisions, build_similarity_edges
from chicane.llm.passages import remove_passages
from chicane.llm.scratch import Store, lasting_table, temporary_tables
from chicane.llm.words import Minimisers, RollingHash, Words
from chicane.operators.frames import lookup_join

SPAN_KEY = [*DOC_KEY, "start", "end"]
CANDIDATE_COLUMNS = ["node", "buckets", "n_copies"]


@dataclass(frozen=True)
class ParagraphMatchConfig:
    """Settings for duplicate paragraph detection.

    Paragraphs match at a Jaccard similarity of at least ``threshold`` over shingles of
    ``shingle_words`` words. Banding uses up to ``max_hashes`` MinHash values and achieves
    ``recall`` at the threshold, with higher recall for more similar pairs. An exact copy of
    ``pasted_words`` words is always detected, at any position. Duplicate spans totalling fewer than
    ``min_words`` consecutive words are kept.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    max_hashes: int = 40
    pasted_words: int = 50
    min_words: int = 32


def remove_repeated_paragraphs(
    docs: DataFrame,
    matching: ParagraphMatchConfig = ParagraphMatchConfig(),
    block_size: int = 256,
) -> DataFrame:
    """Remove paragraphs and pasted passages that duplicate an earlier one in corpus order.

    Returns all rows and columns of ``docs``, with deduplicated ``text``, ``n_removed_words`` and
    the ``removed`` spans. Up to ``pasted_words - min_words`` words may remain at either end of a
    pasted passage. Null, empty and short texts are unchanged. Duplicate rows count as one document,
    and a null ``doc_id`` sorts last. ``block_size`` limits how much of a bucket one task processes
    and does not affect the result.
    """
    if not 0 < matching.min_words <= matching.pasted_words:
        raise ValueError("min_words must be positive and at most pasted_words")
    banding = Banding.tuned(matching.threshold, matching.recall, matching.max_hashes)
    texts = docs.select(*doc_key_columns(), whole_text().alias("text"))
    schema = f"{DOC_KEY_SCHEMA}, start int, end int, node bigint, buckets array<bigint>"
    with temporary_tables() as store:
        units = store(
            map_batches(texts, partial(_extract_units, matching, banding), schema)
        )
        members = _bucket_members(docs, units, matching, store)
        roots = connected_components(
            build_similarity_edges(members, matching.threshold, block_size, store),
            store,
        )
        duplicates = lasting_table(
            _find_duplicate_occurrences(units.drop("buckets"), roots, store)
        )
    return remove_passages(docs, duplicates, matching.min_words)


def _bucket_members(
    docs: DataFrame, units: DataFrame, matching: ParagraphMatchConfig, store: Store
) -> DataFrame:
    """Return the distinct paragraphs in each bucket that has a collision, with their shingles."""
    paragraphs = units.where(F.size("buckets") > 0)
    candidates = store(
        find_bucket_collisions(paragraphs.select("node", "buckets").distinct())
    )
    candidates_by_doc = store(
        lookup_join(paragraphs.drop("buckets"), candidates, ["node"], "inner")
        .groupBy("node", "buckets")
        .agg(F.min(F.struct(*SPAN_KEY)).alias("first"), F.count("*").alias("n_copies"))
        .select("first.*", *CANDIDATE_COLUMNS)
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_list(F.struct(*CANDIDATE_COLUMNS, "start", "end")).alias(
                "paragraphs"
            )
        )
    )
    shingled = map_batches(
        join_doc_text(candidates_by_doc, docs),
        partial(_shingle_sets, matching),
        "node bigint, buckets array<bigint>, n_copies bigint, shingles array<bigint>",
    )
    deduped = shingled.withColumn(
        "shingles", F.array_distinct("shingles")
    ).dropDuplicates(["node"])
    return store(deduped).withColumn("bucket", F.explode("buckets")).drop("buckets")


def _find_duplicate_occurrences(
    units: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Return the distinct spans in each connected component, excluding its first occurrence."""
    near_dups = roots.selectExpr("explode(array(node, root)) AS node", "root")
    exact_dups = (
        units.groupBy("node")
        .count()
        .where("count > 1")
        .selectExpr("node", "node AS root")
    )
    clusters = store(
        near_dups.unionByName(exact_dups)
        .groupBy("node")
        .agg(F.min("root").alias("root"))
    )
    clustered_units = store(lookup_join(units, clusters, ["node"], "inner"))
    first_spans = clustered_units.groupBy("root").agg(
        F.min(F.struct(*SPAN_KEY)).alias("first")
    )
    joined = lookup_join(clustered_units, first_spans, ["root"], "left")
    return (
        joined.where(F.struct(*SPAN_KEY) != F.col("first")).select(*SPAN_KEY).distinct()
    )


def _hash_shingles(
    hasher: RollingHash, starts: np.ndarray, ends: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and offsets for each word range. A short range yields one shingle."""
    counts = np.maximum(ends - starts - size + 1, 1)
    range_idx, pos = expand_ranges(starts, starts + counts)
    return hasher(pos, np.minimum(pos + size, ends[range_idx])), lengths_to_offsets(
        counts
    )


def _extract_units(
    matching: ParagraphMatchConfig, banding: Banding, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Extract paragraphs with their LSH buckets, followed by excerpts with empty bucket lists."""
    lines, line_offsets = flatten_lists(pc.split_pattern(batch["text"], "\n"))
    words = Words.of(lines)
    hasher = RollingHash(words.hashes())
    text_offsets = words.offsets[line_offsets]

    non_empty_lines = np.flatnonzero(np.diff(words.offsets))
    rows = expand_ranges(line_offsets[:-1], line_offsets[1:])[0][non_empty_lines]
    starts = words.offsets[non_empty_lines]
    ends = words.offsets[non_empty_lines + 1]
    shingles, offsets = _hash_shingles(hasher, starts, ends, matching.shingle_words)
    nodes = np.add.reduceat(shingles, offsets[:-1]).view(np.int64)
    buckets = banding.buckets(shingles, offsets[:-1])

    excerpts = Minimisers.of(
        hasher, text_offsets, matching.min_words, matching.pasted_words
    )
    excerpt_ends = excerpts.position + matching.min_words
    n_buckets = np.repeat([banding.bands, 0], [len(nodes), len(excerpts.seed)])
    columns = {
        "start": np.append(starts - text_offsets[rows], excerpts.position).astype(
            np.int32
        ),
        "end": np.append(ends - text_offsets[rows], excerpt_ends).astype(np.int32),
        "node": np.append(nodes, excerpts.seed),
        "buckets": pa.ListArray.from_arrays(
            lengths_to_offsets(n_buckets), buckets.ravel()
        ),
    }
    rows = np.append(rows, excerpts.text)
    return pa.record_batch({key: batch[key].take(rows) for key in DOC_KEY} | columns)


def _shingle_sets(
    matching: ParagraphMatchConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    paragraphs, paragraph_offsets = flatten_lists(batch["paragraphs"])
    text_starts = np.repeat(words.offsets[:-1], np.diff(paragraph_offsets))
    starts, ends = (
        paragraphs.field(name).to_numpy() + text_starts for name in ("start", "end")
    )
    shingles, offsets = _hash_shingles(
        RollingHash(words.hashes()), starts, ends, matching.shingle_words
    )
    shingle_lists = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
    columns = {name: paragraphs.field(name) for name in CANDIDATE_COLUMNS}
    return pa.record_batch(columns | {"shingles": shingle_lists})
