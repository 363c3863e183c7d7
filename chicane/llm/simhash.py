"""Groups near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Distinct fingerprints are bucketed into *cells*, the top nodes of a Gray-order index. A cell is
keyed by a bit mask and the masked value its members share. If the free bits are split into d + 1
bands, two fingerprints within distance d match exactly in at least one band, so they share a cell.
Cells too large for one task are split again on the bits in which their members still differ.
"""

from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.llm.batches import flatten_lists, limit_arrow_batch_size, map_groups
from chicane.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from chicane.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    unique_column_name,
    whole_text,
    join_doc_results,
)
from chicane.llm.expressions import let, word_shingles, split_words
from chicane.llm.gray_index import GrayIndex
from chicane.llm.scratch import Store, lasting_table, temporary_tables
from chicane.operators.frames import lookup_join, union_by_name

FINGERPRINT_BITS = 64
CELL_KEY = ["mask", "pattern"]


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``DOC_KEY`` and the SimHash ``fingerprint`` for each row.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII
    letters are lowercased first, and every occurrence of a shingle counts. A text without words
    has fingerprint 0.
    """
    words = split_words(F.translate(whole_text(), ascii_uppercase, ascii_lowercase))
    hashes = F.transform(
        word_shingles(words, shingle_words), lambda shingle: F.xxhash64(shingle)
    )
    # The explode keeps the nested lambdas out of the UDF's arguments, where Spark fails on them.
    hashed_docs = docs.select(
        "doc_id", *doc_key_columns(), F.explode(F.array(hashes)).alias("hashes")
    )
    fingerprint = F.arrow_udf(_majority_bits, "bigint")("hashes").alias("fingerprint")
    return limit_arrow_batch_size(hashed_docs).select("doc_id", *DOC_KEY, fingerprint)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, max_cell: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``DOC_KEY`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, with no
    false negatives. The component id is the smallest ``doc_id`` in the connected component, or null
    if all ids are null. ``is_first`` flags every row of a component's first document in corpus
    order. Null and empty texts have fingerprint 0 and are matched like any other text.
    ``max_cell`` limits the number of fingerprints per index tree and does not affect the result.
    """
    if not 0 <= max_distance < max_cell.bit_length():
        raise ValueError(
            "max_distance must not be negative, and max_cell at least 2 to its power"
        )
    with temporary_tables() as store:
        fingerprints = store(simhash_fingerprints(docs, shingle_words))
        cells = _cells(
            fingerprints.select("fingerprint").distinct(), max_distance, max_cell, store
        )
        edges = map_groups(
            cells, CELL_KEY, partial(_search_cells, max_distance), EDGE_SCHEMA
        )
        roots = connected_components(edges, store).withColumnRenamed(
            "node", "fingerprint"
        )
        docs_with_root = lookup_join(
            fingerprints, roots, ["fingerprint"], "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
        representatives = docs_with_root.groupBy("root").agg(
            F.min("doc_id").alias("component_id"),
            F.min(F.struct(*DOC_KEY)).alias("first"),
        )
        is_first = (F.struct(*DOC_KEY) == F.col("first")).alias("is_first")
        groups = lookup_join(docs_with_root, representatives, ["root"], "left")
        return lasting_table(
            groups.select("doc_id", "fingerprint", "component_id", is_first, *DOC_KEY)
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = groups.where("is_first").groupBy(*DOC_KEY).count()
    temp_column = unique_column_name(docs, "first")

    def select_docs(keys: DataFrame) -> DataFrame:
        return join_doc_results(
            docs,
            keys,
            lambda doc_result: F.struct(doc_result.alias(temp_column)),
            "inner",
        )

    deduplicated = select_docs(representatives.where("count = 1"))
    duplicate_keys = representatives.where("count > 1")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            select_docs(duplicate_keys).dropDuplicates([temp_column])
        )
    return deduplicated.drop(temp_column)


def _majority_bits(lists: pa.Array) -> pa.Array:
    flat_hashes, offsets = flatten_lists(lists)
    hashes = flat_hashes.to_numpy()
    sizes = np.diff(offsets)
    nonempty_rows = np.flatnonzero(sizes)
    fingerprints = np.zeros(len(lists), np.int64)
    for bit in range(FINGERPRINT_BITS):
        n_set = np.add.reduceat(hashes >> bit & 1, offsets[nonempty_rows])
        fingerprints[nonempty_rows] |= (2 * n_set > sizes[nonempty_rows]).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)


def _cells(
    fingerprints: DataFrame, max_distance: int, max_cell: int, store: Store
) -> DataFrame:
    """Bucket fingerprints into cells of 2 to ``max_cell`` members.

    Every pair within ``max_distance`` shares at least one cell.
    """
    single_bits = 1 << np.arange(FINGERPRINT_BITS, dtype=np.int64)
    n_bands = max_distance + 1
    initial_masks = [int(single_bits[band::n_bands].sum()) for band in range(n_bands)]
    members = _assign_cells(fingerprints, F.lit(initial_masks).cast("array<bigint>"))
    final_assignments = []
    while True:
        differing_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        cell_stats = members.groupBy(*CELL_KEY).agg(
            F.count("*").alias("n"), differing_bits.alias("differing")
        )
        split_masks = F.when(
            F.col("n") > max_cell, _build_masks(F.col("differing"), max_distance)
        )
        candidate_cells = cell_stats.where("n > 1").select(
            *CELL_KEY, split_masks.alias("finer")
        )
        assignments = store(lookup_join(members, candidate_cells, CELL_KEY, "inner"))
        final_assignments.append(assignments.where("finer IS NULL").drop("finer"))
        oversized = assignments.where("finer IS NOT NULL")
        if oversized.isEmpty():
            return union_by_name(final_assignments)
        members = _assign_cells(oversized, F.col("finer")).distinct()


def _build_masks(free_mask: Column, max_distance: int) -> Column:
    """Build ``max_distance + 1`` masks, each covering all fixed bits and one band of free bits."""
    single_bits = F.expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), bit -> shiftleft(1L, bit))"
    )

    def build_mask(free_bits: Column, band: int) -> Column:
        band_bits = F.filter(free_bits, lambda _, i: i % (max_distance + 1) == band)
        return F.aggregate(
            band_bits, F.bitwise_not(free_mask), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return let(
        F.filter(single_bits, lambda bit: bit.bitwiseAND(free_mask) != 0),
        lambda free_bits: F.array(
            *(build_mask(free_bits, band) for band in range(max_distance + 1))
        ),
    )


def _assign_cells(fingerprints: DataFrame, masks: Column) -> DataFrame:
    with_masks = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return with_masks.withColumn("pattern", F.expr("fingerprint & mask"))


def _search_cells(
    max_distance: int, batch: pa.RecordBatch, cells: np.ndarray
) -> pa.RecordBatch:
    fingerprints = batch["fingerprint"].to_numpy()
    union_find = UnionFind(len(batch))
    for pairs in GrayIndex(fingerprints.view(np.uint64), cells).close_pairs(
        max_distance
    ):
        union_find.link(*pairs)
    return union_find.spanning_links(fingerprints)
