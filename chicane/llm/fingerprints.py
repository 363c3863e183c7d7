"""Homomorphic fingerprints of a text's multiset of paragraphs (Bellare and Micciancio, 1997).

Each paragraph is hashed to a vector of 256 lanes, and a fingerprint is their sum modulo 2**32. It
is therefore order-independent, and inserting or deleting a paragraph adds or subtracts its vector.

The high 16 bits of a paragraph's lane are uniformly random, for collision resistance. The low 16
bits are a random sign times the square root of the paragraph's length. The low bits of a sum thus
form a random projection of the text, which is used to estimate the similarity of two texts.
"""

import hashlib
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.llm.batches import (
    to_binary_array,
    group_start_mask,
    expand_ranges,
    flatten_lists,
    limit_arrow_batch_size,
)
from chicane.llm.corpus import whole_text

LANES = 256
LANE_TYPE = np.dtype("<u4")
FINGERPRINT_BYTES = LANES * LANE_TYPE.itemsize
PARAGRAPHS_PER_CHUNK = 1024


def with_fingerprints(df: DataFrame, **text_columns: str) -> DataFrame:
    """Add a binary fingerprint column for each ``output_column="text_column"`` keyword argument.

    Defaults to ``fingerprint="text"``. Texts get the same fingerprint if they have the same
    multiset of paragraphs, ignoring whitespace around each paragraph. A null or empty text hashes
    to all zeros. Rows are hashed independently, so duplicate rows are preserved.
    """
    hash_udf = F.arrow_udf(_compute_fingerprints, "binary")
    sources = text_columns or {"fingerprint": "text"}
    columns = {name: hash_udf(whole_text(source)) for name, source in sources.items()}
    return limit_arrow_batch_size(df).withColumns(columns)


def update_fingerprint(
    fingerprint: Column, inserted: Column, deleted: Column
) -> Column:
    """Update a fingerprint for inserted and deleted paragraphs. Null text is treated as empty."""
    return F.arrow_udf(_update_fingerprints, "binary")(fingerprint, inserted, deleted)


def estimate_similarity(fingerprint: Column, other: Column) -> Column:
    """Estimate the length-weighted Jaccard similarity of two texts' paragraphs.

    Returns 1 for equal fingerprints; otherwise the standard error is at most about 0.05.
    A null fingerprint is treated as the fingerprint of an empty text.
    """
    return F.arrow_udf(_fingerprint_similarity, "double")(fingerprint, other)


def fingerprint_and_compare(text: Column, *others: Column) -> Column:
    """Fingerprint and compare texts in one pass, to avoid a separate Python worker for each step.

    Returns a struct of ``fingerprints`` (``text`` first, then ``others``) and ``likeness``, the
    similarity of each of ``others`` to ``text``. Null text is treated as empty.
    """
    schema = "fingerprints array<binary>, likeness array<double>"
    return F.arrow_udf(_compare_texts, schema)(F.array(text, *others))


def _paragraph_vectors(paragraphs: tuple[bytes, ...]) -> np.ndarray:
    digests = [
        hashlib.shake_128(paragraph).digest(FINGERPRINT_BYTES)
        for paragraph in paragraphs
    ]
    random_bits = np.frombuffer(b"".join(digests), LANE_TYPE).reshape(-1, LANES)
    weights = np.sqrt(list(map(len, paragraphs))).round().astype(LANE_TYPE)[:, None]
    return (random_bits & 0xFFFF0000) + ((random_bits & 2) - 1) * weights


def _sums(texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), LANES), LANE_TYPE)
    indexed_paragraphs = (
        (row, paragraph)
        for row, text in enumerate(texts.cast(pa.binary()).fill_null(b"").to_pylist())
        for line in text.split(b"\n")
        if (paragraph := line.strip())
    )
    for chunk in batched(indexed_paragraphs, PARAGRAPHS_PER_CHUNK):
        rows, paragraphs = zip(*chunk)
        vectors = _paragraph_vectors(paragraphs)
        boundaries = [
            *np.flatnonzero(group_start_mask(np.array(rows))).tolist(),
            len(rows),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            sums[rows[start]] += vectors[start:end].sum(axis=0, dtype=LANE_TYPE)
    return sums


def _pack_lanes(lanes: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(lanes.ravel(), np.arange(len(lanes) + 1) * LANES)


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    filled = fingerprints.cast(pa.binary()).fill_null(bytes(FINGERPRINT_BYTES))
    return np.frombuffer(b"".join(filled.to_pylist()), LANE_TYPE).reshape(
        len(filled), LANES
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return _pack_lanes(_sums(texts))


def _update_fingerprints(
    fingerprints: pa.Array, inserted: pa.Array, deleted: pa.Array
) -> pa.Array:
    return _pack_lanes(_unpack_lanes(fingerprints) + _sums(inserted) - _sums(deleted))


def _compare_texts(lists: pa.Array) -> pa.Array:
    texts, offsets = flatten_lists(lists)
    sums = _sums(texts)
    row_idx, other_idx = expand_ranges(offsets[:-1] + 1, offsets[1:])
    similarities = _lane_similarity(sums[offsets[row_idx]], sums[other_idx])
    fields = [
        pa.ListArray.from_arrays(offsets, _pack_lanes(sums)),
        pa.ListArray.from_arrays(offsets - np.arange(len(offsets)), similarities),
    ]
    return pa.StructArray.from_arrays(fields, ["fingerprints", "likeness"])


def _fingerprint_similarity(fingerprints: pa.Array, others: pa.Array) -> pa.Array:
    return _lane_similarity(_unpack_lanes(fingerprints), _unpack_lanes(others))


def _lane_similarity(*lanes: np.ndarray) -> pa.Array:
    a, b = (matrix.astype(np.int16).astype(np.float64) for matrix in lanes)
    overlap = np.vecdot(a, b)
    union = np.maximum(np.vecdot(a, a) + np.vecdot(b, b) - overlap, 1)
    return pa.array(
        np.where(np.equal(*lanes).all(axis=1), 1.0, np.clip(overlap / union, 0, 1))
    )
