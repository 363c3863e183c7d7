"""Exact substring deduplication at the word level, using a sparse suffix array.

1. Keep only the suffixes that start at a minimiser. Every window of ``min_words`` words contains
   one, at the same offset in each occurrence. The leading words of a suffix are its *seed*.
2. Drop suffixes with a unique seed, which cannot match, and fetch the context words for the rest.
3. Sort the suffixes so that each partition holds a slice of the sparse suffix array. Compare
   adjacent suffixes to extend seed matches to the right, and reversed contexts to extend them left.
4. Handle skewed (``crowded``) seeds separately, as they have too many suffixes for one task. Expand
   their suffixes into windows and find each window's first occurrence with a pre-aggregated min.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.llm.batches import (
    to_binary_array,
    group_start_mask,
    expand_ranges,
    flatten_lists,
    map_batches,
    map_groups,
    lengths_to_offsets,
)
from chicane.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_key_columns,
    whole_text,
    join_doc_text,
)
from chicane.llm.passages import remove_passages, find_duplicates_by_key
from chicane.llm.scratch import lasting_table, temporary_tables
from chicane.llm.words import Minimisers, RollingHash, Words

POSITION_COLUMNS = ["position", "first_window", "last_window"]
CODE_BYTES = 4


@dataclass(frozen=True)
class _MatchLengths:
    seed: int
    window: int

    @property
    def reach(self) -> int:
        """Total number of words, left plus right, needed to extend a seed to a full window."""
        return self.window - self.seed


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 20, max_group: int = 256
) -> DataFrame:
    """Remove every word covered by a ``min_words``-word sequence that has an earlier occurrence.

    Occurrences are ranked by corpus order, then by start position, and the first one is kept.
    Whitespace is ignored and words are compared by hash. ``seed_words`` and ``max_group`` (the
    maximum number of suffixes sorted together per seed) affect performance but not the result.

    Returns all rows and columns of ``docs``, with deduplicated ``text``, ``n_removed_words`` and
    the ``removed`` spans. Null, empty and short texts are unchanged, and a full duplicate becomes
    empty. Duplicate rows count as one document, and a null ``doc_id`` sorts last.
    """
    if not 0 < seed_words < min_words:
        raise ValueError("seed_words must be positive and below min_words")
    lengths = _MatchLengths(seed_words, min_words)
    candidates = _find_candidate_suffixes(docs, lengths, max_group)
    non_skewed, skewed = (
        candidates.where(F.col("crowded") == flag) for flag in (False, True)
    )
    passages = _find_extended_matches(docs, non_skewed, lengths).unionByName(
        _find_duplicate_windows(docs, skewed, lengths)
    )
    return remove_passages(docs, lasting_table(passages), min_words)


def _find_candidate_suffixes(
    docs: DataFrame, lengths: _MatchLengths, max_group: int
) -> DataFrame:
    """Return the suffixes with a non-unique seed, grouped by document and skew flag."""
    schema = f"{DOC_KEY_SCHEMA}, seed bigint, position int, first_window int, last_window int"
    texts = docs.select(*doc_key_columns(), whole_text().alias("text"))
    with temporary_tables() as materialise:
        suffixes = materialise(
            map_batches(texts, partial(_select_suffixes, lengths), schema)
        )
        return lasting_table(
            find_duplicates_by_key(suffixes, "seed")
            .groupBy(*DOC_KEY, (F.col("n_sharing") > max_group).alias("crowded"))
            .agg(F.collect_set(F.struct(*POSITION_COLUMNS)).alias("suffixes"))
        )


def _find_extended_matches(
    docs: DataFrame, suffixes: DataFrame, lengths: _MatchLengths
) -> DataFrame:
    contexts = map_batches(
        join_doc_text(suffixes, docs),
        partial(_extract_seed_context, lengths),
        f"{DOC_KEY_SCHEMA}, position int, seed bigint, before binary, after binary",
    )
    schema = f"{DOC_KEY_SCHEMA}, start int, end int"
    return map_groups(
        contexts,
        ["seed"],
        partial(_extend_seed_matches, lengths),
        schema,
        order=["after"],
    )


def _find_duplicate_windows(
    docs: DataFrame, suffixes: DataFrame, lengths: _MatchLengths
) -> DataFrame:
    """Return the windows of the given suffixes, excluding the first occurrence of each."""
    windows = map_batches(
        join_doc_text(suffixes, docs),
        partial(_extract_windows, lengths),
        f"{DOC_KEY_SCHEMA}, start int, content bigint",
    )
    first_occurrences = (
        windows.groupBy("content")
        .agg(F.min(F.struct(*DOC_KEY, "start")).alias("first"))
        .select("first.*")
        .groupBy(*DOC_KEY)
        .agg(F.collect_list("start").alias("firsts"))
    )
    starts = F.transform(
        "suffixes", lambda s: F.sequence(s["first_window"], s["last_window"])
    )
    duplicate_starts = F.array_except(
        F.flatten(starts), F.coalesce("firsts", F.array())
    )
    return (
        suffixes.join(first_occurrences, DOC_KEY, "left")
        .select(*DOC_KEY, F.explode(duplicate_starts).alias("start"))
        .withColumn("end", F.col("start") + lengths.window)
    )


def _select_suffixes(lengths: _MatchLengths, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    minimisers = Minimisers.of(
        RollingHash(words.hashes()), words.offsets, lengths.seed, lengths.window
    )
    columns = {name: getattr(minimisers, name) for name in ["seed", *POSITION_COLUMNS]}
    return pa.record_batch(
        {key: batch[key].take(minimisers.text) for key in DOC_KEY} | columns
    )


def _flatten_suffixes(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, ...]:
    """Return each suffix's row index and its ``POSITION_COLUMNS`` as batch-level word offsets."""
    suffixes, offsets = flatten_lists(batch["suffixes"])
    rows, _ = expand_ranges(offsets[:-1], offsets[1:])
    return rows, *(
        suffixes.field(name).to_numpy() + words.offsets[rows]
        for name in POSITION_COLUMNS
    )


def _extract_seed_context(
    lengths: _MatchLengths, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Extract the word hashes on both sides of each seed, nearest first, within its windows."""
    words = Words.of(batch["text"])
    hashes = words.hashes()
    rows, position, first_window, last_window = _flatten_suffixes(batch, words)
    seed_end = position + lengths.seed

    def encode_context(
        direction: int, starts: np.ndarray, ends: np.ndarray
    ) -> pa.BinaryArray:
        _, indices = expand_ranges(direction * starts, direction * ends)
        return to_binary_array(
            hashes[direction * indices].astype(np.uint32),
            lengths_to_offsets(abs(ends - starts)),
        )

    columns = {
        "position": (position - words.offsets[rows]).astype(np.int32),
        "seed": RollingHash(hashes)(position, seed_end).view(np.int64),
        "before": encode_context(-1, position - 1, first_window - 1),
        "after": encode_context(1, seed_end, last_window + lengths.window),
    }
    return pa.record_batch({key: batch[key].take(rows) for key in DOC_KEY} | columns)


def _extract_windows(lengths: _MatchLengths, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    rows, _, first_window, last_window = _flatten_suffixes(batch, words)
    suffix_idx, starts = expand_ranges(first_window, last_window + 1)
    columns = {
        "start": (starts - words.offsets[rows[suffix_idx]]).astype(np.int32),
        "content": RollingHash(words.hashes())(starts, starts + lengths.window).view(
            np.int64
        ),
    }
    return pa.record_batch(
        {key: batch[key].take(rows[suffix_idx]) for key in DOC_KEY} | columns
    )


class _SortedContext:
    """Sorted left or right seed contexts, with their longest common prefix (LCP) array."""

    def __init__(
        self, contexts: pa.BinaryArray, seed: np.ndarray, max_words: int
    ) -> None:
        values = contexts.to_pylist()
        self.n_words = np.array([len(value) // CODE_BYTES for value in values])
        padded = np.array(values, f"S{max_words * CODE_BYTES}")
        order = np.lexsort((padded, seed))
        self._rank = np.argsort(order)
        words = padded[order].view(np.uint32).reshape(len(order), max_words)
        lcp = np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)
        self._common = np.where(group_start_mask(seed[order]), -1, np.append(0, lcp))

    def classes(self, depth: int) -> np.ndarray:
        """Return each suffix's equivalence class ID, by seed and first ``depth`` context words."""
        return np.cumsum(self._common < depth)[self._rank]


def _extend_seed_matches(
    lengths: _MatchLengths, batch: pa.RecordBatch, seed: np.ndarray
) -> pa.RecordBatch:
    """Return, per suffix, the span of its windows that duplicate those of an earlier suffix."""
    left, right = (
        _SortedContext(batch[name], seed, lengths.reach) for name in ("before", "after")
    )
    locations = np.column_stack(
        [batch[name].to_numpy() for name in [*DOC_KEY, "position"]]
    )
    _, corpus_rank = np.unique(locations, axis=0, return_inverse=True)
    corpus_order = np.argsort(corpus_rank)

    is_duplicate = np.zeros((len(batch), lengths.reach + 1), bool)
    for n_left in range(lengths.reach + 1):
        n_right = lengths.reach - n_left
        has_context = (left.n_words >= n_left) & (right.n_words >= n_right)
        candidates = corpus_order[has_context[corpus_order]]
        window_keys = (left.classes(n_left) << 32 | right.classes(n_right))[candidates]
        _, first, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        is_duplicate[candidates, n_left] = (
            corpus_rank[candidates] > corpus_rank[candidates[first]][inverse]
        )

    rows = np.flatnonzero(is_duplicate.any(axis=1))
    min_left = is_duplicate[rows].argmax(axis=1)
    max_left = lengths.reach - is_duplicate[rows, ::-1].argmax(axis=1)
    columns = {
        "start": (locations[rows, -1] - max_left).astype(np.int32),
        "end": (locations[rows, -1] - min_left + lengths.window).astype(np.int32),
    }
    return pa.record_batch({key: batch[key].take(rows) for key in DOC_KEY} | columns)
