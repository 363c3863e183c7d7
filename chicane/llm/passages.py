"""Shared helpers for the two passage deduplicators: duplicate key detection and passage removal."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.llm.batches import flatten_lists, limit_arrow_batch_size
from chicane.llm.corpus import DOC_KEY, whole_text, join_doc_results
from chicane.llm.expressions import let
from chicane.operators.frames import lookup_join

CUT_RESULT_SCHEMA = (
    "text string, n_removed_words bigint, removed array<struct<start: int, end: int>>"
)


def find_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key occurs more than once, with the occurrence count as ``n_sharing``."""
    counts = df.groupBy(key).agg(F.count("*").alias("n_sharing"))
    return lookup_join(df, counts.where("n_sharing > 1"), [key], "inner")


def remove_passages(docs: DataFrame, passages: DataFrame, min_words: int) -> DataFrame:
    """Remove passages, identified by ``DOC_KEY`` and ``start``/``end`` word offsets, from documents.

    Adjacent or overlapping passages are merged, then removed if they have at least ``min_words``
    words. Replaces ``text`` and adds ``n_removed_words`` and the ``removed`` spans, as code point
    offsets into the original text. Whitespace is kept on whichever side of a removed passage has
    more line breaks.
    """

    @F.arrow_udf(CUT_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        flat_ranges, offsets = flatten_lists(ranges)
        starts = flat_ranges.field("start").to_numpy()
        ends = flat_ranges.field("end").to_numpy()
        results = [
            (
                _remove_text_spans(text, starts[lo:hi], ends[lo:hi], min_words)
                if text
                else (None, 0, [])
            )
            for text, lo, hi in zip(texts.to_pylist(), offsets, offsets[1:])
        ]
        spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        fields = {
            "text": pa.string(),
            "n_removed_words": pa.int64(),
            "removed": spans_type,
        }
        return pa.array(results, pa.struct(fields))

    def apply_removals(doc_result: Column) -> Column:
        # Send only texts with candidate passages to Python. Marking the UDF nondeterministic
        # prevents a downstream filter from evaluating it a second time.
        result = remove_spans_udf.asNondeterministic()(
            F.when(doc_result.isNotNull(), whole_text()), doc_result["ranges"]
        )
        return let(
            result,
            lambda bound: bound.withField("text", F.coalesce(bound["text"], "text")),
        )

    ranges = passages.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )
    return join_doc_results(limit_arrow_batch_size(docs), ranges, apply_removals)


def _remove_text_spans(
    text: str, starts: np.ndarray, ends: np.ndarray, min_words: int
) -> tuple[str, int, list[tuple[int, int]]]:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    word_spans = _find_true_runs(
        (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    )
    start_counts, end_counts = (
        np.bincount(offsets, minlength=len(word_spans) + 1)
        for offsets in (starts, ends)
    )
    merged = _find_true_runs(np.cumsum(start_counts - end_counts) > 0)
    passages = merged[merged[:, 1] - merged[:, 0] >= min_words].tolist()

    spans = [
        _span_with_separator(text, word_spans, start, end) for start, end in passages
    ]
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return remaining_text, sum(end - start for start, end in passages), spans


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, end)`` row per run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _span_with_separator(
    text: str, word_spans: np.ndarray, start_word: int, end_word: int
) -> tuple[int, int]:
    at_text_start = start_word == 0
    at_text_end = end_word == len(word_spans)
    previous_end = 0 if at_text_start else int(word_spans[start_word - 1, 1])
    next_start = len(text) if at_text_end else int(word_spans[end_word, 0])
    if at_text_start or at_text_end:
        return previous_end, next_start
    start = int(word_spans[start_word, 0])
    stop = int(word_spans[end_word - 1, 1])
    if text.count("\n", stop, next_start) > text.count("\n", previous_end, start):
        return previous_end, stop
    return start, next_start
