"""Packs tokenised documents into training sequences by best-fit decreasing (Ding et al., 2024)."""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chicane.llm.batches import to_binary_array, expand_ranges, map_partitions
from chicane.llm.corpus import unique_column_name, whole_text, with_struct_fields
from chicane.llm.words import Words
from chicane.runtime import get_shuffle_partitions

MAX_SEQUENCE_LENGTH = 4096
DOCUMENTS_PER_SHARD = 20_000
TOKEN_ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"

MAX_CACHE_BYTES = 32 * 2**20
WORDS_PER_CALL = 256


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: Path | str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, 0-based ``piece``, ``start`` (token offset in the
    document), ``length``, and ``token_ids`` as little-endian uint32. A null or empty text yields
    one piece containing only ``eos_id``. Duplicate rows and rows with a null id are preserved.

    ``tokenizer_path`` must be a ``tokenizers`` library file for a tokenizer that drops whitespace,
    so that each distinct word can be encoded once. Other tokenizers are rejected.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_tokenizer_drops_whitespace(Tokenizer.from_str(tokenizer_json))
    # A worker keeps its copy of a broadcast between tasks, so this acts as a per-worker cache.
    cache = docs.sparkSession.sparkContext.broadcast({})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _CachedWordEncoder(tokenizer_json, cache.value)
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            n_pieces = -(-np.diff(offsets) // capacity)
            rows, piece_idx = expand_ranges(np.zeros_like(n_pieces), n_pieces)
            boundaries = np.append(offsets[rows] + piece_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(boundaries),
                    "token_ids": to_binary_array(ids, boundaries),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    return map_partitions(texts, tokenize_partition, PIECE_SCHEMA)


def estimate_shard_count(docs: DataFrame) -> int:
    """Estimate how many shards to pack independently. Each leaves about one sequence underfilled."""
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_SHARD))


def pack_pieces(
    pieces: DataFrame, n_shards: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces are hash-partitioned so that each shard has the corpus's length distribution. Spark sorts
    each shard by descending length, then ``doc_id`` and ``piece``; the packer reads only lengths.
    """

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def pack(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_shard, packer = None, None
        for shards, lengths in batches:
            assignments = np.empty((2, len(shards)), np.int64)
            for row, (shard_id, length) in enumerate(
                zip(shards.to_pylist(), lengths.to_pylist())
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    packer = BestFitPacker(capacity)
                sequence, offset = packer.place(length)
                assignments[:, row] = shard_id << 32 | sequence, offset
            yield pa.StructArray.from_arrays(
                list(assignments), ["sequence_id", "offset"]
            )

    shard_col = unique_column_name(pieces, "shard")
    shard_expr = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(n_shards)).cast(
        "int"
    )
    sorted_pieces = (
        pieces.withColumn(shard_col, shard_expr)
        .repartitionById(
            min(n_shards, get_shuffle_partitions(pieces.sparkSession)), shard_col
        )
        .sortWithinPartitions(shard_col, F.desc("length"), "doc_id", "piece")
    )
    # Assignments depend on preceding rows, so Spark must not drop the sort or push down filters.
    return with_struct_fields(
        sorted_pieces, pack.asNondeterministic()(shard_col, "length")
    ).drop(shard_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids`` with the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class BestFitPacker:
    """Assigns each item to the open sequence with the least free space that still fits it.

    Uses a segment tree with one leaf per amount of free space. Each node stores the maximum free
    space of any open sequence in its range, so a single descent finds the best fit.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._n_leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._n_sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a sequence and return the sequence index and the item's offset."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if self._most_room[1] >= length:
            free_space = self._tightest(length)
            sequence = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space = self._capacity
            sequence = self._n_sequences
            self._n_sequences += 1
        if free_space > length:
            self._with_room[free_space - length].append(sequence)
            self._refresh(free_space - length)
        return sequence, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._n_leaves

    def _refresh(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        self._most_room[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


class _CachedWordEncoder:
    """Encodes texts by tokenising their distinct words, with a size-bounded cache of the results.

    ``cache`` stores them as an Arrow table, a quarter of the size of an equivalent dict.
    """

    def __init__(self, tokenizer_json: str, cache: dict[str, pa.Table]) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Words never contain a newline, so it is a safe separator token within one call.
        self._tokenizer.add_special_tokens(["\n"])
        self._separator = self._tokenizer.token_to_id("\n")
        self._memory = cache

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        words = Words.of(texts)
        cached = self._memory.setdefault(
            "words", self._encoded(pa.array([], pa.string()))
        )
        codes = pc.index_in(cached["word"], words.vocabulary)
        cached_codes = codes.drop_null().to_numpy()
        new_codes = np.flatnonzero(
            np.bincount(cached_codes, minlength=len(words.vocabulary)) == 0
        )
        new_entries = self._encoded(words.vocabulary.take(new_codes))
        if cached.nbytes + new_entries.nbytes <= MAX_CACHE_BYTES:
            self._memory["words"] = pa.concat_tables([cached, new_entries])

        id_lists = pa.concat_arrays(
            [*cached["ids"].filter(codes.is_valid()).chunks, *new_entries["ids"].chunks]
        )
        ordered_ids = id_lists.take(
            np.argsort(np.append(cached_codes, new_codes))[words.codes]
        )
        return (
            ordered_ids.values.to_numpy(),
            ordered_ids.offsets.to_numpy()[words.offsets],
        )

    def _encoded(self, words: pa.StringArray) -> pa.Table:
        chunks = [np.empty(0, TOKEN_ID_TYPE)]
        for start in range(0, len(words), WORDS_PER_CALL):
            text = "\n".join(
                words[start : start + WORDS_PER_CALL].to_numpy(zero_copy_only=False)
            )
            [encoding] = self._tokenizer.encode_batch_fast(
                [text + "\n"], add_special_tokens=False
            )
            chunks.append(np.array(encoding.ids, TOKEN_ID_TYPE))
        ids = np.concatenate(chunks)
        separator_idx = np.flatnonzero(ids == self._separator)
        offsets = np.append(0, separator_idx - np.arange(len(separator_idx)))
        id_lists = pa.ListArray.from_arrays(offsets, np.delete(ids, separator_idx))
        return pa.table({"word": words, "ids": id_lists})


def _validate_tokenizer_drops_whitespace(tokenizer: Tokenizer) -> None:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    sample = " One  small\ttest,\n\nof 2 lines. "
    if encode(sample) != [token for word in sample.split() for token in encode(word)]:
        raise ValueError(
            "The tokenizer must drop white space; for others, pack ready-made pieces"
        )
