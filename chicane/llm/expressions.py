"""Column expressions over the words of a single text. None needs a shuffle or quadratic time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+"), 0)


def word_shingles(words: Column, size: int) -> Column:
    """Return space-joined shingles of ``size`` words. A shorter, non-empty array yields one."""

    def build_shingles(tokens: Column) -> Column:
        first_words = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - size + 1, F.lit(1))
        )
        return F.transform(
            first_words,
            lambda word, i: F.concat_ws(
                " ", word, *(F.get(tokens, i + k) for k in range(1, size))
            ),
        )

    return let(words, build_shingles)


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative numbers, doubling the stride each step."""

    def scan(values: Column) -> Column:
        n_steps = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        strides = F.transform(
            F.sequence(F.lit(0), n_steps), lambda n: F.pow(2, n).cast("int")
        )
        return F.aggregate(
            strides,
            values,
            lambda acc, stride: F.transform(
                acc,
                lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0))),
            ),
        )

    return let(numbers, scan)


def find_repeats(values: Column) -> Column:
    """Return the 0-based ``position`` of each duplicate and of its ``previous`` occurrence."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        pairs = F.transform(
            ordered,
            lambda item, i: F.when(
                item["value"] == F.get(ordered, i - 1)["value"],
                F.struct(
                    item["at"].alias("position"), ordered[i - 1]["at"].alias("previous")
                ),
            ),
        )
        return F.filter(pairs, lambda pair: pair.isNotNull())

    # The hash only speeds up sort comparisons; equality is checked on the values.
    indexed = F.transform(
        values,
        lambda value, i: F.struct(F.hash(value), value.alias("value"), i.alias("at")),
    )
    return let(F.sort_array(indexed), find_adjacent_duplicates)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the ``value``, ``start``, ``end`` and ``gap`` of each regex match.

    Offsets are in code points. The gap is the text between the previous match and this one.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda end, i: F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("gap"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)
