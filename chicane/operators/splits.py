"""Train/validation/test splits that keep all rows of an event in the same split.

Events are ordered by a seeded hash, and a split is defined by two hash cutoffs. Applying it takes a
per-row comparison, with no join and no dependence on row order or partitioning.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chicane.operators.labels import LABEL, SPLIT

_HASH_RANGE = 16**32
# Hashes are counted by hex prefix, which spreads them uniformly over 4,096 buckets.
_BUCKET_DIGITS = 3


@dataclass(frozen=True)
class EventSplit:
    """Inclusive event hash cutoffs: test up to ``last_test``, then validation to ``last_val``."""

    seed: int
    last_test: str
    last_val: str

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``split_name``. Requires the ``series_id`` and ``event_code`` columns."""
        digest = _event_hash(self.seed)
        split_name = F.when(digest <= self.last_test, "test").when(
            digest <= self.last_val, "val"
        )
        return df.withColumn(SPLIT, split_name.otherwise("train"))


def compute_exact_split(
    df: DataFrame, test_fraction: float, val_fraction: float, seed: int
) -> EventSplit:
    """Compute a split with exactly these fractions of the events in ``df``, rounding counts up."""
    hashes_df = df.select(_event_hash(seed).alias("digest")).distinct()
    hashes_df = hashes_df.withColumn("bucket", F.substring("digest", 1, _BUCKET_DIGITS))
    bucket_counts = sorted(hashes_df.groupBy("bucket").count().collect())
    offsets = [0, *accumulate(row["count"] for row in bucket_counts)]

    test_ratio = Fraction(str(test_fraction))
    val_ratio = Fraction(str(val_fraction))
    n_test = math.ceil(offsets[-1] * test_ratio)
    n_held_out = n_test + math.ceil(
        (offsets[-1] - n_test) * val_ratio / (1 - test_ratio)
    )

    def locate_cutoff(position: int) -> tuple[str, int]:
        index = bisect_left(offsets, position) - 1
        return (
            (bucket_counts[index].bucket, position - offsets[index])
            if position
            else ("", 0)
        )

    cutoffs = [locate_cutoff(n_test), locate_cutoff(n_held_out)]
    ranked_df = hashes_df.where(
        F.col("bucket").isin([bucket for bucket, _ in cutoffs])
    ).withColumn(
        "place", F.row_number().over(Window.partitionBy("bucket").orderBy("digest"))
    )
    candidates = ranked_df.where(
        F.col("place").isin([rank for _, rank in cutoffs])
    ).collect()
    digests = {(row.bucket, row.place): row.digest for row in candidates}
    return EventSplit(seed, *(digests.get(cutoff, "") for cutoff in cutoffs))


def stable_split(test_fraction: float, val_fraction: float, seed: int) -> EventSplit:
    """Return an approximate split whose assignments do not change as events are added."""
    cutoffs = (
        int(fraction * _HASH_RANGE)
        for fraction in (test_fraction, test_fraction + val_fraction)
    )
    return EventSplit(seed, *(f"{cutoff:032x}" for cutoff in cutoffs))


def in_split(*names: str) -> Column:
    return F.col(SPLIT).isin(*names)


@dataclass(frozen=True)
class ClassBalance:
    """Winner and non-winner counts, with sample weights that correct for class imbalance."""

    n_winners: int
    n_others: int

    @classmethod
    def of(cls, train_df: DataFrame) -> "ClassBalance":
        balance = cls(
            *train_df.selectExpr(
                f"count_if({LABEL} = 1)", f"count_if({LABEL} = 0)"
            ).first()
        )
        if not balance.n_winners or not balance.n_others:
            raise ValueError(
                f"The train split needs both classes, but has {balance.n_winners} winners "
                f"and {balance.n_others} other rows"
            )
        return balance

    @property
    def n_rows(self) -> int:
        return self.n_winners + self.n_others

    @property
    def pos_weight(self) -> float:
        return self.n_others / self.n_winners

    def weight(self) -> Column:
        """Return ``pos_weight`` for winners and 1 otherwise, so both classes sum equally."""
        return F.when(F.col(LABEL) == 1, self.pos_weight).otherwise(1.0)

    def balanced_weight(self) -> Column:
        """Return ``weight`` rescaled so that the weights sum to the row count."""
        class_size = F.when(F.col(LABEL) == 1, self.n_winners).otherwise(self.n_others)
        return self.n_rows / 2 / class_size

    def by_label(self, balanced: bool) -> tuple[float, float]:
        """Return ``balanced_weight`` if ``balanced``, otherwise ``weight``, for labels 0 and 1."""
        half = self.n_rows / 2
        return (
            (half / self.n_others, half / self.n_winners)
            if balanced
            else (1.0, self.pos_weight)
        )


def compute_class_weights(train_df: DataFrame) -> DataFrame:
    """Return the row count and both weights per class. Raises ``ValueError`` if one is empty."""
    balance = ClassBalance.of(train_df)
    class_counts_df = train_df.groupBy(LABEL).agg(F.count("*").alias("n_rows"))
    weights = {"weight": balance.weight(), "balanced_weight": balance.balanced_weight()}
    return class_counts_df.withColumns(weights)


def _event_hash(seed: int) -> Column:
    return F.expr(f"md5(concat_ws(':', {seed}, series_id, event_code))")
