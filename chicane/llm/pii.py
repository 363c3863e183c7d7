"""PII detection and redaction with rules and bootstrapped patterns, using only Spark expressions.

An *instance* is any string that looks like an identifier. A *pattern* is the one or two words
before it, including punctuation, such as ``account no: ``. Instances that match a rule are the
seeds. A pattern's confidence comes from the trust scores of the instances that follow it. Trusted
patterns propagate a decayed score to their other instances, which can then support more patterns
(Agichtein and Gravano, 2000). Instances after a trusted pattern are reported as ``identifier``.
"""

import codecs
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.llm.corpus import DOC_KEY, doc_key_columns, whole_text, join_doc_results
from chicane.llm.expressions import let, find_regex_matches, prefix_scan
from chicane.llm.pii_rules import (
    PII_RULES,
    PHONE,
    may_contain_pii,
    rule_spans,
    make_span,
)
from chicane.llm.scratch import Store, lasting_table, temporary_tables
from chicane.operators.frames import lookup_join

LEARNED_KIND = "identifier"
MAX_BROADCAST_PATTERNS = 2_000_000
CONVERGENCE_TOLERANCE = 0.01

TOKEN_CHARS = r"\p{L}\p{N}._%+@/-"
TOKEN_WITH_SEPARATOR_PATTERN = f"[{TOKEN_CHARS}]++[^{TOKEN_CHARS}]*+"
GROUPED_DIGITS_PATTERN = r"[0-9]{3,}+(?:[ -][0-9]{2,}+)++(?![\p{L}@])"
TOKEN_WITH_DIGIT_PATTERN = (
    rf"(?=[{TOKEN_CHARS}]*?[0-9@])[{TOKEN_CHARS}]{{5,}}[\p{{L}}\p{{N}}]"
)
INSTANCE_PATTERN = f"(?<![{TOKEN_CHARS}])(?:{PHONE.pattern}|{GROUPED_DIGITS_PATTERN}|{TOKEN_WITH_DIGIT_PATTERN})"

# Matches may be secret keys or just checksums, so they are used as seeds but reported only when
# they follow a trusted pattern.
SECRET_KEY_PATTERN = r"\A(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])[A-Za-z0-9_]{32,}+\z"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for learning trusted patterns.

    A trusted pattern must precede at least ``min_support`` distinct trusted instances, and its
    instances must have a mean trust score of at least ``min_confidence``. ``min_specificity`` is
    the minimum fraction of its corpus occurrences followed by an instance, which excludes common
    words. ``decay`` is the fraction of the score retained at each propagation step. ``seeds`` are
    known identifiers supplied by the caller.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    min_specificity: float = 0.05
    decay: float = 0.9
    seeds: tuple[str, ...] = ()


def detect_pii(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``pii_spans`` to every row: structs of ``kind`` and ``start``/``end`` code point offsets.

    Spans are sorted by start, then by kind: ``email``, ``ip``, ``card``, ``phone``, ``identifier``.
    Bootstrapping only adds to the rule-based spans. Null or empty texts have no spans. Rows without
    an id are still scanned, and duplicate rows get the same spans. Each distinct instance counts
    once toward a pattern's support, regardless of how often it occurs.
    """
    with temporary_tables() as store:
        mentions = store(_extract_mentions(docs, settings))
        trusted_patterns = _learn_trusted_patterns(docs, mentions, settings, store)
        learned_spans = lasting_table(
            lookup_join(
                mentions.where("NOT by_rule"),
                trusted_patterns,
                ["pattern"],
                "left_semi",
            )
            .groupBy(*DOC_KEY)
            .agg(
                F.collect_set(
                    make_span(LEARNED_KIND, F.col("start"), F.col("end"))
                ).alias("spans")
            )
        )

    def combine_spans(doc_result: Column) -> Column:
        spans = F.concat("pii_spans", F.coalesce(doc_result["spans"], F.array()))
        return F.struct(
            F.array_sort(spans, lambda a, b: a["start"] - b["start"]).alias("pii_spans")
        )

    docs_with_rule_spans = docs.withColumn("pii_spans", let(whole_text(), rule_spans))
    return join_doc_results(docs_with_rule_spans, learned_spans, combine_spans)


def redact_pii(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Run ``detect_pii`` and replace each span in ``text`` with a tag such as ``<EMAIL>``.

    Nested spans get no separate tag. Texts without spans, including null texts, are unchanged.
    """
    annotated_docs = detect_pii(docs, settings)
    spans = F.col("pii_spans")
    masked_text = let(spans, lambda bound: _mask_spans(whole_text(), bound))
    return annotated_docs.withColumn(
        "text", F.when(F.size(spans) > 0, masked_text).otherwise(F.col("text"))
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_WITH_SEPARATOR_PATTERN), 0)


def _patterns_ending_at(tokens: Column, index: Column) -> Column:
    """Hash the unigram and bigram ending at ``index``, using null where a pattern does not exist."""
    last = F.get(tokens, index)
    previous = F.get(tokens, index - 1)
    return F.array(
        F.when(index >= 0, F.xxhash64(last)),
        F.when(index >= 1, F.xxhash64(previous, last)),
    )


def _extract_mentions(docs: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Return one row per instance occurrence and preceding pattern."""
    value = F.col("value")
    matches_rule = F.coalesce(
        reduce(or_, (rule.describes(value) for rule in PII_RULES)), F.lit(False)
    )
    is_seed = (
        F.col("by_rule") | value.rlike(SECRET_KEY_PATTERN) | value.isin(*settings.seeds)
    )
    patterns = let(
        _tokenize(F.col("gap")),
        lambda tokens: _patterns_ending_at(tokens, F.size(tokens) - 1),
    )
    return (
        docs.where(may_contain_pii(whole_text()))
        .select(*doc_key_columns(), whole_text().alias("text"))
        .select(*DOC_KEY, F.inline(find_regex_matches(F.col("text"), INSTANCE_PATTERN)))
        .select(*DOC_KEY, "start", "end", "value", "gap", matches_rule.alias("by_rule"))
        .select(
            *DOC_KEY,
            "start",
            "end",
            "by_rule",
            is_seed.alias("is_seed"),
            F.xxhash64(value).alias("instance"),
            F.explode(F.array_compact(patterns)).alias("pattern"),
        )
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapConfig, store: Store
) -> DataFrame:
    """Build the pattern-instance graph, excluding patterns with low support or specificity."""
    edges = store(mentions.groupBy("pattern", "instance", "is_seed").count())
    supported_patterns = store(
        edges.groupBy("pattern")
        .agg(F.count("*").alias("n_instances"), F.sum("count").alias("n_mentions"))
        .where(F.col("n_instances") >= settings.min_support)
    )
    occurrences = (
        docs.select(_tokenize(whole_text()).alias("tokens"))
        .select("tokens", F.posexplode_outer("tokens"))
        .select(
            F.explode(_patterns_ending_at(F.col("tokens"), F.col("pos"))).alias(
                "pattern"
            )
        )
    )
    if supported_patterns.count() <= MAX_BROADCAST_PATTERNS:
        occurrences = occurrences.join(
            F.broadcast(supported_patterns.select("pattern")), "pattern", "left_semi"
        )
    specific_patterns = (
        occurrences.groupBy("pattern")
        .agg(F.count("*").alias("n_uses"))
        .join(supported_patterns, "pattern")
        .where(F.col("n_mentions") >= F.col("n_uses") * settings.min_specificity)
        .select("pattern", "n_instances")
    )
    return store(lookup_join(edges, specific_patterns, ["pattern"], "inner"))


def _learn_trusted_patterns(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapConfig, store: Store
) -> DataFrame:
    """Alternate between scoring patterns and instances. Scores never decrease, so they converge."""
    edges = _build_pattern_graph(docs, mentions, settings, store)
    scored_edges = edges.withColumn("confidence", F.lit(None).cast("double"))
    trust = F.when(F.col("is_seed"), 1.0).otherwise(
        F.col("confidence") * settings.decay
    )
    # Smooth with one extra zero-trust instance to avoid overrating patterns with few instances.
    confidence = F.round(F.sum("trust") / (F.max("n_instances") + 1), 9)
    while True:
        instance_scores = scored_edges.groupBy("instance").agg(
            F.max(trust).alias("trust")
        )
        trusted_patterns = store(
            lookup_join(scored_edges, instance_scores, ["instance"], "inner")
            .groupBy("pattern")
            .agg(
                confidence.alias("confidence"),
                (confidence - F.zeroifnull(F.max("confidence"))).alias("rise"),
                F.count("trust").alias("support"),
            )
            .where(F.col("support") >= settings.min_support)
            .where(F.col("confidence") >= settings.min_confidence)
        )
        if trusted_patterns.where(F.col("rise") > CONVERGENCE_TOLERANCE).isEmpty():
            return trusted_patterns
        scored_edges = lookup_join(
            edges, trusted_patterns.select("pattern", "confidence"), ["pattern"], "left"
        )


def _mask_spans(text: Column, spans: Column) -> Column:
    # UTF-32 uses four bytes per code point, so slicing by offset does not need to scan the text.
    def mask(encoded: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            data = F.substring(
                encoded, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), data), "UTF-32")

        def render_prefix_and_tag(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            tag = F.format_string("<%s>", F.upper(span["kind"]))
            return F.when(
                span["end"] > previous_end,
                F.concat(slice_text(previous_end, span["start"]), tag),
            )

        suffix = slice_text(
            F.element_at(running_max_ends, -1), F.shiftright(F.length(encoded), 2)
        )
        return F.concat(
            F.array_join(F.transform(spans, render_prefix_and_tag), ""), suffix
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: let(
            prefix_scan(spans["end"], F.greatest), lambda ends: mask(encoded, ends)
        ),
    )
