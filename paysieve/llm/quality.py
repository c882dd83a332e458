"""Document-level and host-level quality filters, implemented entirely in Spark SQL.

If most of a host's documents fail a rule, the host is considered low quality and its other documents are
rejected too. Small samples, such as three failures out of three, are unreliable, so each host's failure
rate is shrunk towards a beta prior fitted to all hosts (empirical Bayes) before the threshold is applied.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.expressions import host_name, let
from paysieve.llm.joins import skew_join
from paysieve.scratch import materialize

ANY_RULE = "any"

_SPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"
# Hosts with at least 1 / _MAX_SKEWED_HOSTS of the documents use a broadcast join, so at most this many are broadcast.
_MAX_SKEWED_HOSTS = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts."""

    min_words: int = 50
    max_repeated_word_share: float = 0.5
    max_repeated_line_share: float = 0.5
    max_symbols_per_word: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5
    # Bounds on the fitted prior's weight (its effective sample size, in documents).
    prior_documents: tuple[float, float] = (2.0, 1000.0)

    def broken(self) -> dict[str, Column]:
        """Map each rule name to a predicate that is true when a `text_signals` row fails the rule."""
        n_words = F.col("n_words")
        min_length, max_length = self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": F.col("n_repeat_words")
            > n_words * self.max_repeated_word_share,
            "repeated_lines": F.col("n_dup_lines")
            > F.col("n_lines") * self.max_repeated_line_share,
            "symbols": F.col("n_symbols") > n_words * self.max_symbols_per_word,
            "word_length": ~F.col("word_chars").between(
                n_words * min_length, n_words * max_length
            ),
        }


def evaluate_quality(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each document's `text_signals`, `failed_rules`, host-level results and `kept` flag.

    A document is kept if it passes every rule and its host is not rejected. `host` contains host names or URLs.
    Documents with a null host skip the host check. Empty or null text fails `too_short`. Every row, including
    duplicates, counts towards its host's failure rate, and a rate equal to the threshold passes.
    """
    failed_rules = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in rules.broken().items()])
    )
    raw_signals = documents.select(
        "doc_id", host_name(host).alias("host"), F.inline(F.array(text_signals("text")))
    )
    signals = materialize(raw_signals.withColumn("failed_rules", failed_rules))
    host_stats = materialize(evaluate_hosts(signals, rules))
    joined = skew_join(
        signals, host_stats, "host", F.col("host_share") * _MAX_SKEWED_HOSTS >= 1
    )
    rejected = F.coalesce("host_rejected", F.lit(False))
    passed = (F.size("failed_rules") == 0) & ~rejected
    return joined.select(
        *signals.columns,
        "host_failure_rate",
        rejected.alias("host_rejected"),
        passed.alias("kept"),
    )


def evaluate_hosts(
    signals: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate `failed_rules` by `host` into its share of documents, smoothed failure rates and rejection flag."""
    failures = {name: F.array_contains("failed_rules", name) for name in rules.broken()}
    failures[ANY_RULE] = F.size("failed_rules") > 0
    agg_exprs = [
        F.count("*").alias("n"),
        *[F.count_if(failed).alias(name) for name, failed in failures.items()],
    ]
    by_host = materialize(
        signals.filter(F.isnotnull("host")).groupBy("host").agg(*agg_exprs)
    )
    counts = by_host.unpivot(["host", "n"], list(failures), "rule", "failures")
    smoothed_rate = (F.col("failures") + F.col("alpha")) / (
        F.col("n") + F.col("alpha") + F.col("beta")
    )
    grouped = counts.join(
        F.broadcast(beta_priors(counts, *rules.prior_documents)), "rule"
    ).groupBy("host")
    return grouped.agg(
        F.max(F.col("n") / F.col("all_documents")).alias("host_share"),
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("rule", smoothed_rate)))
        ).alias("host_rule_rates"),
        F.max(F.when(F.col("rule") == ANY_RULE, smoothed_rate)).alias(
            "host_failure_rate"
        ),
    ).withColumn(
        "host_rejected", F.col("host_failure_rate") > rules.max_host_failure_rate
    )


def beta_priors(counts: DataFrame, min_weight: float, max_weight: float) -> DataFrame:
    """Fit a beta prior (`alpha`, `beta`) per `rule` from each host's `failures` out of `n` documents.

    Uses the beta-binomial method of moments (Kleinman, 1973): greater overdispersion across hosts gives a
    weaker prior. If overdispersion cannot be estimated, as with a single host, the weight is `min_weight`.
    """
    n = F.col("n").cast("double")
    failures = F.col("failures").cast("double")
    total = F.sum(n)
    degrees_of_freedom = F.count("*") - 1
    mean = F.sum(failures) / total
    chi_square = F.try_divide(
        F.sum(failures * failures / n) - total * mean * mean, mean * (1 - mean)
    )
    correlation = F.try_divide(
        chi_square - degrees_of_freedom,
        total - F.sum(n * n) / total - degrees_of_freedom,
    )
    min_correlation = F.lit(1 / (max_weight + 1))
    weight = F.greatest(
        1 / F.greatest(F.coalesce(correlation, F.lit(1)), min_correlation) - 1,
        F.lit(min_weight),
    )
    return counts.groupBy("rule").agg(
        (mean * weight).alias("alpha"),
        ((1 - mean) * weight).alias("beta"),
        total.alias("all_documents"),
    )


def text_signals(text: Column | str) -> Column:
    """Return a struct of quality signal counts for a text, splitting words on ASCII whitespace.

    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts words covered by a word trigram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{_SPACE}]"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))

    def compute_signals(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": F.when(
                F.size(parts.words) > 3, _repeated_words(parts.words)
            ).otherwise(0),
            "n_lines": F.size(parts.lines),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    return let(F.struct(words.alias("words"), lines.alias("lines")), compute_signals)


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting packed (hash, position) integers finds the few candidate duplicates; only those are compared as text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def pack_trigram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 32).bitwiseOR(
            start.cast("bigint")
        )

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    candidates = _filter_duplicate_prefixes(
        F.transform(starts, pack_trigram), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_prefixes(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram.run
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    duplicates,
                    lambda trigram: F.sequence(trigram.start, trigram.start + 2),
                )
            )
        )
    )


def _filter_duplicate_prefixes(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the items whose sort key prefix matches that of another item."""

    def filter_adjacent_matches(sorted_items: Column) -> Column:
        def has_duplicate_prefix(item: Column, index: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (get_prefix(item) == prev_prefix) | (get_prefix(item) == next_prefix)

        return F.filter(sorted_items, has_duplicate_prefix)

    return let(F.sort_array(items), filter_adjacent_matches)
