"""Apply quality rules as a short-circuit cascade, using only native Spark expressions.

A document is kept if no rule rejects it, so rule order affects the cost but never which documents are kept.
Each rule is profiled on a sample, and those that reject the most documents per unit cost run first.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    length,
    lit,
    octet_length,
    reflect,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from carelake.llm.tables import is_sampled
from carelake.sources.workspace import materialise

SAMPLE_ROWS = 1_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once however often ``func`` references it, even inside a lambda or a pushed-down filter."""
    return transform(array(value), func)[0]


def _matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _count_matched_characters(text: Column, pattern: str) -> Column:
    return length(concat_ws("", _matches(text, pattern)))


def _count_words_in_repeated_ngrams(words: Column, width: int = 3) -> Column:
    """Count words in repeated n-grams, sorting the position-suffixed n-grams so that duplicates are adjacent."""

    def count_covered_words(entries: Column, ngrams: Column) -> Column:
        repeat_indices = F.filter(
            sequence(lit(1), size(ngrams) - 1), lambda i: ngrams[i] == ngrams[i - 1]
        )
        occurrence_indices = array_union(
            repeat_indices, transform(repeat_indices, lambda i: i - 1)
        )
        starts = transform(
            occurrence_indices,
            lambda i: substring_index(entries[i], " ", -1).cast("int"),
        )
        return size(
            array_distinct(
                flatten(
                    transform(starts, lambda start: sequence(start, start + width - 1))
                )
            )
        )

    def count_from_sorted_entries(entries: Column) -> Column:
        ngrams = transform(entries, lambda entry: substring_index(entry, " ", width))
        return _let(ngrams, lambda bound: count_covered_words(entries, bound))

    starts = sequence(lit(0), size(words) - width)
    indexed_ngrams = transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + i] for i in range(width)), start),
    )
    return when(
        size(words) > width, _let(sort_array(indexed_ngrams), count_from_sorted_entries)
    ).otherwise(0)


def text_metrics(text: str = "text") -> dict[str, Column]:
    """Return the metric expressions used by the rules. Each is independent, so a skipped rule costs nothing.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by trigrams that occur more than once.
    All metrics are 0 for null text.
    """
    text = coalesce(col(text).cast("string"), lit(""))
    words = _matches(text, _WORD_PATTERN)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    metrics = {
        "n_words": size(words),
        "word_chars": _count_matched_characters(text, _WORD_PATTERN),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": size(lines),
        "n_dup_lines": _let(
            lines, lambda bound: size(bound) - size(array_distinct(bound))
        ),
        "n_repeat_words": _let(
            words, lambda bound: _count_words_in_repeated_ngrams(bound)
        ),
        "n_letters": _count_matched_characters(text, r"[\p{L}\p{M}]+"),
        "n_capitals": _count_matched_characters(text, r"\p{Lu}+"),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
        "n_cut_off_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def base_rules(metrics: Mapping[str, Column]) -> dict[str, Column]:
    """Return the minimum quality rules for training text. Each rule is a predicate that rejects a document when true."""
    return {
        "too_short": metrics["n_words"] < 50,
        "repeated_phrases": 2 * metrics["n_repeat_words"] > metrics["n_words"],
    }


def standard_rules(metrics: Mapping[str, Column]) -> dict[str, Column]:
    """Return the base rules plus language-agnostic rules adapted from Rae et al., "Scaling Language Models"."""
    num_words = metrics["n_words"]
    num_chars = metrics["word_chars"]
    return base_rules(metrics) | {
        "odd_word_length": ~num_chars.between(2 * num_words, 15 * num_words),
        "symbols": 10 * metrics["n_symbols"] > num_words,
        "repeated_lines": 2 * metrics["n_dup_lines"] > metrics["n_lines"],
        "few_letters": 2 * metrics["n_letters"] < num_chars,
        "capitals": 2 * metrics["n_capitals"] > num_chars,
        "exclamations": 4 * metrics["n_exclamations"] > num_words,
        "cut_off_lines": 10 * metrics["n_cut_off_lines"] > 3 * metrics["n_lines"],
    }


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost in nanoseconds per document and its rejection rate among documents that pass earlier rules."""

    name: str
    cost: float
    selectivity: float


def order_rules_by_rejection_per_cost(
    costs: Mapping[str, float], outcome_counts: Mapping[frozenset, int]
) -> list[RuleEstimate]:
    """Order rules greedily, given how many documents each combination of rules rejected.

    Each rule is scored on the documents that pass the earlier rules, so redundant rules go last. Ties are
    broken by lower cost, then by input order.
    """
    remaining_rules, cascade = list(costs), []
    while remaining_rules:
        num_docs = sum(outcome_counts.values()) or 1
        estimates = (
            RuleEstimate(
                name,
                costs[name],
                sum(
                    n
                    for failed_rules, n in outcome_counts.items()
                    if name in failed_rules
                )
                / num_docs,
            )
            for name in remaining_rules
        )
        best = min(
            estimates,
            key=lambda rule: (-rule.selectivity / max(rule.cost, 1), rule.cost),
        )
        cascade.append(best)
        remaining_rules.remove(best.name)
        outcome_counts = {
            failed_rules: n
            for failed_rules, n in outcome_counts.items()
            if best.name not in failed_rules
        }
    return cascade


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Profile all rules on about ``sample_rows`` documents and return their estimates in execution order.

    Each rule is timed per row with the JVM clock, so the costs exclude scan and scheduling time.
    """
    # Materialise the sample so that Spark doesn't compute derived input columns for unsampled rows.
    sampled_df = materialise(docs.filter(is_sampled(docs, sample_rows)))

    def profile_rule(predicate: Column) -> Column:
        # A separate lambda stops the rule from sharing subexpressions with other rules, just as in the cascade.
        nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
        return _let(
            nano_time,
            lambda start_time: struct(
                predicate.alias("rejects"), (nano_time - start_time).alias("cost")
            ),
        )

    profiled_df = materialise(
        sampled_df.select(array(*map(profile_rule, rules.values())).alias("trials"))
    )
    cost_sums = (F.sum(col("trials")[i]["cost"]) for i in range(len(rules)))
    outcome_rows = (
        profiled_df.groupBy(col("trials.rejects"))
        .agg(count("*").alias("rows"), *cost_sums)
        .collect()
    )

    num_sampled = sum(row.rows for row in outcome_rows) or 1
    costs = {
        name: sum(row[2 + i] for row in outcome_rows) / num_sampled
        for i, name in enumerate(rules)
    }
    outcome_counts: dict[frozenset, int] = {}
    for row in outcome_rows:
        failed_rules = frozenset(
            name for name, rejected in zip(rules, row.rejects) if rejected
        )
        outcome_counts[failed_rules] = outcome_counts.get(failed_rules, 0) + row.rows
    return order_rules_by_rejection_per_cost(costs, outcome_counts)


def apply_cascade(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    cascade: list[RuleEstimate] | None = None,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` (the first rule in the cascade to reject the row). Later rules are skipped.

    A cascade is planned if none is provided. ``kept`` never depends on rule order, but ``rejected_by`` is
    deterministic only with an explicit cascade. A rule that evaluates to null doesn't reject. The standard rules
    treat null and empty texts as too short. Rows, including duplicates, are evaluated independently, in
    O(n log n) time for a text of n words. No shuffle is needed.
    """
    rules = rules or standard_rules(text_metrics())
    rule_order = [estimate.name for estimate in cascade or plan_cascade(docs, rules)]
    first_rejection = reduce(
        lambda acc, name: acc.when(rules[name], name),
        rule_order,
        when(lit(False), None),
    )
    return docs.withColumn("rejected_by", first_rejection).withColumn(
        "kept", col("rejected_by").isNull()
    )
