from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from carelake.llm import queries
from carelake.llm.quality_classifier import is_held_out, score_quality, train_classifier
from carelake.llm.quality_rules import (
    RuleEstimate,
    apply_cascade,
    order_rules_by_rejection_per_cost,
    plan_cascade,
    text_metrics,
)
from carelake.llm.tables import read_corpus
from carelake.sources.workspace import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, ascii_words, documents, random_text
from tests.support import assert_same_rows, auc


def measured_by_brute_force(text: str | None) -> tuple:
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def random_sentences(seed: int, n_words: int = 120, end: str = "") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 8))) + end
        for _ in range(n_words)
    )


def test_text_metrics_match_brute_force(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c\x01 a b c a b c\x01",
        "l #\n\n \n \nl #\nl #\r\nl #",
        "<|>" * 3,
    ]
    texts += [
        random_text(rng, n_words, vocab_size)
        for n_words in (10, 300, 30_000)
        for vocab_size in (2, 9, 40)
    ]
    metrics = text_metrics()
    metric_columns = [
        metrics[name]
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    assert_same_rows(
        documents(spark, enumerate(texts)).select(metric_columns),
        map(measured_by_brute_force, texts),
    )


def test_each_default_rule_rejects_its_target_defect(spark):
    # Synthetic texts with deliberate quality defects.
    cases = [
        (None, random_sentences(1, 50)),
        ("too_short", random_sentences(1, 49)),
        ("too_short", None),
        ("repeated_phrases", f"{random_sentences(2, 30)} {random_sentences(2, 30)}"),
        ("odd_word_length", random_sentences(3, end="x" * 20)),
        ("symbols", random_sentences(4, end="#")),
        ("repeated_lines", random_sentences(5) + "\nagain" * 4),
        ("few_letters", random_sentences(6, end="1234567")),
        ("capitals", random_sentences(7).upper()),
        ("exclamations", random_sentences(8, end="!")),
        ("cut_off_lines", random_sentences(9) + "..."),
    ]
    result_df = apply_cascade(documents(spark, [(None, text) for _, text in cases] * 2))
    assert_same_rows(
        result_df.select("rejected_by", "text", "kept"),
        [(*case, not case[0]) for case in cases] * 2,
    )


def test_cascade_short_circuits_after_rejection(spark):
    rules = {
        "fails": raise_error("reached").isNull(),
        "unknown": lit(None) > 0,
        "rejects": col("doc_id") > 0,
    }
    cascade = [RuleEstimate(name, 1, 0) for name in ("unknown", "rejects", "fails")]
    assert (
        apply_cascade(documents(spark, [(1, "x")]), rules, cascade).first().rejected_by
        == "rejects"
    )


def test_rule_selectivity_is_conditional_on_passing_earlier_rules():
    costs = {"dear": 100, "echo": 12, "cheap": 10, "idle": 5}
    outcome_counts = {
        frozenset(["cheap", "echo"]): 50,
        frozenset(["dear"]): 25,
        frozenset(): 25,
    }
    cascade = order_rules_by_rejection_per_cost(costs, outcome_counts)
    expected = [("cheap", 0.5), ("dear", 0.5), ("idle", 0), ("echo", 0)]
    assert [(rule.name, rule.selectivity) for rule in cascade] == expected


def test_cheaper_rule_runs_first_when_selectivity_is_equal(spark):
    docs = documents(
        spark, [(doc_id, random_text(Random(doc_id), 5000)) for doc_id in range(40)]
    )
    is_even = col("doc_id") % 2 == 0
    cheap, expensive = plan_cascade(
        docs,
        {"dear": (text_metrics()["n_repeat_words"] >= 0) & is_even, "cheap": is_even},
    )
    assert (cheap.name, cheap.selectivity) == (
        "cheap",
        0.5,
    ) and expensive.cost > cheap.cost


def test_cascade_plan_has_no_python_udfs(spark, small_data):
    plan = (
        queries.quality_rule_verdicts(spark, small_data)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark, large_data):
    scored_df = queries.quality_scores(spark, large_data).join(
        read_corpus(spark, large_data, "labels"), "doc_id"
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    assert auc(held_out_pdf.quality, held_out_pdf.score) > 0.98
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.97
    assert ((held_out_pdf.score - held_out_pdf.quality) ** 2).mean() < 0.02


@pytest.mark.parametrize(
    "layout",
    ["{own} {filler} {filler}", "{filler} {filler} {own}"],
    ids=["start", "end"],
)
def test_classifier_learns_from_both_ends_of_long_texts(spark, layout):
    # Synthetic data: high- and low-quality texts are distinguishable only at their start or end.
    texts = [
        layout.format(
            own=random_sentences(n % 2), filler=random_text(Random(n), 400, 30)
        )
        for n in range(120)
    ]
    docs = documents(spark, enumerate(texts))
    labels_df = create_small_dataframe(
        spark, [(n, n % 2) for n in range(80)], "doc_id long, quality int"
    )
    scored_df = score_quality(
        docs.where("doc_id >= 80"), train_classifier(docs, labels_df)
    )
    assert_same_rows(
        scored_df.select("doc_id", "predicted"), [(n, n % 2) for n in range(80, 120)]
    )


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, small_data, tmp_path
):
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_corpus(spark, small_data, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels")
    read_corpus(spark, small_data, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents"
    )
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, small_data).collect(),
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(n, 1) for n in range(9)], [(0, 0), (0, 1), (3, None), (None, 1), (99, 0)]],
)
def test_scores_every_document_despite_insufficient_labels(spark, labels):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "x")])
    scored_df = score_quality(
        docs,
        train_classifier(
            docs, create_small_dataframe(spark, labels, "doc_id long, quality int")
        ),
    )
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for score in scores
    )
    assert labels or set(scores) == {0.5}
