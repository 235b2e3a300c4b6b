"""Contract tests for all operators on empty tables, nulls, duplicate rows and column name collisions."""

import pytest
from pyspark.sql.functions import col, lit

from carelake.llm.bpe import encode_texts
from carelake.llm.decontamination import find_contamination
from carelake.llm.near_duplicates import cluster_near_duplicates
from carelake.llm.page_differencing import extract_main_text
from carelake.llm.pii import detect_pii, train_detector
from carelake.llm.pii_examples import generate_synthetic_examples
from carelake.llm.quality_classifier import score_quality, train_classifier
from carelake.llm.quality_rules import apply_cascade
from carelake.llm.sharding import assign_shards
from carelake.llm.substrings import remove_repeated_passages
from carelake.llm.token_counts import attribute_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents

# Column names that operators use internally, plus one that needs quoting.
PASSTHROUGH_COLUMNS = [
    "key",
    "row",
    "_row",
    "_0",
    "size",
    "rows",
    "variant",
    "bucket",
    "group",
    "quality",
    "lines",
    "a.b c",
]

# Operators, each keyed by one of the columns it adds.
OPERATORS = {
    "removed_spans": lambda docs, _: remove_repeated_passages(docs),
    "token_ids": encode_texts,
    "kept": lambda docs, _: apply_cascade(docs),
    "score": lambda docs, _: score_quality(
        docs, train_classifier(docs, docs.selectExpr("doc_id", "1 AS quality"))
    ),
    "slot": lambda docs, _: assign_shards(docs, ["url", "doc_id"], 4),
    "sections": attribute_tokens,
    "text": lambda docs, _: extract_main_text(docs),
    "spans": lambda docs, _: detect_pii(
        docs, train_detector(generate_synthetic_examples(docs, 200))
    ),
    "item_ids": lambda docs, _: find_contamination(
        docs, docs.withColumn("item_id", col("doc_id"))
    ),
    "n_links": lambda docs, _: cluster_near_duplicates(docs),
}


@pytest.mark.parametrize(
    "rows",
    [[], [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, "x")] * 2],
    ids=["empty", "odd"],
)
@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_all_rows_and_passthrough_columns(spark, tokenizer, added, rows):
    docs = documents(spark, rows).withColumns({"url": col("text"), "html": col("text")})
    docs = docs.withColumns(
        {name: lit("mine") for name in (*PASSTHROUGH_COLUMNS, added)}
    )
    result_df = OPERATORS[added](docs, tokenizer)
    assert len(set(result_df.columns)) == len(result_df.columns)
    result_rows = result_df.collect()
    assert sorted((row.doc_id for row in result_rows), key=str) == sorted(
        (row[0] for row in rows), key=str
    )
    assert all(
        row[name] == "mine" for row in result_rows for name in PASSTHROUGH_COLUMNS
    )
    assert all(row[added] not in (None, "mine") for row in result_rows)
