"""Jobs that run each operator over a corpus directory, replacing long texts and arrays with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from carelake.llm import quality_rules
from carelake.llm.bpe import BytePairTokenizer, encode_texts
from carelake.llm.decontamination import find_contamination
from carelake.llm.near_duplicates import cluster_near_duplicates
from carelake.llm.page_differencing import extract_main_text
from carelake.llm.pii import detect_pii, train_detector
from carelake.llm.pii_examples import generate_synthetic_examples
from carelake.llm.quality_classifier import is_held_out, score_quality, train_classifier
from carelake.llm.sharding import assign_shards
from carelake.llm.substrings import remove_repeated_passages
from carelake.llm.tables import read_corpus
from carelake.llm.token_counts import attribute_tokens

# Storage overhead per row in bytes, excluding the text.
_ID_BYTES = 8


def _array_digest(values: Column) -> Column:
    return sha2(concat_ws(",", values.cast("array<string>")), 256)


def _format_spans(spans: str) -> Column:
    return transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, *, window: int = 20
) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), window
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(
        docs, BytePairTokenizer(tokenizer_path), and_decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _array_digest(col("token_ids")).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails the base rules, and whether it passes the full cascade."""
    metrics = quality_rules.text_metrics()
    reported_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metrics_df = read_corpus(spark, data_dir, "documents").withColumns(
        {name: metrics[name] for name in reported_cols}
    )
    # The reported metrics are computed for every row anyway, so the rules reuse them instead of recomputing them.
    metrics |= {name: col(name) for name in reported_cols}
    evaluated_df = quality_rules.apply_cascade(
        metrics_df, quality_rules.standard_rules(metrics)
    )
    base_failed = greatest(*quality_rules.base_rules(metrics).values())
    return evaluated_df.select(
        "doc_id", *reported_cols, base_failed.alias("base_failed"), "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labelled documents that are not ``held_out``."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    classifier = train_classifier(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(docs, classifier).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def hilbert_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 24
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, clustered by language, source and length.

    ``grown_shard`` is null because adding a shard would move every shard boundary.
    """
    text = coalesce("text", lit(""))
    dimensions = ("lang", "source", "n_chars")
    row_size = octet_length(text).cast("long") + _ID_BYTES
    docs = read_corpus(spark, data_dir, "documents")
    metadata_df = docs.select(
        "doc_id", row_size.alias("size"), crc32(text).alias("text_crc32"), *dimensions
    )
    sharded_df = assign_shards(
        metadata_df,
        dimensions,
        shards,
        col("size"),
        tie_breakers=("text_crc32", "doc_id"),
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_metric,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def paragraph_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with the span and token share of each paragraph."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    token_counts_df = attribute_tokens(docs, BytePairTokenizer(tokenizer_path))
    return token_counts_df.select(
        "doc_id",
        "n_tokens",
        size("sections").cast("long").alias("n_sections"),
        "sections",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strictly well-formed PII, along with all spans to redact."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter("strict_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(docs, train_detector(generate_synthetic_examples(docs))).select(
        "doc_id",
        *map(count_strict_spans, ("email", "ip", "card", "phone")),
        _array_digest(_format_spans("strict_spans")).alias("base_sha256"),
        concat_ws(",", _format_spans("spans")).alias("spans"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Return each document's count of words in benchmark passages, with a count and digest of the matched items."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_corpus(spark, data_dir, "benchmark"), window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _array_digest(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def jaccard_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each document's shingle count, near-duplicate cluster ID and number of similarity edges."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    clusters_df = cluster_near_duplicates(docs, shingle_words, threshold)
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")
