"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage consumes the previous stage's output. All but the last preserve the input columns, regardless of their
names. Handling of null and empty text, duplicate rows and empty tables is defined by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from carelake.llm.bpe import BytePairTokenizer, encode_texts
from carelake.llm.decontamination import find_contamination
from carelake.llm.near_duplicates import drop_near_duplicates
from carelake.llm.pii import detect_pii, train_detector
from carelake.llm.pii_examples import generate_synthetic_examples
from carelake.llm.quality_classifier import is_held_out, score_quality, train_classifier
from carelake.llm.tables import read_corpus
from carelake.sources.workspace import output_folder


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack every column except ``text`` into a ``rest`` struct so that an operator's output can't overwrite them."""
    return docs.select("text", struct("*").dropFields("text").alias("rest"))


def _unpack_passthrough_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    return df.select(
        *(
            name if name == "text" else col("rest")[name].alias(name)
            for name in original_df.columns
        )
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier rejects."""
    classifier = train_classifier(
        docs, read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return _unpack_passthrough_columns(
        score_quality(_pack_passthrough_columns(docs), classifier).filter(
            col("predicted") == 1
        ),
        docs,
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    flagged_df = find_contamination(
        _pack_passthrough_columns(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return _unpack_passthrough_columns(flagged_df.filter(~col("contaminated")), docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed."""
    pii_df = detect_pii(
        _pack_passthrough_columns(docs),
        train_detector(generate_synthetic_examples(docs)),
    )
    passthrough = col("rest")
    if "n_chars" in docs.columns:
        n_chars = when(size("spans") > 0, length("redacted_text")).otherwise(
            passthrough["n_chars"]
        )
        passthrough = passthrough.withField("n_chars", n_chars)
    return _unpack_passthrough_columns(
        pii_df.select(col("redacted_text").alias("text"), passthrough.alias("rest")),
        docs,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the IDs decode to the original text."""
    encoded_df = encode_texts(docs, BytePairTokenizer(), and_decode=True)
    round_trip = col("decoded_text") == coalesce("text", lit(""))
    metrics = {"n_tokens": size("token_ids").cast("long"), "round_trip": round_trip}
    return encoded_df.withColumns(metrics).drop("decoded_text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``. Each writes Parquet to a new subfolder that the next one reads."""
    docs = read_corpus(spark, sf_dir, "documents")
    folder = output_folder(spark, output_dir, apart_from=sf_dir)
    for name, apply_stage in STAGES:
        result = apply_stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
