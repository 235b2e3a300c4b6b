import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from carelake.llm.tables import SCHEMAS, read_corpus
from carelake.sources.workspace import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import read_rows


def as_documents(spark, rows):
    return create_small_dataframe(
        spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )


def test_each_stage_removes_its_injected_defect(
    spark, medium_data, library_tokenizer, tmp_path
):
    labelled_df = read_corpus(spark, medium_data, "documents").join(
        read_corpus(spark, medium_data, "labels"), "doc_id"
    )
    high_quality_rows = (
        labelled_df.filter("quality = 1 AND n_chars > 2000 AND text NOT RLIKE '[0-9]'")
        .orderBy("doc_id")
        .take(4)
    )
    # Reverse the word order so the texts are new to the corpus. The injected noise and email address are synthetic.
    clean_text, low_quality_text, contaminated_text, pii_text = (
        " ".join(reversed(row.text.split())) for row in high_quality_rows
    )
    injected_texts = {
        -6: clean_text,
        -5: low_quality_text.upper().replace(" ", "!! "),
        -4: clean_text,
        -3: f"{clean_text} and more",
        -2: f"{contaminated_text} {read_rows(medium_data, 'benchmark')[0]['text']}",
        -1: f"{pii_text} ann@mail.example.org",
    }
    for table in ("labels", "benchmark"):
        read_corpus(spark, medium_data, table).write.parquet(f"{tmp_path}/in/{table}")
    docs = read_corpus(spark, medium_data, "documents").union(
        as_documents(spark, injected_texts.items())
    )
    docs.write.parquet(f"{tmp_path}/in/documents")

    result_df = corpus_pipeline.run(
        spark, f"{tmp_path}/in", output_dir=f"{tmp_path}/out"
    )

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    remaining_ids = [
        sorted(-row.doc_id for row in df.filter("doc_id < 0").collect())
        for df in stage_dfs
    ]
    assert remaining_ids == [[1, 2, 3, 4, 6], [1, 2, 6], [1, 6], [1, 6], [1, 6]]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    unchanged, redacted = result_df.filter("doc_id < 0").orderBy("doc_id").collect()
    assert (unchanged.text, redacted.text, redacted.n_chars) == (
        clean_text,
        f"{pii_text} [EMAIL]",
        len(pii_text) + 8,
    )
    assert redacted.token_ids == library_tokenizer.encode(redacted.text).ids
    assert result_df.filter("NOT round_trip").isEmpty()


@pytest.mark.parametrize(
    "rows",
    [[], [*enumerate(EDGE_CASE_TEXTS), (None, "z"), (3, "x")]],
    ids=["empty", "odd"],
)
@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_stages_preserve_valid_edge_case_rows_and_all_columns(
    spark, small_data, tmp_path, name, apply_stage, rows
):
    create_small_dataframe(spark, [], SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels"
    )
    read_corpus(spark, small_data, "benchmark").write.parquet(f"{tmp_path}/benchmark")
    colliding_columns = (
        "score",
        "predicted",
        "rest",
        "row",
        "identity",
        "component_id",
        "contaminated",
        "spans",
    )
    docs = as_documents(spark, rows).withColumns(
        {column: lit("mine") for column in colliding_columns}
    )
    result_df = apply_stage(spark, docs, str(tmp_path))
    assert result_df.columns[: len(docs.columns)] == docs.columns
    expected_df = docs.distinct() if name == "near_duplicates" else docs
    assert sorted(map(repr, result_df.select(docs.columns).collect())) == sorted(
        map(repr, expected_df.collect())
    )
