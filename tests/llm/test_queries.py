from hashlib import sha256
from zlib import crc32

import pytest

from carelake.cli import main
from carelake.llm import queries
from carelake.llm.__main__ import JOBS
from tests.llm.test_pii import brute_force_strict_pii
from tests.support import assert_matches_sql, assert_same_rows, read_rows

WITH_SQL = [
    queries.substring_dedup,
    queries.quality_rule_verdicts,
    queries.benchmark_contamination,
    queries.jaccard_classes,
]


def digest(values) -> str:
    return sha256(",".join(map(str, values)).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(medium_data) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(medium_data, "documents")}


@pytest.mark.parametrize("job", WITH_SQL)
def test_job_matches_equivalent_sql(spark, medium_data, job):
    assert_matches_sql(spark, job, medium_data)


def test_token_digests_and_counts(spark, medium_data, texts, library_tokenizer):
    token_ids = {
        doc_id: library_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(token_ids[doc_id]), digest(token_ids[doc_id]), digest([text]))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, medium_data), expected)
    for row in queries.paragraph_token_counts(spark, medium_data).collect():
        assert (
            row.n_tokens
            == len(token_ids.pop(row.doc_id))
            == sum(section.n_tokens for section in row.sections)
        )
    assert not token_ids


def test_personal_data_digests(spark, medium_data, texts):
    rows = queries.personal_data_spans(spark, medium_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        strict_spans = [
            ":".join(map(str, span))
            for span in brute_force_strict_pii(texts[row.doc_id])
        ]
        counts = [
            sum(span.startswith(kind) for span in strict_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (*counts, digest(strict_spans)) and set(strict_spans) <= set(
            row.spans.split(",")
        )


def test_shard_sizes_and_checksums(spark, medium_data, texts):
    sharded_df = queries.hilbert_shards(spark, medium_data)
    expected = [
        (doc_id, len(text.encode()) + 8, crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    assert {row.shard for row in sharded_df.collect()} == set(range(24))


def test_jobs_are_exposed_as_cli_commands(spark, small_data, tmp_path):
    main(
        [
            "benchmark_contamination",
            small_data,
            "--window",
            "8",
            "--save",
            f"{tmp_path}/out",
        ],
        JOBS,
    )
    assert len(JOBS) == 10 and spark.read.parquet(f"{tmp_path}/out").count() == len(
        read_rows(small_data, "documents")
    )
