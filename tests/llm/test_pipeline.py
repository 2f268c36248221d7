"""End-to-end pipeline tests and full-table query tests on the sample data. Injected texts are synthetic."""

import hashlib
import random
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from attribution_audit.llm import queries
from attribution_audit.llm.tables import read_corpus_table, stored
from attribution_audit.llm.tokenizer import ID_TYPE, tokenizer_file
from tests.compare import assert_rows, rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_repeats import brute_force_remove_repeats


@pytest.fixture(scope="module")
def sample_texts(spark, sample_dir) -> list[tuple]:
    return sorted(
        rows(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    )


def write_tables(spark, data_dir, corpus, labels) -> str:
    documents(spark, corpus).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(10)
    clean = [
        (100 + i, generate_text(rng, 200), "en", rng.choice("aaab")) for i in range(100)
    ]
    with_pii = [
        (200 + i, f"{generate_text(rng, 200)} jo{i}@example.org", "de", "b")
        for i in range(10)
    ]
    duplicates = [(300 + i, *clean[0][1:]) for i in range(10)]
    low_quality = [
        (400 + i, generate_text(rng, 200).replace(" ", "$$$ "), "en", "a")
        for i in range(20)
    ]
    labels = [
        (row[0], int(row[0] < 400)) for row in (clean + with_pii + low_quality)[::2]
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean + with_pii + duplicates + low_quality + make_edge_case_rows(),
        labels,
    )

    docs_df = read_corpus_table(spark, data_dir, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs_df.columns
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        assert docs_df.columns == columns
        outputs[name] = dict(rows(docs_df.filter("doc_id >= 100"), "doc_id", "text"))
    assert outputs["quality"] == {
        row[0]: row[1] for row in clean + with_pii + duplicates
    }
    assert outputs["near_dedup"] == {row[0]: row[1] for row in clean + with_pii}
    assert outputs["pii"] == outputs["near_dedup"] | {
        row[0]: f"{row[1].rpartition(' ')[0]} [EMAIL]" for row in with_pii
    }
    assert (
        outputs["mixing"].items() < outputs["pii"].items()
        and len(outputs["mixing"]) > 40
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TRAINING_TOKENIZER))
    tokens_by_doc = {}
    for sequence in (
        corpus_pipeline.run(spark, data_dir)
        .filter("doc_id >= 100")
        .orderBy("start")
        .collect()
    ):
        tokens_by_doc.setdefault(sequence.doc_id, []).extend(
            np.frombuffer(sequence.ids, ID_TYPE).tolist()
        )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == outputs["mixing"]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )


def test_personal_data_digests(spark, sample_dir, sample_texts):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in sample_texts:
        spans = [
            ":".join(map(str, span))
            for span in sorted(find_reference_spans(text), key=lambda span: span[1])
        ]
        row = rows_by_id[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))
        assert any(character.isdigit() for character in text) or not row.spans


def test_stored_token_digests(spark, sample_dir, sample_texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.STORE_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in sample_texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], ID_TYPE
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_repeated_passage_digests(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force_remove_repeats(
            sample_texts, 100
        ).items()
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_nearest_neighbours_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    assert_rows(
        queries.exact_neighbours(spark, sample_dir),
        connection.sql(queries.EXACT_NEIGHBOURS_SQL).fetchall(),
    )

    expected = connection.sql("""
        SELECT q.vec_id, o.vec_id FROM embeddings q JOIN embeddings o ON q.vec_id <> o.vec_id WHERE q.vec_id % 20 = 0
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.embedding, o.embedding) DESC) <= 20
    """).fetchall()
    actual = rows(
        queries.approximate_neighbours(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        set(actual) & set(expected)
    ) >= 0.95 * len(expected)
