"""End-to-end pipeline tests on a small corpus with one test case per stage. The secret token is fake."""

import pyarrow.parquet as pq

import corpus_pipeline
from gridgap.llm import byte_bpe
from gridgap.llm.queries import BYTE_VOCABULARY
from gridgap.llm.token_ids import resolve_vocabulary_path
from gridgap.scratch import scratch_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_null_safe, prose
from tests.support import arrow_table, to_sorted_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, row int"
SECRET = "7c1f09be44a3d85e6b20f9a1c37d5e8402b6af93"


def write_corpus(data_dir, rows, labels, items):
    tables = {
        "documents": arrow_table(
            DOCUMENTS_SCHEMA,
            [{"doc_id": n, "text": text, "score": "extra"} for n, text in rows],
        ),
        "labels": arrow_table("doc_id bigint, toxic int", labels),
        "benchmark": arrow_table("item_id bigint, text string", items),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path, monkeypatch):
    def make_text(seed, *suffixes):
        return " ".join([*prose(seed, 80), *suffixes])

    clean_rows = [(n, make_text(n)) for n in range(90)]
    toxic_rows = [(n, make_text(n, "grux", "gruxed")) for n in range(100, 131)]
    near_duplicates = [(200, make_text(1).upper()), (201, make_text(2, "more"))]
    contaminated_row = (300, make_text(300, make_text(999)))
    secret_row = (400, make_text(400, f'token = "{SECRET}"'))
    labels = [(n, 0) for n, _ in clean_rows] + [(n, 1) for n, _ in toxic_rows[1:]]
    data_dir = write_corpus(
        tmp_path,
        [
            *clean_rows,
            *toxic_rows,
            *near_duplicates,
            contaminated_row,
            secret_row,
            *EDGE_CASE_ROWS,
        ],
        labels,
        [(0, make_text(999))],
    )

    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "scratch_table",
        lambda df: stage_outputs.append(scratch_table(df)) or stage_outputs[-1],
    )
    encoded = corpus_pipeline.run(spark, data_dir)

    expected = [
        *clean_rows,
        (400, make_text(400, 'token = "[SECRET]"')),
        *dict.fromkeys(EDGE_CASE_ROWS),
    ]
    assert [docs.count() - len(expected) for docs in stage_outputs] == [4, 1, 0, 0, 0]
    assert all(
        docs.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for docs in stage_outputs[:-1]
    )
    assert stage_outputs[-2].where("NOT n_chars <=> length(text)").isEmpty()
    decoded = byte_bpe.decode(
        encoded, byte_bpe.read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY))
    )
    assert sort_null_safe(
        to_sorted_rows(decoded, "doc_id", "decoded")
    ) == sort_null_safe((n, (text or "").encode()) for n, text in expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )


def test_tokenize_verifies_round_trip_and_detects_lossy_encoding(spark):
    encoded = corpus_pipeline.tokenize(spark, documents(spark, EDGE_CASE_ROWS), "")
    assert to_sorted_rows(encoded, "round_trips") == [(True,)] * len(EDGE_CASE_ROWS)
    ranks = byte_bpe.read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY))
    lossy = byte_bpe.encode_and_verify(
        documents(spark, [(1, "one"), (2, "one two")]), ranks, pattern=r"\S+"
    )
    assert to_sorted_rows(lossy, "doc_id", "round_trips") == [(1, True), (2, False)]
