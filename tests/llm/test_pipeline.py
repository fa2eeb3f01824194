import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    prose,
    load_sample_rows,
)
from tests.support import get_file_mtimes, read_run_output

BENCHMARK_ITEM = prose(90, 30)
FOOTER = "\n".join(prose(seed, 9) for seed in range(91, 94))


def write_corpus(data_dir, texts):
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "xx"}
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def collect_ids(df):
    id_expr = "explode(doc_ids)" if "doc_ids" in df.columns else "doc_id"
    return sorted({row[0] for row in df.selectExpr(id_expr).collect()})


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("line_dedup", [0, 1, 2, 3, 4, 5]),
        ("simhash_near_dedup", [0, 3, 4, 5]),
        ("decontamination", [0, 1, 2, 3, 4, 5]),
        ("packing", [0, 1, 2, 3, 4, 5]),
    ],
)
def test_downstream_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        collect_ids(
            stage(
                spark,
                make_documents_df(spark, make_edge_case_rows(0)),
                write_corpus(tmp_path, []),
            )
        )
        == kept
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        f"{prose(0, 200)}\n{FOOTER}",
        f"{prose(1, 200)}\n{FOOTER}",
        FOOTER,
        prose(3, 30_000),
        prose(3, 30_000).upper() + " more",
        f"{prose(5, 100)} {BENCHMARK_ITEM}",
        None,
        "",
        "12 34",
    ]
    rows = [
        (doc_id, text, "xx" if doc_id else None) for doc_id, text in enumerate(texts)
    ]
    docs = make_documents_df(spark, [*rows, rows[1], (None, "no id", "xx")])
    data_dir = write_corpus(tmp_path, [])
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage[name] = collect_ids(docs)
        assert name == "packing" or docs.columns == DOCUMENT_SCHEMA.names
    assert ids_by_stage == {
        "language_id": [0, 1, 2, 3, 4, 5],
        "line_dedup": [0, 1, 3, 4, 5],
        "simhash_near_dedup": [0, 1, 3, 5],
        "decontamination": [0, 1, 3],
        "packing": [0, 1, 3],
    }
    cleaned_doc = collect_by_id(spark.read.parquet(f"{data_dir}/decontamination"))[1]
    assert (cleaned_doc["text"], cleaned_doc["n_chars"]) == (
        prose(1, 200),
        len(prose(1, 200)),
    )


def test_language_filter_drops_only_unknown_languages_even_in_same_script(
    spark, tmp_path
):
    known_rows = [
        (row["doc_id"], row["text"], row["lang"]) for row in load_sample_rows()
    ]
    # Synthetic samples: Finnish, Polish and random letters.
    unknown_texts = [
        "Nopea ruskea kettu hyppää laiskan koiran yli ja juoksee metsään etsimään ruokaa.",
        "Szybki brązowy lis przeskakuje nad leniwym psem i biegnie do lasu szukać jedzenia.",
        prose(1, 80),
    ]
    docs = make_documents_df(spark, [*known_rows, *enumerate(unknown_texts, 10_000)])
    actual = collect_by_id(corpus_pipeline.filter_languages(spark, docs, str(tmp_path)))
    assert set(actual) == {doc_id for doc_id, *_ in known_rows}


def test_empty_corpus_succeeds_and_rerun_skips_completed_stages(
    spark, tmp_path, store_dir
):
    data_dir = write_corpus(tmp_path, [])
    assert corpus_pipeline.run(spark, data_dir, store_dir).collect() == []
    assert (
        read_run_output(spark, store_dir, "line_dedup").columns == DOCUMENT_SCHEMA.names
    )
    mtimes_before = get_file_mtimes(store_dir)
    corpus_pipeline.run(spark, data_dir, store_dir)
    assert get_file_mtimes(store_dir) == mtimes_before
