"""Helpers for small test corpora. All texts, names and numbers in these tests are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import sample_dir

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    | {"source": pa.string(), "n_chars": pa.int64()}
)
# Column and variable names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """removed fingerprint score spans lines words n h first last start at data node root
kind term bucket held_out anchors blocks block lane item_id _slot _salt _rank _draw""".split()


def with_conflicting_columns(df):
    extra_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in extra_columns))


def make_documents_df(spark, rows, num_partitions=3):
    """Build a DataFrame from texts or (doc_id, text[, lang]) tuples, adding conflicting columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def collect_by_id(df, id_column="doc_id"):
    """Collect rows into a dict keyed by ID, asserting that rows with the same ID are equal."""
    rows_by_id = {}
    for row in df.toArrow().to_pylist():
        assert rows_by_id.setdefault(row[id_column], row) == row
    return rows_by_id


def prose(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def load_sample_rows(table_name="documents", size="sf0.001"):
    return pq.read_table(f"{sample_dir(size)}/{table_name}.parquet").to_pylist()


def make_edge_case_rows(first_id=10_000, long_words=40_000):
    """Build rows covering null, empty, blank and very long text, a duplicate and a null ID."""
    texts = [
        None,
        "",
        " \n\t\n\n",
        "x",
        "Ünï cödé 😀\x00 漢字\r\n" * 9,
        prose(1, long_words),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[4], (None, "A row without an id.")]


def load_sample_and_edge_case_rows():
    return [
        (row["doc_id"], row["text"]) for row in load_sample_rows()
    ] + make_edge_case_rows()


def get_texts_by_id(rows):
    """Map non-null document IDs to their text, sorted by ID. Null text becomes an empty string."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))
