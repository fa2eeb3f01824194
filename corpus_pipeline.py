"""Five-stage pipeline that turns raw documents into training batches.

Each stage consumes the full output of the previous one. All stages except the last return only the
columns of ``documents``. Rows with a null ``doc_id`` are dropped, nulls in other columns pass
through, duplicate rows are kept or dropped with their document, and empty input gives empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfsync.llm.corpus import select_with_doc_id, materialize, read_corpus
from shelfsync.llm.decontamination import find_leaks
from shelfsync.llm.language import filter_known_languages, fit_language_models
from shelfsync.llm.line_dedup import remove_repeated_lines
from shelfsync.llm.packing import pack_documents
from shelfsync.llm.simhash import near_duplicate_groups
from shelfsync.operators.frames import with_columns
from shelfsync.storage.store import Store

_METADATA_COLUMNS = ("lang", "source", "n_chars")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in ``lang``."""
    docs = _documents(docs)
    return filter_known_languages(docs, fit_language_models(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents that become blank.

    Texts that were already null or blank are left unchanged.
    """
    cleaned = remove_repeated_lines(docs, carry=_METADATA_COLUMNS)
    filtered = cleaned.filter(r"n_removed = 0 OR text RLIKE '\\S'")
    return _documents(
        with_columns(filtered, n_chars="if(n_removed = 0, n_chars, length(text))")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group of near duplicates.

    Null and blank texts count as duplicates of each other, so only one of them is kept.
    """
    groups = near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return _exclude_documents(docs, groups.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept, as are texts that only match items too short to count as leaks.
    """
    leaks = find_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, leaks.filter("NOT is_short"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into padded token batches; a null or empty text yields only an end token."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token batches.

    Each stage's output is written as Parquet and read back by the next. Pass the ``store_dir`` of
    an interrupted run to skip its completed stages; by default, a new shared directory is used.
    """
    store = Store(spark, store_dir, "corpus_pipeline")
    df = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        df = store.publish(name, partial(stage, spark, df, sf_dir))
    return df


def _documents(df: DataFrame) -> DataFrame:
    return select_with_doc_id(df, "text", *_METADATA_COLUMNS)


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    return _documents(docs).join(
        materialize(excluded.select("doc_id")), "doc_id", "left_anti"
    )
