"""Corpus table readers, plus join and materialisation helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators.frames import project, repartition_if_small, summarize
from shelfsync.operators.lookup import join_lookup
from shelfsync.storage.store import Store

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOOM_FILTER_SLOTS = 2**21


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<table>.parquet``, repartitioning it if it is too small for one split per core."""
    return repartition_if_small(
        spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
    )


def select_with_doc_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id`` and the given expressions, dropping rows with a null id."""
    return docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", *columns
    )


def sanitize_utf8(column: str) -> str:
    """Return SQL that replaces null with '' and malformed UTF-8 with U+FFFD for safe decoding."""
    return f"make_valid_utf8(coalesce({column}, ''))"


def select_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, a sanitised non-null ``text``, and the given expressions."""
    return select_with_doc_id(docs, f"{sanitize_utf8('text')} AS text", *columns)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4000000b")


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows below ``spark.checkpoint.dir`` and return them as read back.

    They are then computed once, survive lost executors, and have a size that joins can plan by.
    """
    return Store(rows.sparkSession, None).publish("rows", rows)


def apply_bloom_filter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in ``lookup``, without shuffling ``rows``.

    This single-hash Bloom filter broadcasts at most ``_BLOOM_FILTER_SLOTS`` values regardless of
    the key count. It has false positives but no false negatives, so an exact join must follow.
    """
    slot_expr = f"pmod(xxhash64({key}), {_BLOOM_FILTER_SLOTS})"
    occupied_slots = F.broadcast(project(lookup, _slot=slot_expr).distinct())
    return (
        project(rows, "*", _slot=slot_expr)
        .join(occupied_slots, "_slot", "left_semi")
        .drop("_slot")
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join, salted by ``doc_id`` to spread skewed keys across the shuffle partitions.

    Lookup rows are replicated only for salts that occur with their key, so rare keys stay cheap.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = project(rows, "*", _salt=f"pmod(xxhash64(doc_id), {n_salts})")
    salted_lookup = join_lookup(
        salted.select(*join_keys, "_salt").distinct(), lookup, join_keys, "inner"
    )
    return join_lookup(salted, salted_lookup, [*join_keys, "_salt"], "inner").drop(
        "_salt"
    )


def training_sample(
    rows: DataFrame, key: str, size: int, stratum: str | None = None
) -> DataFrame:
    """Sample up to ``size`` rows, overall or per ``stratum`` value, independently of partitioning.

    Rows are first downsampled to about twice ``size`` at the scan to avoid ranking large strata.
    """
    hashed = project(rows, "*", _draw=f"pmod(xxhash64({key}, 1), {2**52}) / {2**52}")
    presample_size = 2 * size + 20
    if stratum is None:
        presampled = hashed.filter(f"_draw * {rows.count()} < {presample_size}")
        return presampled.orderBy("_draw", key).limit(size).select(*rows.columns)
    stratum_counts = materialize(summarize(rows, stratum, _rows="count(*)"))
    presampled = hashed.join(stratum_counts, stratum).filter(
        f"_draw * _rows < {presample_size}"
    )
    rank_expr = f"row_number() OVER (PARTITION BY {stratum} ORDER BY _draw, {key})"
    return (
        project(presampled, "*", _rank=rank_expr)
        .filter(f"_rank <= {size}")
        .select(*rows.columns)
    )
