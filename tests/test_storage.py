"""Test that output writes are atomic and idempotent, and that keyed tables have dict semantics."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest

from shelfsync.operators import lookup
from shelfsync.operators.frames import literal_frame, summarize
from shelfsync.storage import batch_log, keyed_table
from shelfsync.storage.keyed_table import PATCHES_PER_REWRITE
from shelfsync.storage.store import CONTINUOUS, Store
from tests.support import collect_sorted_values


def test_publish_is_idempotent(spark, store):
    store.publish("numbers", spark.range(3))
    assert store.publish("numbers", pytest.fail).count() == 3


def test_empty_partitioned_output_preserves_schema(spark, store):
    empty_df = spark.range(0).selectExpr("'a' AS kind", "id")
    store.publish("nothing", empty_df, ["kind"])
    assert store.publish("nothing", pytest.fail).dtypes == empty_df.dtypes


def test_failed_write_leaves_no_partial_output(spark, store):
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('cut off'), id) AS id"
    )
    with pytest.raises(Exception, match="cut off"):
        store.publish("numbers", failing_df)
    assert not Path(store.path("numbers")).exists()
    assert store.publish("numbers", spark.range(100)).count() == 100


def test_store_root_defaults_to_unique_path_under_checkpoint_dir(spark):
    root = Store(spark, None).root
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert root.startswith(checkpoint_dir)
    assert root != Store(spark, None).root


@pytest.mark.parametrize(
    ("run_id", "steps", "rewrites"), [("once", 12, 1), (CONTINUOUS, 20, 0)]
)
def test_merges_match_dict_semantics_and_micro_batches_never_rewrite(
    spark, store_dir, run_id, steps, rewrites
):
    store, rng, expected = Store(spark, store_dir, "job", run_id), Random(1), {}
    table = store.table("values", ["key"])
    assert steps > PATCHES_PER_REWRITE + 1
    for step in range(steps):
        deleted_keys, upserts = rng.sample(range(12), 3), dict.fromkeys(
            rng.sample(range(12), 3), step
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        upserts_df = literal_frame(spark, ["key", "value"], upserts.items())
        table.merge(
            f"step-{step}", upserts_df, literal_frame(spark, ["key"], zip(deleted_keys))
        )
        assert dict(table.read().collect()) == expected
    assert len(list(Path(store.root, "tables/values").glob("*-full-*"))) == 1 + rewrites
    store.compact()
    assert dict(store.table("values", ["key"]).read().collect()) == expected
    assert len(list(Path(store.root, "tables/values").glob("*-full-*"))) == 2


def test_merge_is_idempotent_per_label(spark, store):
    table = store.table(
        "sums", ["key"], combine=lambda df: summarize(df, "key", n="sum(n)")
    )
    for label in ("first", "second", "second", "first"):
        table.merge(label, spark.sql("SELECT 'a' AS key, 1L AS n"))
    assert collect_sorted_values(table.read(), "key", "n") == [("a", 2)]


def test_patch_and_full_compaction_preserve_aggregates(spark, store):
    table = store.table(
        "sums", ["key"], combine=lambda df: summarize(df, "key", n="sum(n)")
    )
    for step in range(PATCHES_PER_REWRITE + 3):
        key_expr = f"explode(array(0, {1 + bool(step)}))"
        table.merge(str(step), spark.sql(f"SELECT {key_expr} AS key, 1L AS n"))
    assert collect_sorted_values(table.read(), "key", "n") == [(0, 11), (1, 1), (2, 10)]
    store.compact()
    assert collect_sorted_values(table.read(), "key", "n") == [(0, 11), (1, 1), (2, 10)]


def test_deleting_key_resets_its_aggregate(spark, store, monkeypatch):
    monkeypatch.setattr(keyed_table, "PATCHES_PER_REWRITE", 2)
    table = store.table(
        "sums", ["key"], combine=lambda df: summarize(df, "key", n="sum(n)")
    )
    steps = [("", "abcd"), ("", "abc"), ("ab", "a"), ("", "ac"), ("cx", ""), ("", "b")]
    expected = Counter()
    for step, (deleted_keys, added_keys) in enumerate(steps):
        added_df = (
            literal_frame(spark, ["key"], added_keys).selectExpr("key", "1L AS n")
            if added_keys
            else None
        )
        table.merge(
            str(step),
            added_df,
            literal_frame(spark, ["key"], deleted_keys) if deleted_keys else None,
        )
        expected = Counter(
            {key: n for key, n in expected.items() if key not in deleted_keys}
        )
        expected.update(added_keys)
        assert dict(table.read().collect()) == expected
    assert dict(table.changed_since(3).collect()) == {"a": 2, "b": 1}
    store.compact()
    assert dict(table.read().collect()) == expected


def test_reads_are_snapshot_isolated_and_ignore_uncommitted_writes(spark, store):
    table = store.table(
        "values", ["key"], seed=spark.sql("SELECT 1 AS key, 'seed' AS value")
    )
    table.merge("first", spark.sql("SELECT 2 AS key, 'old' AS value"))
    previous_df = table.read()
    table.merge("second", spark.sql("SELECT 2 AS key, 'new' AS value"))
    uncommitted_df = spark.sql("SELECT 2 AS key, 'half' AS value")
    uncommitted_df.write.parquet(f"{store.root}/tables/values/_draft")
    assert collect_sorted_values(previous_df, "value") == ["old", "seed"]
    assert collect_sorted_values(table.read(), "value") == ["new", "seed"]


def test_large_table_is_bucketed_and_not_rewritten_by_small_merges(
    spark, store_dir, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "200k"})
    table = Store(spark, store_dir, "job", "once").table("values", ["key"])
    table.merge(
        "first",
        spark.range(30_000).selectExpr("string(id) AS key", "md5(key) AS value"),
    )
    for step in range(PATCHES_PER_REWRITE + 2):
        upserts_df = literal_frame(spark, ["key", "value"], [(str(step), "new")])
        table.merge(
            str(step),
            upserts_df,
            deletes=literal_frame(spark, ["key"], [[str(100 + step)]]),
        )
    version_types = [
        path.name.split("-")[1]
        for path in sorted(Path(store_dir, "tables/values").iterdir())
    ]
    assert version_types == [
        "full",
        "full",
        *["patch"] * PATCHES_PER_REWRITE,
        "folded",
        "patch",
    ]

    reopened = Store(spark, store_dir).table("values", ["key"])
    matched_df = reopened.matching(
        literal_frame(spark, ["key"], zip(["3", "3", "103", "29999", "x", None]))
    )
    assert collect_sorted_values(matched_df, "key", "value = 'new'") == [
        ("29999", False),
        ("3", True),
    ]
    assert (
        reopened.is_bucketed()
        and reopened.read().count() == 30_000 - PATCHES_PER_REWRITE - 2
    )
    assert reopened.matching(matched_df.limit(0)).isEmpty()
    assert collect_sorted_values(
        reopened.changed_since(reopened.version() - 1), "key"
    ) == ["9"]
    assert collect_sorted_values(
        reopened.before("1").filter("value = 'new'"), "key"
    ) == ["0"]


def test_batch_compaction_preserves_rows_and_offsets(spark, store, monkeypatch):
    monkeypatch.setattr(batch_log, "COMPACTED_SIZES", (2, 4))
    log = batch_log.BatchLog(
        store, "rows", {"extract_id": "bigint", "side": "int"}, ["side"]
    )
    for batch_no in (1, 2, 2, 3, 4, 5):
        batch_df = spark.range(4).selectExpr(
            f"{batch_no}L AS extract_id", "int(id % 2) AS side"
        )
        extract_id_range = (
            (None, None) if batch_no == 3 else batch_log.extraction_span(batch_df)
        )
        assert (
            log.append(f"run_{batch_no}", lambda df=batch_df: df, extract_id_range)
            == batch_no
        )
    assert collect_sorted_values(log.read(), "batch_no") == sorted([1, 2, 4, 5] * 4)
    assert len(log.read(upto=4).inputFiles()) == 2
    assert set(collect_sorted_values(log.read(after=1, upto=4), "extract_id")) == {2, 4}
    assert all("run_5" in path for path in log.read(since=5).inputFiles())
    assert not log.holds(after=2, upto=3) and not log.holds(since=6)


def test_key_lookup_scans_only_matching_row_groups_regardless_of_log_size(
    spark, store, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    schema = {"extract_id": "bigint", "key": "string"}
    log = batch_log.BatchLog(store, "rows", schema, sought_by=["key"])

    def append_and_count_scanned_rows(batch_numbers):
        for batch_no in batch_numbers:
            # Hashed keys span the full range in every file, so min/max statistics cannot skip any.
            ids_df = spark.range(
                6_000 * batch_no, 6_000 * (batch_no + 1), numPartitions=3
            )
            batch_df = ids_df.selectExpr(
                f"{batch_no}L AS extract_id", "md5(string(id)) AS key"
            )
            log.append(f"run_{batch_no}", lambda df=batch_df: df, (batch_no, batch_no))
        matched_df = lookup.seek(log.read(), spark.sql("SELECT md5('7') AS key"))
        assert [row.extract_id for row in matched_df.collect()] == [0]
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert (
        append_and_count_scanned_rows(range(2))
        == append_and_count_scanned_rows(range(2, 10))
        == 2_000
    )


@pytest.mark.parametrize("most_pushed", [2, 1_000])
def test_seek_matches_semi_join_below_and_above_pushdown_limit(
    spark, store, monkeypatch, most_pushed
):
    monkeypatch.setattr(lookup, "MOST_PUSHED_KEYS", most_pushed)
    names = [None, "", "it's", "a\\b", "${x}", "😀", *map(str, range(20))]
    pairs_df = literal_frame(
        spark, ["name", "no"], [(name, i) for name in names for i in (1, 2)]
    )
    malformed_df = spark.sql("SELECT string(X'FF') AS name, 1 AS no")
    df = store.publish("rows", pairs_df.union(malformed_df))
    for predicate in ("no = 1", "no = 2 AND NOT name <=> '3'", "name IS NULL", "false"):
        keys_df = df.filter(predicate).union(df.filter(predicate))
        actual_df = lookup.seek(df, keys_df)
        expected_df = df.filter(f"name IS NOT NULL AND {predicate}")
        assert collect_sorted_values(
            actual_df, "hex(name)", "no"
        ) == collect_sorted_values(expected_df, "hex(name)", "no")
