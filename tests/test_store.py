"""Test that table commits are atomic and that upserts behave like dictionary updates."""

import random
from pathlib import Path

import pytest

from pitchlake.relational import literal_rows
from pitchlake.sources import store as store_module
from pitchlake.sources.commits import ConcurrentWriteError
from pitchlake.sources.store import Key, TableStore, publish
from tests.support import assert_same_rows, get_executed_plan, collect_rows

BY_K = Key(["k"])


def create_key_value_df(spark, *rows):
    return literal_rows(spark, rows, "k string, v int")


def test_writes_become_visible_atomically_on_commit(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    writer.replace("layer/a", create_key_value_df(spark, ("x", 1)))
    writer.replace("b", create_key_value_df(spark))
    assert TableStore(spark, tmp_path).names() == []
    writer.commit()
    reader = TableStore(spark, tmp_path)
    assert reader.names() == ["b", "layer/a"]
    assert reader.read("b").dtypes == [("k", "string"), ("v", "int")]
    assert collect_rows(spark.read.parquet(*reader.folders("layer/a"))) == [("x", 1)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    old_df = publish(tmp_path, "t", create_key_value_df(spark, ("x", 1)))
    new_df = publish(tmp_path, "t", old_df.selectExpr("'y' AS k", "v + 1 AS v"))
    assert (collect_rows(old_df), collect_rows(new_df)) == ([("x", 1)], [("y", 2)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    publish(tmp_path, "t", create_key_value_df(spark, ("x", 1)))
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "'y' AS k", "int(1 div (7 - id)) AS v"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish(tmp_path, "t", failing_df)
    assert collect_rows(TableStore(spark, tmp_path).read("t")) == [("x", 1)]


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    stale_writer = TableStore(spark, tmp_path)
    publish(tmp_path, "t", create_key_value_df(spark, ("x", 1)))
    stale_writer.replace("t", create_key_value_df(spark, ("x", 2)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit()


def test_upsert_rejects_schema_or_key_mismatch(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.upsert("t", create_key_value_df(spark, ("y", 1)), BY_K)
    with pytest.raises(ValueError, match="has the columns"):
        store.upsert(
            "t", create_key_value_df(spark).selectExpr("k", "string(v) AS v"), BY_K
        )
    with pytest.raises(ValueError, match="is keyed by"):
        store.upsert("t", create_key_value_df(spark), Key(["v"]))


def test_noop_insert_does_not_create_new_version(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for value in (1, 2):
        store.insert_missing("t", create_key_value_df(spark, ("x", value)), BY_K)
        store.commit()
    assert store.version == 1


def test_upsert_does_not_rewrite_or_shuffle_table(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("t", spark.range(1000).selectExpr("string(id) AS k", "0 AS v"), BY_K)
    [base_dir] = store.folders("t")
    store.upsert("t", create_key_value_df(spark, ("7", 1)), BY_K)
    assert store.folders("t")[0] == base_dir
    assert spark.read.parquet(store.folders("t")[1]).count() == 1
    assert "SortMergeJoin" not in get_executed_plan(store.read("t"))


def test_lookup_broadcasts_keys_only_below_size_threshold(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = TableStore(session, tmp_path)
    df = store.replace("t", session.range(1000))
    monkeypatch.setattr(store_module, "MAX_BROADCAST_BYTES", 1000)
    assert "Broadcast" in get_executed_plan(store.lookup("t", df.filter("id < 10")))
    assert "Broadcast" not in get_executed_plan(
        store.lookup("t", df.filter("id < 100"))
    )


def test_only_folders_unreferenced_by_retained_versions_expire(spark, tmp_path):
    publish(tmp_path, "untouched", create_key_value_df(spark))
    publish(tmp_path, "t", create_key_value_df(spark))
    initial_dirs = TableStore(spark, tmp_path).folders("t")
    publish(tmp_path, "t", create_key_value_df(spark))
    store = TableStore(spark, tmp_path)
    assert (store.expired_folders(1), store.expired_folders(2)) == (initial_dirs, [])


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_unaffected_buckets_are_not_read_or_rewritten(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(store_module, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 10_000)
    store = TableStore(spark, tmp_path)
    key = Key(["k"], group="left(k, 1)")
    store.replace(
        "t", spark.range(8000).selectExpr("concat(id % 2, '/', id) AS k", "0 AS v"), key
    )
    initial_dirs = store.folders("t")
    batch_df = create_key_value_df(spark, ("1/7", 1))
    (affected_file,) = store.lookup("t", batch_df.select("k")).inputFiles()
    unaffected_dirs = [path for path in initial_dirs if f"{path}/" not in affected_file]
    assert len(unaffected_dirs) >= 15

    # Corrupt the unaffected buckets so that any attempt to read them fails.
    for file in (
        file for path in unaffected_dirs for file in Path(path).glob("*.parquet")
    ):
        file.write_bytes(b"not parquet")
    full_bucket_df = spark.read.parquet(affected_file).selectExpr("k", "2 AS v")
    for updates_df in (full_bucket_df, batch_df):
        store.upsert("t", updates_df, key)
    assert set(store.folders("t")) & set(initial_dirs) == set(unaffected_dirs)
    assert collect_rows(store.lookup("t", batch_df.select("k"))) == [("1/7", 1)]


def test_bytes_written_scale_roughly_linearly_with_batch_count(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    bytes_written = []
    for batch_id in range(50):
        batch_df = spark.range(500 * batch_id, 500 * batch_id + 500, numPartitions=1)
        store.upsert(
            "t", batch_df.selectExpr("sha2(string(id), 256) AS k", "0 AS v"), BY_K
        )
        bytes_written.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        )
    assert (
        bytes_written[49] < 2.5 * bytes_written[24]
        and bytes_written[49] < 4 * 50 * bytes_written[0]
    )
    assert len(store.folders("t")) <= 8 and store.read("t").count() == 25_000


@pytest.mark.parametrize(
    ("broadcast_bytes", "bucket_bytes"), [(1 << 20, 1 << 30), (0, 2000)]
)
def test_upserts_match_dict_model_across_compaction_and_growth(
    spark, tmp_path, monkeypatch, broadcast_bytes, bucket_bytes
):
    monkeypatch.setattr(store_module, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(store_module, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(5)
    keys = [None, "", *"abcdefg"]
    model = {key: [0] for key in [*keys, *map(str, range(9))]}
    store = TableStore(spark, tmp_path)
    store.replace("t", create_key_value_df(spark, *((key, 0) for key in model)), BY_K)
    initial_dirs = store.folders("t")
    for step in range(10):
        deletes = {key: [] for key in rng.sample(keys, step % 2 * 2)}
        updates = {key: [step] * rng.randint(1, 2) for key in rng.sample(keys, 2)}
        updates_df = create_key_value_df(
            spark, *((key, v) for key in updates for v in updates[key])
        )
        if deletes:
            store.swap(
                "t",
                literal_rows(spark, zip(deletes | updates), "k string"),
                updates_df,
                BY_K,
            )
        else:
            store.upsert("t", updates_df, BY_K)
        store.commit()
        model |= deletes | updates
        store = TableStore(spark, tmp_path)
        assert_same_rows(
            collect_rows(store.read("t")),
            [(key, v) for key in model for v in model[key]],
        )
    assert not set(initial_dirs) & set(store.folders("t"))
