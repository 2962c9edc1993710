"""Tests for output tables under reruns, batch replays and failed writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sitevec.schemas import LONG, STRING, make_struct
from sitevec.session import materialize, preferring, get_shared_folder
from sitevec.sources import outputs
from sitevec.sources.outputs import KeyedTable
from sitevec.sources.stores import Stores
from tests.support import assert_rows_equal, collect_tuples

KEY_VALUE_SCHEMA = make_struct(key=STRING, value=LONG)


def pairs(spark, **values):
    return spark.createDataFrame(list(values.items()), KEY_VALUE_SCHEMA).coalesce(1)


@pytest.fixture
def keyed(spark, out):
    return KeyedTable(spark, out.path("keyed"), KEY_VALUE_SCHEMA, ["key"])


def test_batch_run_overwrites_and_micro_batch_appends_idempotently(spark, out):
    out.save("t", pairs(spark, a=1))
    out.save("t", pairs(spark, b=2))
    out.for_batch("first").save("t", pairs(spark, c=3))
    replayed_df = out.for_batch("first").save("t", pairs(spark, c=4))
    assert collect_tuples(replayed_df) == [("c", 3)]
    assert collect_tuples(out.table("t").read()) == [("b", 2), ("c", 3)]


def test_uncommitted_writes_are_not_visible(spark, out):
    table = out.table("t")
    table.replace(pairs(spark, a=1))
    with pytest.raises(Exception, match="disk full"):
        table.replace(pairs(spark, b=2).filter(F.raise_error("disk full").isNull()))
    table.append(pairs(spark, c=3), "cut")
    next(Path(table.path).glob("*-cut/_SUCCESS")).unlink()
    assert collect_tuples(table.read()) == [("a", 1)]
    table.append(pairs(spark, c=4), "cut")
    assert collect_tuples(table.read()) == [("a", 1), ("c", 4)]


def test_last_write_wins_and_readers_keep_their_snapshot(spark, keyed):
    assert collect_tuples(keyed.read()) == []
    keyed.replace(pairs(spark, a=1, b=1, c=1))
    snapshot_df = keyed.read()
    keyed.upsert(pairs(spark, a=2, d=2))
    keyed.upsert(pairs(spark, a=None, b=3), delete=pairs(spark, b=0, c=0, x=0))
    expected = [("a", None), ("b", 3), ("d", 2)]
    assert collect_tuples(keyed.read()) == expected
    assert collect_tuples(keyed.compact()) == collect_tuples(keyed.read()) == expected
    assert len(keyed.log.live_parts()) == 1
    assert collect_tuples(snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]


def test_conditional_upsert_preserves_newer_existing_rows(spark, keyed):
    keyed.upsert(pairs(spark, a=5, b=5))
    existing_is_newer = F.col("held.value") > F.col("new.value")
    assert collect_tuples(
        keyed.upsert(pairs(spark, a=1, b=9, c=1), unless=existing_is_newer)
    ) == [("b", 9), ("c", 1)]
    assert collect_tuples(keyed.read()) == [("a", 5), ("b", 9), ("c", 1)]


def test_stale_streaming_upserts_are_ignored_on_read(spark, out):
    table = KeyedTable(
        spark,
        out.path("t"),
        KEY_VALUE_SCHEMA,
        ["key"],
        None,
        lambda a, b: a.value > b.value,
    )
    table.replace(pairs(spark, a=5, b=5, c=5))
    table.upsert(pairs(spark, a=1, b=9, d=3), "first")
    table.upsert(pairs(spark, c=2))
    table.upsert(pairs(spark, b=7, c=3, d=None), "second")
    expected = [("a", 5), ("b", 9), ("c", 3), ("d", None)]
    assert collect_tuples(table.read()) == collect_tuples(table.compact()) == expected


def test_small_upserts_do_not_rewrite_a_large_table(spark, keyed, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_LIVE_PARTS", 2)
    keyed.replace(pairs(spark, **dict.fromkeys("abcdefgh", 0)))
    for value in range(3):
        keyed.upsert(pairs(spark, a=value))
    assert len(keyed.log.live_parts()) == 4


def test_publish_refuses_to_overwrite_unmanaged_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        outputs.publish(pairs(spark, a=1), str(tmp_path), "json")


def test_only_parts_before_latest_snapshot_are_superseded(spark, keyed):
    keyed.upsert(pairs(spark, a=1))
    assert keyed.log.superseded_paths() == []
    [old_part] = keyed.log.live_parts()
    keyed.compact()
    keyed.upsert(pairs(spark, b=1))
    assert keyed.log.superseded_paths() == [old_part.path]


def test_batch_replay_is_idempotent_after_auto_compaction(spark, keyed, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_LIVE_PARTS", 2)
    for batch_id in (0, 1, 2, 3, 1):
        keyed.upsert(
            pairs(spark, a=batch_id, **{f"k{batch_id}": 0}), f"batch{batch_id}"
        )
    assert collect_tuples(keyed.read()) == [
        ("a", 3),
        ("k0", 0),
        ("k1", 0),
        ("k2", 0),
        ("k3", 0),
    ]
    assert len(keyed.log.live_parts()) == 2


def test_stores_read_source_tables_in_place_until_compacted(spark, awkward, out):
    Stores.under(out, origin=awkward.dir).upsert_metadata(
        spark.createDataFrame([("new",)], ["id"])
    )
    reopened = Stores.under(out)
    assert (
        not reopened.vectors.log.exists() and reopened.metadata.log.read().count() == 1
    )
    expected = awkward.sql("FROM stored_metadata UNION ALL BY NAME SELECT 'new' AS id")
    assert_rows_equal(reopened.metadata.read().drop("provenance"), expected)

    reopened.compact()
    assert_rows_equal(reopened.metadata.read().drop("provenance"), expected)
    vectors_df = reopened.vectors.read()
    assert_rows_equal(
        vectors_df.select("id"), awkward.sql("SELECT id FROM stored_vectors")
    )
    assert all(out.folder in path for path in vectors_df.inputFiles())


def test_preferred_configs_respect_explicit_settings_and_are_reverted(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with preferring(spark, {explicit_key: "3", unset_key: "1k"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "1k")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_materialize_writes_to_shared_folder(spark):
    [path] = materialize(pairs(spark, a=1), "pairs").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in path


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
