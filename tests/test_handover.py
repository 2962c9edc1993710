"""Tests for change feed export and embedding model migration."""

import json
from pathlib import Path

import numpy as np
import pytest

from sitevec.models.hashing import WordHashModel
from sitevec.models.tokenizers import WordTokenizer
from sitevec.operators.embedding import Embedder
from sitevec.plans import handover, loads
from sitevec.plans.handover_sql import MIGRATED_TEXTS
from sitevec.sources.messages import get_queue_table
from sitevec.sources.outputs import Table
from sitevec.sources.stores import ModelMismatchError, Stores
from tests.support import (
    assert_rows_equal,
    collect_tuples,
    make_vector_records,
    word_vector,
)


@pytest.mark.parametrize("stops_at", ["changes", "exported"])
def test_changes_are_exported_exactly_once_after_crash(
    spark, out, monkeypatch, stops_at
):
    stores = Stores.under(out)
    feed = handover.ChangeFeed(stores, out.path("export"))
    initial = make_vector_records(
        spark, same=[0.0, float("nan"), None], moved=[1.0], gone=[2.0]
    )
    stores.upsert_vectors(initial)
    feed.assume_exported()
    updates = make_vector_records(
        spark, same=[-0.0, float("nan"), None], moved=[3.0], new=[]
    )
    stores.vectors.upsert(updates, delete=make_vector_records(spark, gone=[]))
    original_append = Table.append

    def failing_append(table, *args):
        if Path(table.path).name == stops_at:
            raise OSError("made-up write error")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="write error"):
        patch.setattr(Table, "append", failing_append)
        feed.export()
    feed.export()
    assert feed.export().isEmpty()
    stores.vectors.compact()
    assert feed.export().isEmpty()

    files = Path(out.path("export/changes")).glob("*/*.json")
    changes = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted(
        (row["id"], row["change"], row.get("embedding")) for row in changes
    ) == [
        ("gone", "delete", None),
        ("moved", "update", [3.0]),
        ("new", "insert", []),
    ]


def test_migration_is_idempotent_and_pins_new_stores_to_model(spark, data, out):
    expected = data.sql(MIGRATED_TEXTS)
    for row in expected:
        vector = np.array(word_vector(row.pop("page_text")))
        normalised = (vector / (np.linalg.norm(vector) or 1)).tolist()
        row["embedding"] = normalised if row["outcome"] == "migrated" else None
    output_dirs = {"new_stores_dir": out.path("new"), "queues_dir": out.folder}
    for _ in range(2):
        result = handover.migrate_store_model(
            spark, data.dir, out.folder, **output_dirs
        )
    assert_rows_equal(result, expected)

    target = Stores(spark, out.path("new"))
    migrated_ids = [(r["id"],) for r in expected if r["embedding"]]
    assert (
        collect_tuples(target.vectors.read(), "id")
        == collect_tuples(target.metadata.read(), "id")
        == sorted(migrated_ids)
    )
    assert get_queue_table(out, "company").read().count() == len(expected) - len(
        migrated_ids
    )
    target.check_model(Embedder(WordHashModel()))
    with pytest.raises(ModelMismatchError, match="WordTokenizer"):
        target.check_model(Embedder(WordHashModel(), WordTokenizer()))
    with pytest.raises(ModelMismatchError, match="GramHashModel"):
        loads.ingest_into_existing_stores(spark, data.dir, stores_dir=target.folder)


def test_migration_does_not_overwrite_existing_stores(spark, awkward, out):
    with pytest.raises(ValueError, match="new folder"):
        handover.migrate_store_model(spark, awkward.dir, None, out.folder, out.folder)
