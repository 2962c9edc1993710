"""Export store changes to an external replica, and migrate stores to another embedding model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.json import json_object
from sitevec.models.hashing import WordHashModel
from sitevec.operators.embedding import Embedder, embed_text
from sitevec.operators.export import Sink, push_records, push_removals
from sitevec.operators.fetch import StoredCrawl
from sitevec.operators.ingest import EMBED_FAILED, scrape_sites
from sitevec.operators.records import to_metadata_records, provenance
from sitevec.operators.retry import RetryPolicy
from sitevec.operators.skew import lookup
from sitevec.plans import upkeep
from sitevec.schemas import COMPANY_FIELDS, STRING, VECTOR_TYPE, make_struct
from sitevec.sources import files
from sitevec.sources.inputs import read_table
from sitevec.sources.messages import requeue_companies
from sitevec.sources.outputs import KeyedTable, Outputs, Table
from sitevec.sources.stores import Stores

MIGRATED, NO_PAGE = "migrated", "no_page"

_COMPANY = dict.fromkeys(COMPANY_FIELDS, STRING)
CHANGE = make_struct(
    store=STRING, id=STRING, change=STRING, **_COMPANY, embedding=VECTOR_TYPE
)
EXPORTED = make_struct(store=STRING, id=STRING, fingerprint=STRING)
PUSHED = make_struct(id=STRING, fingerprint=STRING)

_KEY = ["store", "id"]


class ChangeFeed:
    """A file-based change data capture (CDC) feed that keeps a replica in sync with both stores.

    Each export is a numbered subfolder of ``changes`` with one JSON ``CHANGE`` per line. Consumers
    apply the exports that have a ``_SUCCESS`` file in name order; applying an export is
    idempotent. The ``exported`` table tracks a fingerprint of every exported record, so the
    stores may be compacted or rewritten between exports.
    """

    def __init__(self, stores: Stores, folder: str):
        self.stores = stores
        self.changes = Table(stores.spark, f"{folder}/changes", CHANGE, "json")
        self.exported = KeyedTable(stores.spark, f"{folder}/exported", EXPORTED, _KEY)

    def assume_exported(self) -> None:
        """Mark the current store contents as exported, unless the feed is already in use."""
        if not (self.changes.exists() or self.exported.log.exists()):
            self.exported.replace(_with_fingerprint(self._records()))

    def export(self) -> DataFrame:
        """Write the net changes since the last export and return the written rows.

        Skips reading the stores if they have not been written to since the last export.
        """
        self._note_last_export()
        tables = self.stores.vectors, self.stores.metadata
        version = "-".join(
            str(max([0, *(p.number for p in t.log.live_parts())])) for t in tables
        )
        if any(part.label == version for part in self.changes.live_parts()):
            return self.changes.read([])
        new_hash = F.col("fingerprint")
        old_hash = F.col("exported")
        change_type = (
            F.when(old_hash.isNull(), "insert")
            .when(new_hash.isNull(), "delete")
            .when(new_hash != old_hash, "update")
        )
        records = self._records()
        exported = self.exported.read().toDF(*_KEY, "exported")
        # Compare fingerprints only, then join back the full records for the changed keys.
        compared = _with_fingerprint(records).to(EXPORTED).join(exported, _KEY, "full")
        changed = compared.select(*_KEY, change_type.alias("change")).dropna(
            subset="change"
        )
        written = self.changes.append(
            changed.join(records, _KEY, "left").to(CHANGE), version
        )
        self._note_last_export()
        return written

    def _note_last_export(self) -> None:
        """Apply the last completed export to ``exported`` exactly once, even after a crash."""
        for part in self.changes.live_parts()[-1:]:
            changes = self.changes.read([part])
            is_delete = F.col("change") == "delete"
            upserts = _with_fingerprint(changes.filter(~is_delete))
            self.exported.upsert(upserts, part.label, delete=changes.filter(is_delete))

    def _records(self) -> DataFrame:
        vectors = self.stores.vectors.read().select(
            F.lit("vectors").alias("store"),
            "id",
            "metadata.*",
            F.col("values").alias("embedding"),
        )
        metadata = self.stores.metadata.read().withColumn("store", F.lit("metadata"))
        return vectors.unionByName(
            metadata.drop("provenance"), allowMissingColumns=True
        )


def _with_fingerprint(records: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, so equal vectors serialize identically.
    values = F.transform("embedding", lambda value: value + 0.0).alias("values")
    return records.withColumn(
        "fingerprint", F.sha2(json_object(*COMPANY_FIELDS, values), 256)
    )


def push_changes(
    stores: Stores,
    state_dir: str,
    upserts: tuple[Sink, Sink],
    removals: tuple[Sink, Sink] | None,
    out: Outputs,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Incrementally sync a hosted vector index and metadata table; return the ``push_report``.

    ``state_dir`` holds a fingerprint of each record that both sinks have acknowledged, so only
    new, changed or previously failed records are sent. Ids deleted from the stores are also
    deleted remotely, or reported as ``to_remove`` if ``removals`` is None. A record's fingerprint
    is cleared before it is sent, so an interrupted push leaves no remote record untracked.
    """
    push_state = KeyedTable(stores.spark, state_dir, PUSHED, ["id"])
    flattened = stores.vectors.read().select(
        "*", "metadata.*", F.col("values").alias("embedding")
    )
    records = _with_fingerprint(flattened).select(*PUSHED.names, "values", "metadata")
    compared = records.to(PUSHED).join(
        push_state.read().toDF("id", "held"), "id", "full"
    )
    is_unchanged = F.coalesce(F.col("fingerprint") == F.col("held"), F.lit(False))
    pending_ids = push_state.upsert(compared.filter(~is_unchanged).select("id")).select(
        "id"
    )

    upsert_results = push_records(
        records.join(pending_ids, "id", "left_semi"), *upserts, retries
    )
    deletes = pending_ids.join(records, "id", "left_anti").withColumn(
        "outcome", F.lit("to_remove")
    )
    if removals:
        deletes = push_removals(deletes, *removals, retries)
    results = upsert_results.drop("values").unionByName(
        deletes, allowMissingColumns=True
    )
    report = out.save("push_report", results)
    outcome = F.col("outcome")
    push_state.upsert(
        report.filter(outcome == "stored"), delete=report.filter(outcome == "removed")
    )
    return report


def export_store_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stores_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Upsert, rekey and purge the stores, then export the net changes.

    A new feed assumes the replica already matches the stores. ``change`` is ``insert``, ``update``
    or ``delete``; a record that was rewritten unchanged, or inserted then deleted, yields no row.
    """
    out = Outputs.of("export_store_changes", spark, out_dir)
    stores = Stores.under(out, stores_dir, origin=data_dir)
    feed = ChangeFeed(stores, export_dir or out.path("export"))
    feed.assume_exported()
    for job in (
        upkeep.upsert_both_stores,
        upkeep.rekey_stored_sites,
        upkeep.purge_dead_sites,
    ):
        job(spark, data_dir, out.folder, stores.folder)
    return feed.export()


def migrate_stores(
    old: Stores, new: Stores, responses: DataFrame, embedder: Embedder, out: Outputs
) -> DataFrame:
    """Backfill new stores by re-embedding each old record's crawled page; return each ``outcome``.

    Ids and company fields are preserved. The old stores are never modified, so they stay
    searchable until the new ones are complete, and an interrupted run can be retried. Records that
    are not ``migrated`` are added to the company queue to be refetched.
    """
    new.bind_model(embedder)
    is_same_path = files.qualify_path(old.spark, old.folder) == files.qualify_path(
        new.spark, new.folder
    )
    if is_same_path or not files.exists(new.spark, f"{new.folder}/model"):
        raise ValueError(f"{new.folder} holds other stores: migrate into a new folder")
    records = old.vectors.read().select("id", "metadata.*")
    sites = records.select("company_website").dropna().distinct()
    valid_text = F.when(F.isnull("failure"), F.col("scraped_text"))
    embedded = embed_text(
        scrape_sites(sites, StoredCrawl(responses)), embedder, valid_text
    )
    outcome = (
        F.when(F.isnull("response_id"), NO_PAGE)
        .when(F.isnull("embeddings"), F.coalesce("failure", F.lit(EMBED_FAILED)))
        .otherwise(MIGRATED)
    )
    site_results = out.save("sites", embedded.drop("scraped_text"))
    labeled = lookup(records, site_results, ["company_website"], "id").withColumn(
        "outcome", outcome
    )
    migrated = labeled.filter(F.col("outcome") == MIGRATED).select(
        "id",
        F.col("embeddings").alias("values"),
        F.struct(*COMPANY_FIELDS).alias("metadata"),
        provenance(labeled, "migration"),
    )
    new.metadata.replace(to_metadata_records(new.vectors.replace(migrated)))
    outcomes = out.save(
        "outcomes", labeled.select("id", *COMPANY_FIELDS, "response_id", "outcome")
    )
    requeue_companies(outcomes.filter(F.col("outcome") != MIGRATED), out)
    return outcomes


def migrate_store_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stores_dir: str | None = None,
    new_stores_dir: str | None = None,
    embedder: Embedder = Embedder(WordHashModel()),
    queues_dir: str | None = None,
) -> DataFrame:
    """Migrate the vector store to another model using the stored crawl; return one row per old id.

    ``outcome`` is ``no_page``, ``text_too_short`` or ``migrated``. Only migrated rows have an
    ``embedding``, read back from the new store, which rejects any other model from then on.
    """
    out = Outputs.of("migrate_store_model", spark, out_dir, queues_dir)
    old = Stores.under(out, stores_dir, origin=data_dir)
    new = Stores(spark, new_stores_dir or out.path("new_stores"))
    outcomes = migrate_stores(
        old, new, read_table(spark, data_dir, "site_responses"), embedder, out
    )
    new_vectors = new.vectors.read().select("id", F.col("values").alias("embedding"))
    return outcomes.join(new_vectors, "id", "left")
