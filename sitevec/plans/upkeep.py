"""Maintenance jobs for the vector and metadata stores: upsert, repair, migrate, purge, export."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.companies import canonical_website, website_id
from sitevec.functions.order import to_microseconds, position
from sitevec.functions.vectors import DIMS, is_finite
from sitevec.operators import export, records
from sitevec.operators.fetch import is_successful_response
from sitevec.operators.keyed import top_n_by_key, latest_by_key, split_by_range
from sitevec.schemas import COMPANY_FIELDS
from sitevec.session import run_concurrently, materialize
from sitevec.sources.inputs import read_repartitioned, read_table
from sitevec.sources.messages import requeue_companies
from sitevec.sources.outputs import KeyedTable, Outputs, Table, publish
from sitevec.sources.stores import Stores

# A site is considered gone when its latest GONE_RESPONSES responses all have one of these statuses.
GONE_RESPONSES = 3
GONE_STATUSES = (404, 410)

# Log compaction keeps every write within this retention period.
LOG_RETENTION = timedelta(hours=168)


def upsert_both_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stores_dir: str | None = None,
) -> DataFrame:
    """Upsert the embedded companies into both stores and return the stores' full outer join.

    Rows that cannot be stored are written to the ``invalid_writes`` table.
    """
    out = Outputs.of("upsert_both_stores", spark, out_dir)
    stores = Stores.under(out, stores_dir, origin=data_dir)
    embedded = read_table(spark, data_dir, "embedded_companies")
    invalid = records.invalid_writes(embedded).dropDuplicates(["seq"])
    run_concurrently(
        spark,
        lambda: stores.upsert(latest_vector_records(embedded)),
        lambda: out.save("invalid_writes", invalid),
    )
    vectors = stores.vectors.read().select(
        "id",
        F.col("values").alias("embedding"),
        F.lit(True).alias("in_vectors"),
        F.col("provenance.position")[0].alias("seq"),
    )
    metadata = stores.metadata.read().withColumn("in_metadata", F.lit(True))
    return (
        vectors.join(metadata, "id", "full")
        .select("id", "embedding", *COMPANY_FIELDS, "in_vectors", "in_metadata", "seq")
        .fillna(False)
    )


def upsert_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the embedded companies into the vector store only and return its contents."""
    out = Outputs.of("upsert_vectors", spark, out_dir)
    stores = Stores.under(out, origin=data_dir)
    stores.upsert_vectors(
        latest_vector_records(read_table(spark, data_dir, "embedded_companies"))
    )
    return stores.vectors.read().select(
        "id", F.col("values").alias("embedding"), "metadata.*"
    )


def upsert_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the embedded companies into the metadata store only and return its contents."""
    out = Outputs.of("upsert_metadata", spark, out_dir)
    stores = Stores.under(out, origin=data_dir)
    latest_records = latest_vector_records(
        read_table(spark, data_dir, "embedded_companies")
    )
    stores.upsert_metadata(records.to_metadata_records(latest_records))
    return stores.metadata.read().drop("provenance")


def latest_vector_records(embedded: DataFrame) -> DataFrame:
    """Return the latest valid write for each id as a vector record."""
    latest_writes = latest_by_key(records.filter_valid_writes(embedded), ["id"], "seq")
    return records.to_vector_records(
        latest_writes.withColumn("position", position("seq")), "embedded"
    )


def pending_vector_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that an upsert would write to the vector store (dry run)."""
    return latest_vector_records(
        read_table(spark, data_dir, "embedded_companies")
    ).drop("provenance")


def pending_metadata_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that an upsert would write to the metadata store (dry run)."""
    pending = latest_vector_records(read_table(spark, data_dir, "embedded_companies"))
    return records.to_metadata_records(pending).drop("provenance")


def repair_metadata_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stores_dir: str | None = None,
    queues_dir: str | None = None,
) -> DataFrame:
    """Reconcile the metadata store with the vector store.

    The vector store is written first, so it is the source of truth. Orphans (metadata records
    without a vector) are kept and added to the company queue for re-ingestion, at a position
    that gives any real delivery precedence.
    """
    out = Outputs.of("repair_metadata_store", spark, out_dir, queues_dir)
    stores = Stores.under(out, stores_dir, origin=data_dir)
    expected = (
        stores.vectors.read().drop("values").withColumn("has_vector", F.lit(True))
    )
    actual = stores.metadata.read().select(
        "id", F.struct(*COMPANY_FIELDS).alias("held")
    )
    action = (
        F.when(F.col("has_vector").isNull(), "orphan")
        .when(F.col("metadata").isNull(), None)
        .when(F.col("held").isNull(), "inserted")
        .when(
            records.differing_fields(F.col("metadata"), F.col("held")) != "",
            "corrected",
        )
    )
    compared = expected.join(actual, "id", "full").withColumn("action", action)
    repairs = out.save("repairs", compared.dropna(subset="action").drop("has_vector"))

    is_orphan = F.col("action") == "orphan"
    run_concurrently(
        spark,
        lambda: stores.upsert_metadata(
            records.to_metadata_records(repairs.filter(~is_orphan))
        ),
        lambda: requeue_companies(repairs.filter(is_orphan).select("held.*"), out),
    )
    repaired = stores.metadata.read().join(repairs.select("id", "action"), "id", "left")
    return repaired.drop("provenance").fillna({"action": "unchanged"})


def rekey_stored_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stores_dir: str | None = None,
) -> DataFrame:
    """Migrate records with non-canonical URLs to their canonical website and id in both stores.

    On an id collision, keep the record that already has that id, or else the one with the
    smallest old id. Returns the id mapping, which is appended to ``id_map`` before the stores are
    modified. Only changed records are written.
    """
    out = Outputs.of("rekey_stored_sites", spark, out_dir)
    stores = Stores.under(out, stores_dir, origin=data_dir)
    vector_id_map = _plan_id_changes(
        stores.vectors.read(), "metadata.company_website", "vectors"
    )
    metadata_id_map = _plan_id_changes(
        stores.metadata.read(), "company_website", "metadata"
    )
    id_map = out.table("id_map").append(vector_id_map.unionByName(metadata_id_map))

    def migrate(
        table: KeyedTable, name: str, column_updates: dict[str, Column]
    ) -> None:
        id_changes = id_map.filter((F.col("store") == name) & F.col("moves"))
        existing = (
            table.read().withColumnRenamed("id", "old_id").drop("company_website")
        )
        rekeyed = existing.join(id_changes.filter("kept"), "old_id").withColumns(
            column_updates
        )
        table.upsert(rekeyed, delete=id_changes.select(F.col("old_id").alias("id")))

    updated_metadata = F.col("metadata").withField(
        "company_website", F.col("company_website")
    )
    run_concurrently(
        spark,
        lambda: migrate(stores.vectors, "vectors", {"metadata": updated_metadata}),
        lambda: migrate(stores.metadata, "metadata", {}),
    )
    return id_map.drop("moves")


def _plan_id_changes(store: DataFrame, website_col: str, name: str) -> DataFrame:
    canonical_url = F.when(
        F.col(website_col).isNotNull(), canonical_website(website_col)
    )
    id_map = store.select(
        F.col("id").alias("old_id"),
        F.col(website_col).alias("old_site"),
        canonical_url.alias("company_website"),
    ).withColumn("id", F.coalesce(website_id("company_website"), "old_id"))
    deduplicated = top_n_by_key(
        id_map, ["id"], [F.col("old_id") != F.col("id"), "old_id"], 1
    )
    return id_map.join(deduplicated.select("old_id", "rank"), "old_id", "left").select(
        F.lit(name).alias("store"),
        "old_id",
        "id",
        "company_website",
        F.isnotnull("rank").alias("kept"),
        (F.array("old_id", "old_site") != F.array("id", "company_website")).alias(
            "moves"
        ),
    )


def purge_dead_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stores_dir: str | None = None,
) -> DataFrame:
    """Delete companies with dead websites from both stores, since regular loads never delete.

    The records are first appended to the ``archive`` table. Returns one row per deleted site.
    """
    out = Outputs.of("purge_dead_sites", spark, out_dir)
    stores = Stores.under(out, stores_dir, origin=data_dir)
    dead_sites = _find_gone_sites(read_table(spark, data_dir, "site_responses"))
    for name, table in (
        ("vector_record", stores.vectors),
        ("metadata_record", stores.metadata),
    ):
        matched = table.read().join(dead_sites.select("id"), "id", "left_semi")
        dead_sites = dead_sites.join(
            matched.select("id", F.struct("*").alias(name)), "id", "left"
        )
    to_delete = dead_sites.dropna("all", subset=["vector_record", "metadata_record"])
    archived = out.table("archive").append(to_delete)

    def delete_archived(table: KeyedTable) -> None:
        table.upsert(table.read().limit(0), delete=archived)

    run_concurrently(
        spark,
        lambda: delete_archived(stores.vectors),
        lambda: delete_archived(stores.metadata),
    )
    return archived.select(
        "id",
        "url",
        "last_success_at",
        F.isnotnull("vector_record").alias("from_vectors"),
        F.isnotnull("metadata_record").alias("from_metadata"),
    )


def _find_gone_sites(responses: DataFrame) -> DataFrame:
    newest_first = [F.desc("fetched_at"), F.desc("response_id")]
    dead_urls = (
        top_n_by_key(responses, ["url"], newest_first, GONE_RESPONSES)
        .groupBy("url")
        .agg(F.count_if(F.col("status_code").isin(*GONE_STATUSES)).alias("n_gone"))
        .filter(F.col("n_gone") == GONE_RESPONSES)
    )
    last_successes = (
        responses.filter(is_successful_response())
        .groupBy("url")
        .agg(F.max("fetched_at").alias("last_success_at"))
    )
    sites = dead_urls.join(last_successes, "url", "left")
    return materialize(sites.drop("n_gone").withColumn("id", website_id("url")), "gone")


def export_vector_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the vector table as JSON Lines upsert requests for an external bulk load.

    Returns the records read back from ``upsert_requests``, a plain folder that holds only the
    latest export. Vectors with wrong dimensions or invalid values go to the ``unexportable`` table.
    """
    out = Outputs.of("export_vector_batches", spark, out_dir)
    reason = F.when(F.size("values") != DIMS, "wrong_dims").when(
        ~is_finite("values"), "bad_values"
    )
    validated = (
        read_repartitioned(spark, data_dir, "stored_vectors")
        .withColumnRenamed("embedding", "values")
        .withColumn("reason", reason)
    )
    requests = export.upsert_requests(validated.filter(F.isnull("reason")))
    lines, _ = run_concurrently(
        spark,
        lambda: publish(requests, out.path("upsert_requests"), "text"),
        lambda: out.save("unexportable", validated.filter(F.isnotnull("reason"))),
    )
    return export.parse_request_records(lines)


def compact_vector_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the vector write log to the last week plus one older version per company.

    Valid embedded companies missing from the ``vector_log`` table are first appended in batches.
    Returns the ``compacted_log`` table.
    """
    out = Outputs.of("compact_vector_log", spark, out_dir)
    embedded = read_table(spark, data_dir, "embedded_companies")
    log = out.table("vector_log")
    for batch in split_by_range(
        log.lacking(records.filter_valid_writes(embedded), "seq"), "seq", 3
    ):
        log.append(batch)
    compacted = compact_log(log.read(), out.table("compacted_log"))
    return compacted.select(
        "seq", "id", "sent_at", *COMPANY_FIELDS, "embeddings", "is_current"
    )


def compact_log(
    log: DataFrame, target: Table, retention: timedelta = LOG_RETENTION
) -> DataFrame:
    """Write the compacted log to ``target`` and return it.

    Keeps all writes within the retention period plus the latest older write for each id. The
    source log is not modified. Raises ``RuntimeError`` if any id loses its current record.
    """
    latest_micros = log.select(F.unix_micros(F.max("sent_at"))).first()[0] or 0
    is_recent = F.unix_micros("sent_at") > latest_micros - to_microseconds(retention)
    latest_seqs = log.groupBy("id").agg(
        F.max("seq").alias("current"),
        F.max(F.when(~is_recent, F.col("seq"))).alias("older"),
    )
    # Join back on seq rather than id to avoid skew from frequently written ids.
    seqs_to_keep = latest_seqs.select(
        F.explode(F.array_distinct(F.array_compact(F.array("current", "older")))).alias(
            "seq"
        ),
        "current",
    )
    retained = (
        log.dropDuplicates(["seq"])
        .join(seqs_to_keep, "seq", "left")
        .filter(is_recent | F.isnotnull("current"))
        .withColumn("is_current", F.col("seq").eqNullSafe(F.col("current")))
    )
    compacted = target.replace(retained.drop("current"))

    row_hash = F.xxhash64("seq", "sent_at", *COMPANY_FIELDS, "embeddings")
    before = log.groupBy("id").agg(F.max_by(row_hash, "seq").alias("content"))
    after = compacted.filter("is_current").select("id", row_hash.alias("content"))
    if n_missing := before.join(after, ["id", "content"], "left_anti").count():
        raise RuntimeError(
            f"compaction into {target.path} lost the current record of {n_missing} ids"
        )
    return compacted
