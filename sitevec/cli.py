"""Command-line interface to load company lists, search the stores, and run any job by name."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec import plans, streaming
from sitevec.models.tokenizers import BpeTokenizer
from sitevec.models.topics import TopicModel
from sitevec.operators import search
from sitevec.operators.embedding import Embedder, embed_text
from sitevec.operators.fetch import LiveWeb, RecordedWeb, StoredCrawl, Transport
from sitevec.plans.handover import ChangeFeed, migrate_stores, push_changes
from sitevec.plans.loads import load_folder
from sitevec.schemas import TABLE_SCHEMAS
from sitevec.session import build_session, preferring
from sitevec.sources import files, hosted
from sitevec.sources.buckets import Buckets
from sitevec.sources.outputs import Outputs, Table, write_for_lookups
from sitevec.sources.stores import Stores
from sitevec.sources.uploads import small_file_settings
from sitevec.streaming.runs import await_all
from sitevec.streaming.uploads import start_loading, start_loading_from_notices


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public ``plans`` and ``streaming`` functions requiring only ``spark, data_dir``."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(function).parameters.values()
                required = [p.name for p in parameters if p.default is p.empty]
                if required == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(arguments)
    if options.command == "jobs":
        lines = [
            f"{name:30}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in jobs().items()
        ]
        print("\n".join(lines).replace("``", "'"))
    else:
        options.action(spark or build_session(options.master), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    dir_args = {
        "out_dir": options.out,
        "stores_dir": options.stores,
        "queues_dir": options.queues,
    }
    accepted_params = dir_args.keys() & inspect.signature(job).parameters.keys()
    result_df = job(
        spark, options.data, **{name: dir_args[name] for name in accepted_params}
    )
    if options.out:
        result_df = Outputs(spark, options.out).save(
            f"results/{options.job}", result_df
        )
    result_df.show(truncate=40)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    transport = _build_transport(spark, options)
    embedder = _build_embedder(options)
    load_folder(
        spark, options.uploads, options.stores, transport, embedder, options.out
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = Outputs(spark, options.out)
    dirs = options.stores, options.checkpoint or outputs.path("checkpoints/load")
    load_args = (
        *dirs,
        outputs,
        _build_transport(spark, options),
        _build_embedder(options),
        options.every,
    )
    with preferring(spark, small_file_settings(spark)):
        if options.notices:
            await_all(
                start_loading_from_notices(
                    options.notices, Buckets(options.uploads), *load_args
                )
            )
        else:
            await_all(start_loading(spark, options.uploads, *load_args))


def _sort_crawl(spark: SparkSession, options: argparse.Namespace) -> None:
    write_for_lookups(_read_responses(spark, options.crawl), "url").parquet(options.to)


def _search(spark: SparkSession, options: argparse.Namespace) -> None:
    stores = _open_existing_stores(spark, options)
    embedder = _build_embedder(options)
    stores.check_model(embedder)
    queries_df = spark.createDataFrame(
        [(text,) for text in set(options.texts)], "query_id string"
    )
    embedded_df = embed_text(queries_df, embedder, "query_id").withColumn(
        "k", F.lit(options.k)
    )
    stored_df = stores.vectors.read().select("id", "values", "metadata")
    hits_df = search.nearest(
        search.filter_usable_vectors(embedded_df, "embeddings"),
        search.filter_usable_vectors(stored_df, "values"),
    )
    results_df = hits_df.select(
        F.col("query_id").alias("query"), "rank", "score", "metadata.*"
    )
    results_df.orderBy("query", "rank").show(
        len(options.texts) * options.k, truncate=60
    )


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    if files.names(spark, options.stores):
        raise SystemExit(f"{options.stores} is not empty")
    Stores(spark, options.stores, origin=options.data)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    stores = _open_existing_stores(spark, options)
    stores.compact()
    for table in (stores.vectors, stores.metadata):
        for path in table.log.superseded_paths():
            print(path)


def _push(spark: SparkSession, options: argparse.Namespace) -> None:
    vector_client, metadata_client = (
        _service(*args, options.key_header)
        for args in (options.vectors, options.metadata)
    )
    upsert_sinks = hosted.HostedStore(vector_client, "vectors"), hosted.HostedStore(
        metadata_client, "items"
    )
    delete_sinks = options.removals and tuple(
        hosted.HostedStore(replace(client, url=url), "ids")
        for client, url in zip((vector_client, metadata_client), options.removals)
    )
    outputs = Outputs(spark, options.out)
    destination = f"{vector_client.url} {metadata_client.url}"
    state_dir = outputs.path(f"pushed/{sha256(destination.encode()).hexdigest()}")
    report_df = push_changes(
        _open_existing_stores(spark, options),
        state_dir,
        upsert_sinks,
        delete_sinks,
        outputs,
    )
    report_df.groupBy("outcome").count().show()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    changes_df = ChangeFeed(_open_existing_stores(spark, options), options.to).export()
    changes_df.groupBy("store", "change").count().show()


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    source = _open_existing_stores(spark, options)
    target = Stores(spark, options.to)
    crawl_df = _read_responses(spark, options.crawl)
    outputs = Outputs(spark, options.out)
    migrate_stores(source, target, crawl_df, _build_embedder(options), outputs).groupBy(
        "outcome"
    ).count().show()


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    _open_existing_stores(spark, options).snapshot(options.data)


def _open_existing_stores(spark: SparkSession, options: argparse.Namespace) -> Stores:
    if not files.names(spark, options.stores):
        raise SystemExit(f"there are no stores in {options.stores}")
    return Stores(spark, options.stores)


def _build_transport(spark: SparkSession, options: argparse.Namespace) -> Transport:
    if options.proxy:
        return LiveWeb(hosted.ScrapingProxy(_service(*options.proxy)))
    responses_df = _read_responses(spark, options.crawl or options.replay)
    transport_cls = StoredCrawl if options.crawl else RecordedWeb
    return transport_cls(responses_df, selective=options.command == "watch")


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["site_responses"]).parquet(path)


def _build_embedder(options: argparse.Namespace) -> Embedder:
    tokenizer = BpeTokenizer(options.vocabulary)
    if options.hosted_model:
        url, key_env_var, model_name = options.hosted_model
        model = hosted.HostedModel(_service(url, key_env_var), model_name)
        return Embedder(model, tokenizer, batch_size=hosted.TEXTS_PER_REQUEST)
    if options.trained_model:
        model_df = Table(SparkSession.active(), options.trained_model).read()
        return Embedder(TopicModel.from_frame(model_df), tokenizer)
    return Embedder(tokenizer=tokenizer)


def _service(
    url: str, key_env_var: str, key_header: str | None = None
) -> hosted.Service:
    return hosted.Service(
        url, hosted.EnvironmentKey(key_env_var), key_header=key_header
    )


def _build_parser() -> argparse.ArgumentParser:
    store_args = argparse.ArgumentParser(add_help=False)
    store_args.add_argument(
        "--stores", required=True, help="folder of the vector and metadata stores"
    )

    model_args = argparse.ArgumentParser(add_help=False)
    model_args.add_argument(
        "--vocabulary", default=BpeTokenizer.vocabulary, help="for counting tokens"
    )
    model_group = model_args.add_mutually_exclusive_group()
    model_group.add_argument(
        "--hosted-model", nargs=3, metavar=("URL", "KEY_VARIABLE", "NAME")
    )
    model_group.add_argument(
        "--trained-model", help="text_model folder saved by train_text_embedder"
    )

    load_args = argparse.ArgumentParser(
        add_help=False, parents=[store_args, model_args]
    )
    load_args.add_argument("--uploads", required=True, help="folder tree of CSV files")
    load_args.add_argument(
        "--out", required=True, help="folder for rejects and other reports"
    )
    transport_group = load_args.add_mutually_exclusive_group(required=True)
    transport_group.add_argument(
        "--proxy", nargs=2, metavar=("URL", "KEY_VARIABLE"), help="fetch live"
    )
    transport_group.add_argument(
        "--crawl", help="Parquet responses: take each site's latest good page"
    )
    transport_group.add_argument(
        "--replay", help="Parquet responses: answer attempts with them in order"
    )

    parser = argparse.ArgumentParser(prog="sitevec", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of the Spark settings"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable | None, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "load", _load, "load a folder of company lists into the stores", load_args
    )
    watch_cmd = add_command(
        "watch", _watch, "load only the files that are new, resumably", load_args
    )
    watch_cmd.add_argument("--checkpoint", help="by default a folder under --out")
    watch_cmd.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    watch_cmd.add_argument(
        "--notices", help="follow these notifications; --uploads holds the buckets"
    )
    sort_cmd = add_command(
        "sort-crawl", _sort_crawl, "copy a crawl so that a few sites are cheap to read"
    )
    sort_cmd.add_argument("--crawl", required=True, help="Parquet responses")
    sort_cmd.add_argument(
        "--to", required=True, help="new folder for the sorted responses"
    )
    search_cmd = add_command(
        "search",
        _search,
        "show the companies nearest to some texts",
        store_args,
        model_args,
    )
    search_cmd.add_argument("texts", nargs="+")
    search_cmd.add_argument(
        "-k", type=int, default=search.DEFAULT_TOP_K, help="hits per text"
    )
    adopt_cmd = add_command(
        "adopt", _adopt, "start new stores from existing tables, in place", store_args
    )
    adopt_cmd.add_argument(
        "--data", required=True, help="folder of stored_vectors and stored_metadata"
    )
    add_command(
        "compact",
        _compact,
        "fold all upserts in, and list the folders that can go",
        store_args,
    )
    push_cmd = add_command(
        "push",
        _push,
        "send hosted stores what changed, and report every loss",
        store_args,
    )
    push_cmd.add_argument(
        "--vectors", required=True, nargs=2, metavar=("URL", "KEY_VARIABLE")
    )
    push_cmd.add_argument(
        "--metadata", required=True, nargs=2, metavar=("URL", "KEY_VARIABLE")
    )
    push_cmd.add_argument(
        "--key-header", help="send keys in this header, not as bearer tokens"
    )
    push_cmd.add_argument(
        "--removals", nargs=2, metavar="URL", help="where each store removes ids"
    )
    push_cmd.add_argument(
        "--out", required=True, help="folder for push_report and for what was sent"
    )
    export_cmd = add_command(
        "export",
        _export,
        "write what changed since the last export as JSON",
        store_args,
    )
    export_cmd.add_argument(
        "--to", required=True, help="folder of this consumer's exports"
    )
    migrate_cmd = add_command(
        "migrate",
        _migrate,
        "embed the stores anew with another model",
        store_args,
        model_args,
    )
    migrate_cmd.add_argument(
        "--crawl", required=True, help="Parquet responses that hold the pages"
    )
    migrate_cmd.add_argument("--to", required=True, help="folder of the new stores")
    migrate_cmd.add_argument(
        "--out", required=True, help="folder for outcomes and the company queue"
    )
    snapshot_cmd = add_command(
        "snapshot", _snapshot, "write the stores as input tables for jobs", store_args
    )
    snapshot_cmd.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    add_command("jobs", None, "list the jobs")
    run_cmd = add_command("run", _run, "run a job on a folder of input tables")
    run_cmd.add_argument("job", choices=jobs(), metavar="JOB")
    run_cmd.add_argument("--data", required=True, help="folder of the input tables")
    run_cmd.add_argument(
        "--out", help="folder for the result and whatever else the job writes"
    )
    run_cmd.add_argument(
        "--stores", help="the stores that the job changes; by default under --out"
    )
    run_cmd.add_argument(
        "--queues", help="the queues that the job uses; by default under --out"
    )
    return parser
