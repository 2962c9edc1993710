"""Tests for the HTTP clients, using in-process stub sessions. All API keys and hosts are fake."""

import io
import json
from dataclasses import replace

import pytest
import requests
from pyspark.errors import PythonException

from sitevec import cli
from sitevec.operators import retry
from sitevec.operators.fetch import LiveWeb
from sitevec.operators.retry import ConfigurationError, RetryPolicy
from sitevec.plans import hosted
from sitevec.sources.hosted import (
    EnvironmentKey,
    HostedModel,
    HostedStore,
    ScrapingProxy,
    Service,
)
from sitevec.sources.outputs import Outputs
from sitevec.sources.stores import Stores
from tests.support import (
    at,
    company,
    rows,
    sha256,
    collect_tuples,
    make_vector_records,
    write_tables,
)

NO_BACKOFF = RetryPolicy(pause=0)


def service(handler, key=lambda: "made-up-key"):
    """Build a client that routes requests to ``handler(**kwargs)``, which returns a status code,
    a body and optionally headers."""

    class Session:
        def request(self, method, url, **kwargs):
            response = requests.Response()
            response.status_code, text, *headers = handler(**kwargs)
            response.headers.update(*headers)
            response.raw = io.BytesIO(text.encode())
            return response

    return Service("https://service.invalid", key, connect=Session)


def listed(folder, *websites):
    listings = [{"seq": n} | company(website) for n, website in enumerate(websites)]
    return write_tables(folder, company_rows=listings).dir


def test_proxy_receives_expected_params_and_errors_omit_api_key(spark, tmp_path):
    def handler(params, timeout):
        if "slow" in params["url"]:
            raise requests.Timeout(f"no answer to {params}")
        return 200, json.dumps(params | {"timeout": timeout}, ensure_ascii=False)

    transport = LiveWeb(ScrapingProxy(service(handler)), sleep=lambda seconds: None)
    pages = hosted.fetch_live_pages(
        spark, listed(tmp_path, "ü.test/x", "ü.test", "slow.test"), transport
    )
    timed_out, fetched = rows(pages.orderBy("company_website"))
    expected_params = {
        "api_key": "made-up-key",
        "url": "https://www.ü.test",
        "render_js": "false",
    }
    assert json.loads(fetched["html"]) == expected_params | {"timeout": 30}
    assert (timed_out["attempts"], timed_out["error_text"]) == (
        3,
        "ServiceError: Timeout",
    )


def test_api_key_header_is_configurable_and_auth_failure_is_not_retried():
    def handler(headers, **kwargs):
        return (200 if headers.get("X-Key") == "made-up-key" else 401), ""

    authorised_store = HostedStore(
        replace(service(handler), key_header="X-Key"), "items"
    )
    assert NO_BACKOFF.call_each(authorised_store, ["{}"]) == [None]
    with pytest.raises(ConfigurationError):
        NO_BACKOFF.call_each(HostedStore(service(handler), "items"), ["{}"])


@pytest.mark.parametrize("status", [429, 503])
def test_throttled_batch_is_not_split_and_honours_retry_after(monkeypatch, status):
    requests_made, delays = [], []
    monkeypatch.setattr(retry.time, "sleep", delays.append)

    def handler(data, **kwargs):
        requests_made.append(data)
        return status, "", {"Retry-After": "7"}

    results = RetryPolicy().call_each(
        HostedStore(service(handler), "items"), ["{}"] * 100
    )
    assert {str(result) for result in results} == {f"status {status}"}
    assert len(requests_made) == 4 and delays == [7, 7, 7]


def test_bad_item_is_isolated_in_few_requests():
    requests_made = []

    def handler(data, **kwargs):
        requests_made.append(data)
        return (400 if b"bad" in data else 200), ""

    results = NO_BACKOFF.call_each(
        HostedStore(service(handler), "items"), ["{}"] * 99 + ["bad"]
    )
    assert results[:99] == [None] * 99 and results[99] and len(requests_made) == 22


def test_proxy_auth_failure_is_distinguished_from_target_site_401():
    def handler(params, timeout):
        return (401 if params["url"] or params["api_key"] == "wrong" else 400), ""

    assert ScrapingProxy(service(handler))("https://www.a.test").status_code == 401
    with pytest.raises(ConfigurationError, match="proxy refused"):
        ScrapingProxy(service(handler, lambda: "wrong"))("https://www.a.test")


def test_missing_api_key_fails_job(spark, tmp_path):
    transport = LiveWeb(
        ScrapingProxy(service(None, EnvironmentKey("SITEVEC_TEST_UNSET")))
    )
    with pytest.raises(PythonException, match="SITEVEC_TEST_UNSET is not set"):
        hosted.fetch_live_pages(spark, listed(tmp_path, "a.test"), transport)


def test_hosted_model_failure_is_isolated_to_its_row(spark, tmp_path):
    json_dumps = json.dumps

    def handler(json, headers, timeout):
        if (
            "poison" in json["input"]
            or headers["Authorization"] != "Bearer made-up-key"
        ):
            return 400, ""
        data = [
            {
                "index": index,
                "embedding": [float(dim == len(text)) for dim in range(1536)],
            }
            for index, text in enumerate(json["input"])
        ]
        return 200, json_dumps({"data": data[::-1]})

    values = ["a", "poison", " ", None, "b" * 1000]
    scraped = [{"seq": n, "scraped_text": text} for n, text in enumerate(values)]
    data_dir = write_tables(tmp_path, scraped_companies=scraped).dir
    model = HostedModel(service(handler), "test-model")
    results = rows(
        hosted.embed_with_hosted_model(spark, data_dir, model, None, NO_BACKOFF).sort(
            "seq"
        )
    )
    lengths = [row["embedding"] and row["embedding"].index(1) for row in results]
    assert lengths == [1, None, None, None, 1000]
    assert results[1]["error_text"] == "ServiceError: status 400"


def test_push_reports_failures_and_writes_metadata_only_after_vector(spark, tmp_path):
    def make_store(payload_key, rejected_website):
        def handler(data, **kwargs):
            if rejected_website in data.decode():
                return 500, ""
            for record in json.loads(data)[payload_key]:
                (tmp_path / f"{payload_key}-{record['id']}").write_text(
                    json.dumps(record)
                )
            return 200, ""

        return HostedStore(service(handler), payload_key)

    embedded = [
        {"seq": n, "sent_at": at(), "embeddings": [float(n)]} | company(website)
        for n, website in enumerate(["a.test", "a.test", "b.test", "c.test", None])
    ]
    data_dir = write_tables(tmp_path, embedded_companies=embedded).dir
    sinks = make_store("vectors", "b.test"), make_store("items", "c.test")
    report = hosted.push_to_hosted_stores(spark, data_dir, *sinks, retries=NO_BACKOFF)
    expected = [(1, "stored"), (2, "vector_lost"), (3, "metadata_lost"), (4, "invalid")]
    assert collect_tuples(report, "seq", "outcome") == expected

    record_id = sha256("a.test")
    vector = json.loads((tmp_path / f"vectors-{record_id}").read_text())
    assert vector == {"id": record_id, "values": [1.0], "metadata": company("a.test")}
    [metadata_file] = tmp_path.glob("items-*")
    assert json.loads(metadata_file.read_text()) == {"id": record_id} | company(
        "a.test"
    )


def test_push_sends_only_unsynced_changes(spark, tmp_path, out, monkeypatch):
    def make_client(url, *keys):
        def handler(data, **kwargs):
            [(payload_key, items)] = json.loads(data).items()
            if (
                url == "table"
                and b"flaky" in data
                and not (tmp_path / "recovered").exists()
            ):
                return 500, ""
            for item in items:
                record_id, content = (
                    (item, "")
                    if payload_key == "ids"
                    else (item["id"], json.dumps(item))
                )
                (tmp_path / f"{url}-{record_id}").write_text(content)
            return 200, ""

        return service(handler)

    def push(*extra_args):
        target_args = ["--vectors", "index", "KEY", "--metadata", "table", "KEY"]
        cli.main(
            [
                "push",
                "--stores",
                stores.folder,
                "--out",
                out.folder,
                *target_args,
                *extra_args,
            ],
            spark,
        )
        return dict(collect_tuples(out.table("push_report").read(), "id", "outcome"))

    def read_hosted_store(url):
        texts = filter(None, (file.read_text() for file in tmp_path.glob(f"{url}-*")))
        return {item["id"]: item.get("values") for item in map(json.loads, texts)}

    def send_and_crash(outputs, name, report):
        report.collect()
        raise OSError("made-up write error")

    monkeypatch.setattr(cli, "_service", make_client)
    stores = Stores.under(out)
    stores.upsert_vectors(
        make_vector_records(spark, same=[1.0], moved=[2.0], flaky=[3.0])
    )
    assert push() == {"same": "stored", "moved": "stored", "flaky": "metadata_lost"}

    (tmp_path / "recovered").touch()
    stores.upsert_vectors(make_vector_records(spark, moved=[4.0], brief=[5.0]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="write error"):
        patch.setattr(Outputs, "save", send_and_crash)
        push()
    reverted = make_vector_records(spark, moved=[2.0])
    stores.vectors.upsert(reverted, delete=make_vector_records(spark, brief=[]))
    assert push() == {"moved": "stored", "flaky": "stored", "brief": "to_remove"}
    assert push("--removals", "index/remove", "table/remove") == {"brief": "removed"}
    assert push() == {}
    assert read_hosted_store("index") == {"same": [1.0], "moved": [2.0], "flaky": [3.0]}
    assert read_hosted_store("table").keys() == read_hosted_store("index").keys()
