"""Small edge-case input tables that are much dirtier than production data.

All data is synthetic, including the corrupted files and messages. It is heavily skewed: a single
site, object key, message, text and vector each account for about a third of their table, and many
timestamps are tied.
"""

import csv
import io
import json
import math
import random
from codecs import BOM_UTF8
from urllib.parse import quote_plus

import numpy as np

from sitevec.schemas import COMPANY_FIELDS
from tests.support import at, sha256

HOSTS = [f"site{number}.example" for number in range(150)]
HOT_HOST = "hot.example"
NAMES = [
    "Acme",
    "ACME",
    " acme ",
    'The "Best", Ltd',
    "two\nlines",
    "Ünï 公司",
    "",
    " ",
    None,
]
SIZES = [
    "1-10",
    "11-50",
    "500+",
    "NA",
    "7",
    " 200 ",
    "-4",
    "1_000",
    "４５",
    "45.0",
    "",
    None,
]
LOCATIONS = ["Oslo", "oslo", "Oslo ", "Lima, Peru", "NA", "*", " ", "", None]
URL_TEMPLATES = [
    "{}",
    "www.{}/a",
    "http://{}",
    "https://www.{}/",
    "https://www.{}",
] * 3 + [
    " {}",
    "{}:8080",
    "{}?q=1",
    "HTTP://{}",
    "//{}",
    "www.www.{}",
]
QUEUED_VECTORS = [[1, 2.5], [0.0], [], ["1"], [1, None], [0.1] * 256]
PARKED_PAGE_TEXT = "This domain is parked and may be for sale. " * 4


class Maker:
    def __init__(self):
        self.random = random.Random(1)
        self.pick = self.random.choice
        self.normal = np.random.default_rng(1).standard_normal
        self.trades = self.normal((6, 1536))

    def chance(self, probability):
        return self.random.random() < probability

    def host(self):
        return HOT_HOST if self.chance(1 / 3) else self.pick(HOSTS)

    def time(self):
        day_offset = self.pick([0, 0, 1, 7, 8, 15, 37, 45]) * 86_400
        return at(
            day_offset
            + self.pick([0, 3600, 7200, 82_800])
            + self.random.randrange(60) * 30
        )

    def company(self, raw=False):
        url_template = (
            self.pick(URL_TEMPLATES) if raw or self.chance(0.1) else "https://www.{}"
        )
        website = (
            self.pick(["", None])
            if self.chance(0.05)
            else url_template.format(self.host())
        )
        if self.chance(0.5):
            return dict(zip(COMPANY_FIELDS, ("Acme", website, "11-50", "Oslo")))
        name, size, location = map(self.pick, (NAMES, SIZES, LOCATIONS))
        return dict(zip(COMPANY_FIELDS, (name, website, size, location)))

    def text(self):
        if self.chance(1 / 3):
            return PARKED_PAGE_TEXT
        if self.chance(0.25):
            return self.pick(
                ["", "  \x1f", "x" * 99, "y" * 100, "😀" * 50, "<|endoftext|>"]
            )
        n_words = 9000 if self.chance(0.02) else self.random.randrange(10, 60)
        return self.pick([" ", " \t"]).join(
            f"w{self.random.randrange(90)}" for _ in range(n_words)
        )

    def vector(self, dims=256):
        if self.chance(1 / 3):
            return self.trades[0, :dims].tolist()
        values = (
            (self.pick(self.trades) + 0.7 * self.normal(1536))[:dims] / 20
        ).tolist()
        if self.chance(0.75):
            return values
        non_finite = [
            [bad_value, *values[1:]]
            for bad_value in (None, math.nan, math.inf, -math.inf)
        ]
        size_variants = [
            [],
            values[:9],
            [*values, math.nan],
            [0.0] * 256 + values[256:],
        ]
        return self.pick(
            [
                *non_finite,
                *size_variants,
                [-1e9 * x for x in values],
                [1e-9 * x for x in values],
            ]
        )

    def upload(self, object_id):
        columns = [*COMPANY_FIELDS, self.pick(["notes", "location"])]
        self.random.shuffle(columns)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.pick(["\n", "\r\n", "\n\n"]))
        writer.writerow(columns[self.chance(0.15) :])
        for _ in range(self.pick([0, 1, 5, 30])):
            record = [self.company(raw=True).get(name) for name in columns] + [
                "surplus"
            ]
            writer.writerow(record[: self.pick([5, 5, 5, 2, 6])])
        content = buffer.getvalue().encode()
        object_key = self.pick(
            ["a b+c%.csv", "_ü.csv", ".d/e.csv", "f.CSV", "g.txt", f"{object_id}.csv"]
        )
        return {
            "object_id": object_id,
            "bucket_name": self.pick(["main", "main", "other"]),
            "object_key": "hot.csv" if self.chance(1 / 3) else object_key,
            "uploaded_at": self.time(),
            "file_bytes": self.pick(
                [content] * 8 + [BOM_UTF8 + content, content + b"\xfc", b""]
            ),
        }

    def notice(self, notice_id, uploads):
        sampled_uploads = [self.pick(uploads) for _ in range(self.pick([1, 1, 1, 3]))]
        events = [
            _file_event(upload["bucket_name"], quote_plus(upload["object_key"]))
            for upload in sampled_uploads
        ]
        bad_key_event = _file_event("main", self.pick([5, "%zz%.csv"]))
        events += self.pick([[], [], [], [None], [bad_key_event], [{"s3": "x"}]])
        received_at = self.pick(
            [sampled_uploads[0]["uploaded_at"], at(86_400), at(86_400 * 8)]
        )
        payload = self.envelope(events)
        return {"notice_id": notice_id, "received_at": received_at, "payload": payload}

    def envelope(self, records):
        payload = json.dumps({"Records": records})
        malformed = [
            None,
            payload[:-9],
            f"[{payload}]",
            '{"Records": []}',
            '{"Records": 1}',
            "{}",
        ]
        return self.pick(malformed) if self.chance(0.1) else payload

    def delivery(self, delivery_id):
        queue = self.pick(["company", "embedding", "vector", "metadata", "unknown"])
        records = [self.queue_record(queue) for _ in range(self.pick([1, 1, 3]))]
        return {
            "delivery_id": delivery_id,
            "queue_name": queue,
            "delivered_at": self.time(),
            "envelope": self.envelope(records),
        }

    def queue_record(self, queue):
        fields_by_queue = {
            "embedding": {"scraped_text": self.text()},
            "vector": {"embeddings": self.pick(QUEUED_VECTORS)},
            "metadata": {"id": sha256(f"https://www.{self.host()}")},
        }
        body = self.company() | fields_by_queue.get(queue, {"embeddings": "ignored"})
        if self.chance(0.1):
            del body[self.pick(list(body))]
        if self.chance(0.2):
            body[self.pick(list(body))] = self.pick([None, 50, True])
        body_json = json.dumps(body)
        sent_timestamp = self.pick(["1740787200000", "0", "12x", "1" * 16, 17, None])
        record = {"messageId": f"m{self.random.randrange(300)}", "body": body_json}
        record["attributes"] = self.pick(
            [{"SentTimestamp": sent_timestamp}] * 5 + ["none"]
        )
        malformed = [
            None,
            3,
            {"body": body_json},
            {**record, "body": body},
            {**record, "body": body_json[:-1]},
        ]
        duplicate = {
            "messageId": "hot",
            "body": json.dumps(dict.fromkeys(COMPANY_FIELDS, "hot")),
        }
        return (
            duplicate
            if self.chance(1 / 3)
            else self.pick(malformed) if self.chance(0.15) else record
        )

    def response(self, response_id):
        body = self.text().replace("<", "&lt;")
        page = f"<html><script>var n = {response_id};</script><p>{body}</p></html>"
        return {
            "response_id": response_id,
            "url": f"https://www.{self.host()}",
            "fetched_at": self.time(),
            "elapsed_ms": None if self.chance(0.1) else self.random.randrange(30_000),
            "status_code": self.pick([200, 200, 200, 404, 404, 410, 410, 429, None]),
            "html": None if self.chance(0.05) else page,
        }

    def request(self, request_id):
        examples = [
            self.company(raw=True)["company_website"]
            for _ in range(self.pick([0, 1, 4]))
        ]
        return {
            "request_id": request_id,
            "requested_at": self.time(),
            "query_text": None if self.chance(0.1) else self.text(),
            "query_vector": None if self.chance(0.1) else self.vector(1536),
            "example_websites": self.pick([examples, examples * 2, None]),
            "size_bands": self.pick(
                [None, [], [None], ["11-50"], ["NA", "500+", None]]
            ),
            "location": self.pick([None, None, "Oslo", "NA", "nowhere"]),
            "top_k": self.pick([None, -1, 0, 1, 5, 2**31 - 1]),
        }

    def messages(self, n, field, make_value):
        records = [
            {
                "seq": seq,
                "sent_at": self.time(),
                field: None if self.chance(0.05) else make_value(),
            }
            | self.company()
            for seq in _make_ids(n)
        ]
        return records + self.random.sample(records, n // 10)


def _file_event(bucket, key):
    return {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}


def _make_ids(n):
    return range(2**53, 2**53 + 3 * n, 3)


def build():
    """Generate the rows of every input table, keyed by table name."""
    maker = Maker()
    uploads = [maker.upload(object_id) for object_id in _make_ids(70)]
    notices = [maker.notice(notice_id, uploads[:50]) for notice_id in _make_ids(900)]
    companies = [maker.company(raw=maker.chance(0.5)) for _ in range(700)]
    companies_by_id = {
        sha256(c["company_website"] or str(maker.random.random())): c for c in companies
    }
    return {
        "csv_objects": uploads,
        "upload_notices": notices + notices[:20],
        "company_rows": [
            {
                "seq": seq,
                "list_id": maker.pick([0] * 9 + [*range(20)]),
                "listed_at": maker.time(),
            }
            | maker.company(raw=True)
            for seq in _make_ids(2000)
        ],
        "site_responses": [
            maker.response(response_id) for response_id in _make_ids(2400)
        ],
        "queue_deliveries": [
            maker.delivery(delivery_id) for delivery_id in _make_ids(600)
        ],
        "scraped_companies": maker.messages(700, "scraped_text", maker.text),
        "embedded_companies": maker.messages(700, "embeddings", maker.vector),
        "model_replies": [
            {"reply_id": reply_id, "replied_at": at(), "embedding": maker.vector(1536)}
            | maker.company()
            for reply_id in _make_ids(60)
        ],
        "stored_vectors": [
            {"id": key, "embedding": maker.vector()}
            | {"metadata": None if maker.chance(0.1) else fields}
            for key, fields in companies_by_id.items()
            if maker.chance(0.9)
        ],
        "stored_metadata": [
            {"id": key} | maker.pick([fields] * 6 + [{}, maker.company()])
            for key, fields in companies_by_id.items()
            if maker.chance(0.9)
        ],
        "search_requests": [maker.request(request_id) for request_id in _make_ids(50)],
        "sector_labels": [
            {
                "label_id": label_id,
                "labelled_at": at(),
                "id": maker.pick(list(companies_by_id)),
            }
            | {"sector": maker.pick(["food", "steel", None])}
            for label_id in _make_ids(150)
        ],
    }
