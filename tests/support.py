"""Test helpers for building inputs, comparing results and computing brute-force expected values."""

import hashlib
import math
import os
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from sitevec.schemas import COMPANY_FIELDS, TABLE_SCHEMAS

CSV_HEADER = ",".join(COMPANY_FIELDS)


class InputTables:
    """A directory of Parquet input tables, registered as DuckDB views."""

    def __init__(self, folder):
        self.dir = str(folder)
        self.duck = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self.duck.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def sql(self, query):
        return self.duck.sql(query).to_arrow_table().to_pylist()


def write_tables(folder, **tables):
    """Write lists of dicts as Parquet input tables. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return InputTables(folder)


def make_input_df(spark, table_name, records):
    """Build a DataFrame from dicts using the named input table's schema."""
    table = pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name]))
    return spark.createDataFrame(table, TABLE_SCHEMAS[table_name])


def rows(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_key
    )


def evaluate_column(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"n int, value {data_type}"
    ).coalesce(1)
    return [
        result for _, result in sorted(df.select("n", function(df.value)).collect())
    ]


def assert_rows_equal(actual, expected):
    """Assert that rows match, ignoring row order and floating-point rounding error."""
    actual = actual if isinstance(actual, list) else rows(actual)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(sorted(actual, key=_key), sorted(expected, key=_key)):
        assert list(got) == list(want), f"columns {list(got)} instead of {list(want)}"
        mismatches = {
            name: (got[name], v)
            for name, v in want.items()
            if not _approx_equal(got[name], v)
        }
        assert not mismatches, f"(got, wanted) is {mismatches} in the row {want}"


def _key(value):
    if isinstance(value, dict):
        exact_fields_first = sorted(
            value, key=lambda name: (isinstance(value[name], float | list), name)
        )
        return 3, [_key(value[name]) for name in exact_fields_first]
    if isinstance(value, list | tuple):
        return 3, [_key(item) for item in value]
    if isinstance(value, datetime):
        return 1, value.timestamp()
    if value is None:
        return 0, 0
    return (1, value) if isinstance(value, int | float) else (2, str(value))


def _approx_equal(left, right):
    if type(left) is not type(right):
        return False
    if isinstance(left, dict):
        return left.keys() == right.keys() and all(
            _approx_equal(left[k], right[k]) for k in left
        )
    if isinstance(left, list):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    if isinstance(left, float):
        return (
            math.isclose(left, right, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def at(seconds=0.0):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def company(website, name="Acme", size="11-50", location="Oslo"):
    return dict(zip(COMPANY_FIELDS, (name, website, size, location)))


def group_records(records, key):
    groups = defaultdict(list)
    for record in records:
        groups[record[key]].append(record)
    return groups


@cache
def _load_tokenizer():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def cut_text(text, max_tokens=8000):
    """Return the token count and truncated text, using a different library than the jobs use."""
    ids = _load_tokenizer().encode(text, add_special_tokens=False).ids
    return len(ids), (
        text if len(ids) <= max_tokens else _load_tokenizer().decode(ids[:max_tokens])
    )


def word_vector(text):
    vector = [0.0] * 256
    for word in cut_text(text or "")[1].split():
        word_hash = int(hashlib.md5(word.encode()).hexdigest()[:8], 16)
        vector[word_hash % 256] += 1 if word_hash < 2**31 else -1
    return vector


def unit_vectors(records, key, column):
    """Return the sorted keys and L2-normalised vectors of the records with a valid vector."""
    vectors_by_key = {}
    for record in records:
        vector = np.array((record[column] or [])[:256], float)
        if len(vector) == 256 and np.isfinite(vector).all() and vector.any():
            vectors_by_key[record[key]] = vector / np.linalg.norm(vector)
    keys = sorted(vectors_by_key)
    return keys, np.array([vectors_by_key[k] for k in keys]).reshape(-1, 256)


def best(ids, scores, k):
    """Return the top ``k`` (id, rounded score) pairs, breaking ties by id."""
    scored = [(key, round(float(score), 6)) for key, score in zip(ids, scores)]
    return sorted(scored, key=lambda pair: (-pair[1], pair[0]))[: max(k, 0)]


def make_clustered_vectors(n, seed=0, clusters=12, noise=0.8):
    """Generate ``n`` unit vectors clustered around fixed random centroids."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).standard_normal((clusters, 256))
    points = centroids[np.arange(n) % clusters] + noise * rng.standard_normal((n, 256))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_vector_df(spark, matrix, key="id"):
    """Convert a matrix to a DataFrame with zero-padded string keys and a ``vector`` column."""
    keys = [f"{i:06d}" for i in range(len(matrix))]
    vectors = pa.array(list(matrix), pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({key: pa.array(keys, pa.string()), "vector": vectors})
    )


def make_vector_records(spark, **vectors):
    """Build vector store records, using each keyword as both the id and the website."""
    records = [
        (key, vector, tuple(company(key).values())) for key, vector in vectors.items()
    ]
    fields = ", ".join(f"{name} string" for name in company(""))
    return spark.createDataFrame(
        records, f"id string, values array<double>, metadata struct<{fields}>"
    )


def check_hits_and_get_recall(hits, queries, corpus, query_key, hit_key, k=10):
    """Validate the ranks, ids and scores of approximate search hits, and return recall@k."""
    (query_ids, query_vectors), (ids, vectors) = queries, corpus
    index_by_id = {key: i for i, key in enumerate(ids)}
    hits_by_query = group_records(hits, query_key)
    true_positives = 0
    assert sorted(hits_by_query) == query_ids
    for query_id, query in zip(query_ids, query_vectors):
        scores = (vectors @ query).round(6)
        candidate_scores = (
            np.delete(scores, index_by_id[query_id])
            if query_id in index_by_id
            else scores
        )
        ranked = sorted(
            hits_by_query[query_id], key=lambda hit: (-hit["score"], hit[hit_key])
        )
        assert [hit["rank"] for hit in ranked] == list(
            range(1, min(k, len(candidate_scores)) + 1)
        )
        assert len({hit[hit_key] for hit in ranked} - {query_id}) == len(ranked)
        assert all(
            abs(hit["score"] - scores[index_by_id[hit[hit_key]]]) < 1e-9
            for hit in ranked
        )
        kth_score = np.sort(candidate_scores)[-len(ranked)]
        true_positives += sum(hit["score"] >= kth_score - 1e-9 for hit in ranked)
    return true_positives / len(hits)
