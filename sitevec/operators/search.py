"""Similarity search: the top-k candidates per query, or all candidates that reach a threshold.

Queries have ``query_id`` and ``vector`` columns, and candidates have ``id`` and ``vector``; see
``filter_usable_vectors``. A hit has ``query_id``, the candidate's non-vector columns, and the
rounded cosine similarity as ``score``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sitevec.functions.vectors import (
    DIMS,
    SCORE_DECIMALS,
    is_valid_vector,
    truncate_dims,
)
from sitevec.operators.batches import max_chunk_rows, to_matrix, normalise_rows
from sitevec.operators.tiles import compare_tiled
from sitevec.session import get_shuffle_partitions

DEFAULT_TOP_K = 10

# Limits the output batch size when most pairs match, for example among duplicates.
HITS_PER_BATCH = 1 << 15

# Bytes of candidate vectors scored at a time, limited because scoring copies them several times.
SCORED_BYTES = 2 << 20

# On large clusters, a query's hits are first merged in one group per this many shuffle partitions.
PARTITIONS_PER_MERGE = 64

_STEP = 10.0**-SCORE_DECIMALS

# Takes a block of queries and returns a function that maps a block of candidates to a score matrix.
# Excluded pairs score negative infinity.
Scorer = Callable[[pa.Table], Callable[[pa.Table], np.ndarray]]


def filter_usable_vectors(df: DataFrame, column: str, dims: int = DIMS) -> DataFrame:
    """Truncate ``column`` to ``dims`` dimensions, rename it to ``vector`` and keep the valid rows."""
    truncated = df.withColumn(column, truncate_dims(column, dims)).withColumnRenamed(
        column, "vector"
    )
    return truncated.filter(is_valid_vector("vector", dims))


def resolve_top_k(top_k: str = "top_k") -> Column:
    """Return the requested number of hits as ``k``, defaulting to ``DEFAULT_TOP_K``."""
    return F.coalesce(top_k, F.lit(DEFAULT_TOP_K)).alias("k")


def cosines(queries: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Return a function that scores each query-candidate pair by cosine similarity."""
    unit_queries = normalise_rows(to_matrix(queries["vector"]))
    return (
        lambda candidates: unit_queries
        @ normalise_rows(to_matrix(candidates["vector"])).T
    )


def make_filtered_scorer(**filters: str) -> Scorer:
    """Build a cosine scorer that excludes candidates that do not match the query's filters.

    Each keyword maps a candidate column to the query column that lists its allowed values. A null
    or empty list allows everything; any other list rejects a null field.
    """

    def scorer(queries: pa.Table) -> Callable[[pa.Table], np.ndarray]:
        score_unfiltered = cosines(queries)

        def score(candidates: pa.Table) -> np.ndarray:
            scores = score_unfiltered(candidates)
            for candidate_col, query_col in filters.items():
                scores[
                    ~_filter_mask(
                        queries[query_col].combine_chunks(), candidates[candidate_col]
                    )
                ] = -np.inf
            return scores

        return score

    return scorer


def prefix_cosines(queries: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Return a cosine scorer over each query's first ``dims`` dimensions. Zero vectors score 0."""
    query_dims = queries["dims"].to_numpy()
    vectors = to_matrix(queries["vector"])
    prefixes_by_dims = {
        dims: normalise_rows(vectors[query_dims == dims, :dims])
        for dims in set(query_dims)
    }

    def score(candidates: pa.Table) -> np.ndarray:
        candidate_vectors = to_matrix(candidates["vector"])
        scores = np.empty((len(query_dims), len(candidate_vectors)))
        for dims, prefixes in prefixes_by_dims.items():
            scores[query_dims == dims] = (
                prefixes @ normalise_rows(candidate_vectors[:, :dims]).T
            )
        return scores

    return score


@dataclass(frozen=True)
class TopKKernel:
    """A kernel that keeps each query's top ``k`` candidates, breaking ties by the smaller id."""

    scorer: Scorer = cosines

    def __call__(
        self, queries: pa.Table, blocks: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        k_values = queries["k"].to_numpy()
        # Minimum score a candidate needs for each query. It rises once the query has k hits.
        thresholds = np.where(k_values > 0, -2.0, np.inf)
        top_hits = None
        for candidates, scores in score_blocks(self.scorer, queries, blocks):
            for k in np.unique(
                k_values[(thresholds < -1) & (k_values < scores.shape[1])]
            ):
                rows = (thresholds < -1) & (k_values == k)
                thresholds[rows] = np.maximum(
                    np.partition(scores[rows], -k)[:, -k], -2.0
                )
            new_hits = _take_pairs(
                candidates,
                scores,
                np.flatnonzero(scores >= thresholds[:, None] - 2 * _STEP),
            )
            merged = (
                new_hits if top_hits is None else pa.concat_tables([top_hits, new_hits])
            )
            ranked = merged.sort_by(
                [("_row", "ascending"), ("score", "descending"), ("id", "ascending")]
            )
            rows = ranked["_row"].to_numpy()
            ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
            is_kth = ranks == k_values[rows]
            thresholds[rows[is_kth]] = ranked["score"].to_numpy()[is_kth]
            top_hits = ranked.filter(ranks <= k_values[rows])
        if top_hits is not None:
            yield _attach_query_columns(top_hits, queries, ["query_id", "k"])


@dataclass(frozen=True)
class ThresholdKernel:
    """A kernel that keeps all pairs that score at least ``min_score``."""

    min_score: float
    scorer: Scorer = cosines
    query_columns: Sequence[str] = ("query_id",)

    def __call__(
        self, queries: pa.Table, blocks: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        for candidates, scores in score_blocks(self.scorer, queries, blocks):
            hit_indices = np.flatnonzero(scores >= min_cosine_for_score(self.min_score))
            for start in range(0, len(hit_indices), HITS_PER_BATCH):
                hits = _take_pairs(
                    candidates, scores, hit_indices[start : start + HITS_PER_BATCH]
                )
                yield _attach_query_columns(hits, queries, self.query_columns)


def nearest(
    queries: DataFrame, candidates: DataFrame, scorer: Scorer = cosines
) -> DataFrame:
    """Return each query's top ``k`` candidates with a 1-based ``rank``; ``k`` is a query column.

    Each task keeps its local top hits. With many tasks, these are merged in two stages so that no
    single task receives all the hits for a query.
    """
    schema = hit_schema(queries, candidates, ["query_id", "k"])
    hits = compare_tiled(
        queries.filter(F.col("k") > 0), candidates, TopKKernel(scorer), schema
    )
    if (
        n_groups := get_shuffle_partitions(queries.sparkSession) // PARTITIONS_PER_MERGE
    ) > 1:
        hits = rank_hits(hits, F.pmod(F.hash("id"), n_groups))
    return rank_hits(hits).drop("k")


def similarity_join(
    queries: DataFrame,
    candidates: DataFrame,
    min_score: float,
    scorer: Scorer = cosines,
    query_columns: Sequence[str] = ("query_id",),
) -> DataFrame:
    """Return all pairs that score at least ``min_score``, with the given ``query_columns``."""
    schema = hit_schema(queries, candidates, query_columns)
    return compare_tiled(
        queries, candidates, ThresholdKernel(min_score, scorer, query_columns), schema
    )


def rank_hits(hits: DataFrame, *group_cols: Column) -> DataFrame:
    """Keep each query's top ``k`` hits, overall or per group, and add their ``rank``."""
    window = Window.partitionBy("query_id", *group_cols).orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= F.col("k")
    )


def hit_schema(
    queries: DataFrame, candidates: DataFrame, query_columns: Sequence[str]
) -> StructType:
    """Return the output schema of ``TopKKernel`` and ``ThresholdKernel``."""
    candidate_fields = [
        field for field in candidates.schema if field.name not in ("vector", "cell")
    ]
    query_fields = [queries.schema[name] for name in query_columns]
    return StructType(
        [*candidate_fields, StructField("score", DoubleType()), *query_fields]
    ).toNullable()


def round_scores(raw_scores: np.ndarray) -> np.ndarray:
    """Round cosines to ``SCORE_DECIMALS`` places, with halves away from zero to match Spark."""
    scaled = raw_scores * 10**SCORE_DECIMALS
    return (scaled + np.copysign(0.5, scaled)).astype(np.int64) / 10**SCORE_DECIMALS


def min_cosine_for_score(score: float) -> float:
    """Return the smallest cosine that rounds to ``score``."""
    return score - _STEP / 2


def score_blocks(
    scorer: Scorer, queries: pa.Table, blocks: Iterable[pa.Table]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield chunks of candidates, each with a score matrix that has one row per query."""
    score = scorer(queries)
    for block in blocks:
        max_rows = SCORED_BYTES * block.num_rows // max(1, block["vector"].nbytes)
        chunk_size = min(max_chunk_rows(queries), max(1, max_rows))
        for start in range(0, block.num_rows, chunk_size):
            candidates = block.slice(start, chunk_size)
            yield candidates.drop("vector"), score(candidates)


def _take_pairs(
    candidates: pa.Table, scores: np.ndarray, flat_indices: np.ndarray
) -> pa.Table:
    """Return the pairs at ``flat_indices`` as candidate rows with ``score`` and the query ``_row``."""
    rows, columns = np.divmod(flat_indices, scores.shape[1])
    pairs = candidates.take(columns).append_column(
        "score", [round_scores(scores[rows, columns])]
    )
    return pairs.append_column("_row", [rows])


def _attach_query_columns(
    pairs: pa.Table, queries: pa.Table, column_names: Sequence[str]
) -> pa.Table:
    hits = pairs.drop("_row")
    for name in column_names:
        hits = hits.append_column(name, queries[name].take(pairs["_row"]))
    return hits


def _filter_mask(choices: pa.ListArray, field_values: pa.ChunkedArray) -> np.ndarray:
    """Return a boolean matrix of whether each list in ``choices`` allows each field value."""
    flat_choices = choices.flatten()
    distinct_values = pc.unique(flat_choices).drop_null()
    # Two sentinel columns: one for nulls in a list, one for field values that are in no list.
    is_allowed = np.zeros((len(choices), len(distinct_values) + 2), bool)
    list_indices = pc.list_parent_indices(choices).to_numpy()
    is_allowed[
        list_indices,
        pc.index_in(flat_choices, distinct_values).fill_null(-2).to_numpy(),
    ] = True
    is_allowed[~is_allowed.any(axis=1)] = True
    return is_allowed[
        :, pc.index_in(field_values, distinct_values).fill_null(-1).to_numpy()
    ]
