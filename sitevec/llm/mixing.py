"""Mixing sources to target weights by repeating and thinning documents. Built-in functions only.

``source_sizes`` counts, the caller adds a ``weight`` to each source, ``plan_mix`` turns the weights
into repetition rates, and ``mix_sources`` emits the copies. Null is a source like any other. No
step gathers the sources in one place, so there may be as many as there are web domains.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitevec.llm.frames import join_lookup, unwrap_rows, wrap_rows
from sitevec.llm.sharding import prefix_sums
from sitevec.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A double holds this many bits of a hash exactly.
RANDOM_BITS = 53


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def compute_source_sizes(
    docs: DataFrame, size: Column, source: str = "source"
) -> DataFrame:
    """``source, source_size``: the tokens of each source. A null size counts as 0."""
    total = F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
    return docs.groupBy(F.col(source).alias("source")).agg(total)


def with_cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: the given weights, repeating, to the sources by code point with null last."""
    ranked = prefix_sums(sources, F.lit(0), [F.isnull("source"), F.col("source")])
    place = (F.col("rank") % len(weights)).cast("int")
    return unwrap_rows(
        ranked, weight=F.get(F.lit([float(weight) for weight in weights]), place)
    )


def plan_mix(sources: DataFrame, budget_share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` and ``rate`` to rows of ``source, source_size, weight``.

    The sources share ``budget_share`` times all tokens by weight. No target exceeds ``max_repeats``
    times its source; the excess is shared among the others until none does. If all are full, the
    rest of the budget stays unused. A source without tokens or a positive weight gets rate 0.
    """
    sources = materialize(sources, "sources")
    size = F.coalesce("source_size", F.lit(0))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    ceiling = size * float(max_repeats)
    per_weight = 0.0
    while True:
        full = ceiling <= weight * per_weight
        left = (
            F.sum(size) * budget_share
            - F.sum(F.when(full, size).otherwise(0)) * max_repeats
        )
        raised = sources.agg(F.try_divide(left, F.sum(F.when(~full, weight)))).first()[
            0
        ]
        if raised is None or raised <= per_weight:
            break
        per_weight = raised
    target = F.least(ceiling, weight * per_weight)
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    identity: Sequence[str] = ("doc_id",),
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Each document ``floor(rate)`` times, and once more with the rate's fraction as probability.

    Adds ``copy``, counting from 0. The draw is a hash of the seed and the ``identity`` columns, so
    reruns agree under any partitioning, and rows that are equal in those columns, nulls included,
    draw alike. Empty and null texts are repeated like the rest of their source. A source that the
    plan lacks is left out, and no documents give no rows.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 64 - RANDOM_BITS)
    drawn = wrap_rows(docs, source=F.array(source), draw=bits / float(1 << RANDOM_BITS))
    rates = plan.select(F.array("source").alias("source"), "rate")
    whole = F.floor("rate")
    copies = (whole + (F.col("draw") < F.col("rate") - whole).cast("int")).cast("int")
    repeated = join_lookup(drawn, rates, "source", "draw", "inner").select(
        "row",
        F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies - 1))).alias("copy"),
    )
    return unwrap_rows(repeated, copy=F.col("copy"))
