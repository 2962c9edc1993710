"""Match company names by the Jaccard similarity of their word sets, using prefix filtering.

Words are sorted by ascending frequency. Two sufficiently similar sets share at least one word in
their prefixes, and at least two if the prefixes are extended by one word (Wang, Li and Feng, SIGMOD
2012). These word pairs are the join signatures. The prefix length depends on both set sizes, so the
sizes are part of the join key: on its industry and legal form alone, "Acme Systems Ltd" joins with
"Systems Ltd" but not with any three-word name.

Long names would generate too many pairs, so their words are hashed into groups and paired only
within a group. By the pigeonhole principle, if two names share more words than there are groups,
two of those words fall into the same group (Wang et al., SIGMOD 2016).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitevec.operators.skew import lookup
from sitevec.session import materialize

# Longer names get one hash group per this many words, rounded up to a power of two.
MAX_PAIRED_WORDS = 24


def name_words(name: Column | str) -> Column:
    """Tokenize a name into sorted, distinct, lowercase runs of letters, marks and numbers."""
    tokens = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    return F.sort_array(F.array_distinct(tokens))


def find_similar_names(
    query_df: DataFrame, reference_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``asked, known, score`` for all pairs with a Jaccard score of at least ``threshold``.

    Both inputs need a ``words`` column of non-empty ``name_words`` results; duplicates are allowed.
    The threshold must be above one half, so a single-word name matches only itself.
    """
    if threshold <= Fraction(1, 2):
        raise ValueError("the threshold must be above one half")
    combined = (
        query_df.select("words", F.lit(True))
        .union(reference_df.select("words", F.lit(False)))
        .distinct()
    )
    with_ids = combined.toDF("words", "asks").withColumn(
        "name", F.monotonically_increasing_id()
    )
    names = materialize(with_ids, "names")
    tokens = names.select("name", "asks", F.explode("words").alias("word"))
    with_counts = lookup(tokens, tokens.groupBy("word").count(), ["word"], "name")
    by_frequency = F.sort_array(
        F.collect_list(F.struct("count", F.xxhash64("word").alias("hash")))
    )
    ordered = with_counts.groupBy("name", "asks").agg(
        by_frequency["hash"].alias("ordered")
    )
    pairs = _find_candidate_pairs(materialize(ordered, "names"), threshold).distinct()
    for side in ("asked", "known"):
        words = names.select("name", "words").toDF(f"{side}_name", side)
        pairs = pairs.join(words, f"{side}_name")
    overlap = F.size(F.array_intersect("asked", "known"))
    union_size = F.size("asked") + F.size("known") - overlap
    matches = pairs.filter(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select("asked", "known", (overlap / union_size).alias("score"))


def _find_candidate_pairs(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``asked_name, known_name`` per shared signature. Similar names always share one."""
    prefix, group = F.col("prefix"), F.col("group")

    def words_in_group(group_id: Column) -> Column:
        prefix_words = F.slice("ordered", 1, prefix["length"])
        return F.filter(
            prefix_words, lambda word: F.pmod(word, prefix["groups"]) == group_id
        )

    def hash_word_pairs(word: Column, index: Column) -> Column:
        key = prefix["sizes"], prefix["groups"], word
        return F.transform(
            F.slice(group, 1, index), lambda rarer_word: F.xxhash64(*key, rarer_word)
        )

    groups = F.transform(F.sequence(F.lit(0), prefix["groups"] - 1), words_in_group)
    hashes = F.when(F.col("single"), group).otherwise(
        F.flatten(F.transform(group, hash_word_pairs))
    )
    signatures = (
        names.withColumn("single", F.size("ordered") == 1)
        .withColumn(
            "prefix",
            F.explode(_prefix_specs(F.size("ordered"), F.col("asks"), threshold)),
        )
        .withColumn("group", F.explode(groups))
        .select("asks", "name", F.explode(hashes).alias("signature"))
    )
    query_df = signatures.filter("asks").select(
        F.col("name").alias("asked_name"), "signature"
    )
    reference_df = signatures.filter("NOT asks").select(
        F.col("name").alias("known_name"), "signature"
    )
    return query_df.join(reference_df, "signature").drop("signature")


def _prefix_specs(size: Column, is_query: Column, threshold: Fraction) -> Column:
    """Return the distinct ``sizes, groups, length`` prefix specs for all feasible match sizes."""
    num, den = threshold.as_integer_ratio()
    min_size = F.ceil(size * num / den)
    max_size = F.floor(size * den / num)

    def build_spec(other_size: Column) -> Column:
        size_ratio = F.greatest(size, other_size) / MAX_PAIRED_WORDS
        is_short = size_ratio <= 1
        sizes = F.when(is_query, F.array(size, other_size)).otherwise(
            F.array(other_size, size)
        )
        n_groups = (
            F.when(is_short, 1)
            .otherwise(F.pow(F.lit(2), F.ceil(F.log2(size_ratio))))
            .cast("int")
        )
        min_overlap = F.when(
            is_short, F.ceil((size + other_size) * num / (num + den))
        ).otherwise(min_size)
        return F.struct(
            F.when(is_short, sizes).alias("sizes"),
            n_groups.alias("groups"),
            (size - min_overlap + n_groups + 1).cast("int").alias("length"),
        )

    return F.array_distinct(F.transform(F.sequence(min_size, max_size), build_spec))
