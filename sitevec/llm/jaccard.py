"""Exact Jaccard self-join on word shingles with grouped prefix filtering (Bouros et al., VLDB 2012).

Texts with the same shingle count that differ only in shingles no other text has, such as copies of
a form with a serial number, are collapsed into one member. Members with the same size and prefix
form one group, since no filter can distinguish them. Group pairs are filtered by size and prefix
before being expanded into members and verified.

Candidate pairs are never materialized as rows. Each group is assigned to a block (``home``), keyed
by the most frequent shingle in its prefix, which near-duplicates usually share. Large blocks are
split into buckets (``rooms``) of bounded size. Two buckets that share a prefix shingle are compared
as one tile, which receives only the groups containing such a shingle. A tile returns one row per
linked member. Shingles are compared by their 64-bit hashes.

Counting links requires comparing every pair of buckets, but finding connected components does not.
For components, each member of a large block is first compared with a random subset of the others.
Buckets in the same resulting cluster (``crowd``) are already connected and are not compared.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitevec.llm.frames import join_lookup, text_digest, unwrap_rows, wrap_rows
from sitevec.llm.shingles import compute_rare_first_prefixes, unpack_arrays
from sitevec.operators.components import connected_components
from sitevec.operators.skew import lookup
from sitevec.session import materialize

# Target number of shingles per bucket. Each member counts as at least MEMBER_SHINGLES.
ROOM_SHINGLES = 1 << 19
MEMBER_SHINGLES = 512

# Above this many buckets, pre-clustering a block is cheaper than comparing all its bucket pairs.
CROWDED_ROOMS = 16

# Maps members to one ``member, root, links`` row for each tile in which a member has links.
_LinkFinder = Callable[[DataFrame, Fraction], DataFrame]


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``n_links``.

    A document is represented by its set of ``words``-word shingles, or by a single shingle of all
    its words if it has fewer. Two documents are linked if their Jaccard similarity is at least
    ``threshold``, compared using integer arithmetic. ``component_id`` is the smallest id in the
    document's connected component.

    A text that is null or has no words has an empty set and no links. Duplicate rows are all
    returned and link to each other. Null ids are skipped when choosing the smallest id. Other
    columns are ignored, and empty input returns no rows.
    """
    labelled = _label_components(
        docs, words, threshold, id_column, text, _find_all_links
    )
    return labelled.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the smallest id in each ``jaccard_join`` component, unchanged.

    Duplicate rows are reduced to one. Rows without words have no links, so all are kept. Only the
    representatives of multi-row components are shuffled, unless there are too many linked rows to
    broadcast.
    """
    linked = _label_components(
        docs, words, threshold, id_column, text, _find_spanning_links
    ).filter("n_links > 0")
    is_representative = F.col("id").eqNullSafe(F.col("component_id")).alias("leads")
    flags = linked.select(
        F.struct("id", "digest").alias("key"), "root", is_representative
    ).distinct()
    join_key = F.struct(
        F.col(id_column).alias("id"), text_digest(F.col(text)).alias("digest")
    )
    flagged = join_lookup(wrap_rows(docs, key=join_key), flags, "key", "key")
    row_number = F.row_number().over(
        Window.partitionBy("root").orderBy(F.col("row").cast("string"))
    )
    representatives = (
        flagged.filter("leads")
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
    )
    return unwrap_rows(
        flagged.filter(F.isnull("leads"))
        .select("row")
        .union(representatives.select("row"))
    )


def _label_components(
    docs: DataFrame,
    words: int,
    threshold: float,
    id_column: str,
    text: str,
    find_links: _LinkFinder,
) -> DataFrame:
    """Return the join result with each text's ``digest`` and one ``root`` digest per component."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be at least 1, and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    docs = docs.select(
        F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text")
    )
    digest = text_digest(F.col("text")).alias("digest")
    doc_digests = materialize(
        docs.select("id", digest, F.octet_length("text").alias("bytes")), "rows"
    )
    copies = doc_digests.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("id").alias("least")
    )
    n_bytes = doc_digests.agg(F.sum("bytes")).first()[0] or 0
    shingle_sets = materialize(
        compute_rare_first_prefixes(
            docs.select("text"), n_bytes, words, exact_threshold
        ),
        "prefixes",
    )
    linked = materialize(
        _link_distinct_texts(shingle_sets, copies, exact_threshold, find_links), "texts"
    )
    components = linked.groupBy("root").agg(F.min("least").alias("component"))
    labelled = lookup(
        doc_digests, lookup(linked, components, ["root"], "digest"), ["digest"], "id"
    )
    is_empty = F.col("size") == 0
    return labelled.select(
        "id",
        "digest",
        "root",
        F.col("size").alias("n_shingles"),
        F.when(is_empty, F.col("id"))
        .otherwise(F.col("component"))
        .alias("component_id"),
        F.when(is_empty, 0).otherwise(F.col("links")).alias("n_links"),
    )


def _link_distinct_texts(
    shingle_sets: DataFrame,
    copies: DataFrame,
    threshold: Fraction,
    find_links: _LinkFinder,
) -> DataFrame:
    """Return ``digest, size, least, root, links`` for each distinct text."""
    member_key = text_digest(
        F.concat(F.unhex(F.lpad(F.hex("size"), 16, "0")), "shared").cast("string")
    )
    has_prefix = F.size("prefix") > 0
    n_shared = F.length("shared") / np.uint64().itemsize
    is_similar = (
        n_shared * threshold.denominator
        >= (2 * F.col("size") - n_shared) * threshold.numerator
    )
    texts = shingle_sets.withColumns(
        {
            "member": F.when(has_prefix, member_key).otherwise(F.col("digest")),
            "alike": is_similar,
        }
    )
    text_counts = materialize(
        texts.drop("prefix", "shared").join(copies, "digest"), "texts"
    )
    member_counts = (
        text_counts.dropna(subset="alike")
        .groupBy("member")
        .agg(F.sum("copies").alias("rows"))
    )
    members = texts.filter(has_prefix).select("member", "size", "prefix", "shared")
    members = materialize(
        members.dropDuplicates(["member"]).join(member_counts, "member"), "members"
    )

    # Texts in one member have the same external links, but link to each other only if ``alike``.
    internal_links = (
        F.when(F.col("alike"), F.col("rows")).otherwise(F.col("copies")) - 1
    )
    root = F.when(F.col("alike") | F.isnotnull("links"), F.col("root")).otherwise(
        F.col("digest")
    )
    links = (F.zeroifnull("links") + internal_links).alias("links")
    tile_links = materialize(find_links(members, threshold), "links")
    link_counts = tile_links.groupBy("member").agg(F.sum("links").alias("links"))
    member_roots = _with_component_roots(
        members.select("member", "rows"), tile_links
    ).join(link_counts, "member", "left")
    joined = lookup(text_counts, member_roots, ["member"], "digest")
    return joined.select("digest", "size", "least", root.alias("root"), links)


def _with_component_roots(members: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``root``: the smallest member in the connected component, using ``found`` as edges."""
    roots = connected_components(
        found.filter(F.col("member") != F.col("root")), "member", "root"
    )
    joined = members.join(roots.withColumnRenamed("node", "member"), "member", "left")
    return joined.withColumn("root", F.coalesce("root", "member"))


def _find_all_links(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find every link exactly once, so that links can be counted."""
    members = _with_group_and_cluster(members, F.lit(None))
    return _verify(
        _assign_candidate_tiles(members, _assign_prefix_blocks(members)), threshold
    )


def _find_spanning_links(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find enough links to give the same components, at linear cost for densely linked clusters.

    A member that the random pass does not link to a cluster is still compared with all candidate
    buckets, so the components remain exact.
    """
    unclustered = _with_group_and_cluster(members, F.lit(None))
    blocks = materialize(_assign_prefix_blocks(unclustered), "hosts")
    largest_block = F.array_max("hosts")
    oversized = blocks.filter(largest_block["rooms"] > CROWDED_ROOMS).select(
        "group", largest_block["name"].alias("host")
    )
    if oversized.isEmpty():
        return _verify(_assign_candidate_tiles(unclustered, blocks), threshold)
    block_members = lookup(unclustered, oversized, ["group"], "member", "inner")
    initial_links = materialize(
        _verify(_assign_random_tiles(block_members), threshold), "links"
    )
    member_roots = materialize(
        _with_component_roots(members.select("member", "size"), initial_links), "roots"
    )
    large_components = (
        member_roots.groupBy("root").agg(_bucket_count()).filter(F.col("rooms") > 1)
    )
    clusters = lookup(
        member_roots, large_components, ["root"], "member", "inner"
    ).select("member", "root")
    cluster_id = F.when(F.isnotnull("root"), F.xxhash64("root"))
    clustered = _with_group_and_cluster(
        members.join(clusters, "member", "left"), cluster_id
    )
    return initial_links.union(
        _verify(
            _assign_candidate_tiles(clustered, _assign_prefix_blocks(clustered)),
            threshold,
        )
    )


def _with_group_and_cluster(members: DataFrame, cluster_id: Column) -> DataFrame:
    """Add ``group`` and ``crowd``, the id of a cluster known to be connected (null if none)."""
    with_cluster = members.withColumn("crowd", cluster_id.cast("bigint"))
    return with_cluster.withColumn("group", F.xxhash64("size", "prefix", "crowd"))


def _total_weight() -> Column:
    return F.sum(F.greatest("size", F.lit(MEMBER_SHINGLES)))


def _bucket_count() -> Column:
    return F.ceil(_total_weight() / ROOM_SHINGLES).alias("rooms")


def _assign_candidate_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each member one ``tile`` per bucket of its candidate blocks, skipping its cluster."""
    candidates = (
        lookup(members, blocks, ["group"], "member", "inner")
        .withColumn("host", F.explode("hosts"))
        .filter(F.coalesce(F.col("host.crowd") != F.col("crowd"), F.lit(True)))
        .withColumn(
            "host_room", F.explode(F.sequence(F.lit(0), F.col("host.rooms") - 1))
        )
    )
    own_bucket = F.array("home.name", F.pmod(F.xxhash64("member"), F.col("home.rooms")))
    other_bucket = F.array("host.name", "host_room")
    tile = F.concat(
        F.least(own_bucket, other_bucket), F.greatest(own_bucket, other_bucket)
    )
    return candidates.withColumns(
        {
            "tile": tile,
            "left": own_bucket <= other_bucket,
            "right": own_bucket >= other_bucket,
        }
    )


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Hash each ``host`` block's members into bucket-sized tiles twice, so that tiles overlap."""
    with_counts = lookup(
        members, members.groupBy("host").agg(_bucket_count()), ["host"], "member"
    )
    tile = F.array("host", "deal", F.pmod(F.xxhash64("member", "deal"), F.col("rooms")))
    replicated = with_counts.withColumn("deal", F.explode(F.lit([0, 1])))
    return replicated.withColumns(
        {"tile": tile, "left": F.lit(True), "right": F.lit(True)}
    )


def _verify(meetings: DataFrame, threshold: Fraction) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return _summarise_links(tile, _verify_candidates(tile, threshold))

    tiles = meetings.select(
        "tile", "left", "right", "member", "size", "prefix", "shared", "rows"
    )
    return tiles.groupBy("tile").applyInArrow(
        verify_tile, "member binary, root binary, links bigint"
    )


def _assign_prefix_blocks(members: DataFrame) -> DataFrame:
    """Return ``group, home, hosts`` for each group sharing a prefix shingle with another member.

    ``home`` is the group's block: a struct of bucket count (``rooms``), id (``name``) and cluster
    (``crowd``). ``hosts`` lists its candidate blocks: those of all groups that contain one of its
    prefix shingles. Their key shingles are at least as frequent as that shingle, so the number of
    blocks per shingle and cluster is bounded by the square root of the total prefix length.
    """
    groups = members.groupBy("size", "prefix", "group", "crowd").agg(
        F.count("*").alias("members"), _total_weight().alias("weight")
    )
    postings = groups.withColumn("shingle", F.explode("prefix")).drop("size", "prefix")
    postings = materialize(postings, "prefix-shingles")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.sum("members").alias("holders"))
        .filter("holders > 1")
    )
    group_blocks = (
        lookup(postings, shared_shingles, ["shingle"], "group", "inner")
        .groupBy("group", "crowd")
        .agg(
            F.xxhash64(F.max(F.struct("holders", "shingle")), "crowd").alias("name"),
            F.collect_list("shingle").alias("shingles"),
            F.max("weight").alias("weight"),
        )
    )
    group_blocks = materialize(group_blocks, "groups")
    bucket_counts = group_blocks.groupBy("name").agg(
        F.ceil(F.sum("weight") / ROOM_SHINGLES).alias("rooms")
    )
    block = F.struct("rooms", "name", "crowd").alias("home")
    block_postings = lookup(group_blocks, bucket_counts, ["name"], "group").select(
        "group", block, F.explode("shingles").alias("held")
    )
    block_postings = materialize(block_postings, "homes")
    blocks_by_shingle = block_postings.groupBy("held").agg(
        F.collect_set("home").alias("homes")
    )
    return (
        lookup(block_postings, blocks_by_shingle, ["held"], "group")
        .groupBy("group", "home")
        .agg(
            F.array_distinct(F.flatten(F.collect_set(F.sort_array("homes")))).alias(
                "hosts"
            )
        )
    )


class _Bitsets:
    """Sets encoded as bitsets, restricted to values that occur in at least two sets."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray) -> None:
        _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
        is_shared = counts[inverse] > 1
        row = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
        word, bit = np.divmod(np.cumsum(counts > 1)[inverse[is_shared]], 64)
        self._bits = np.zeros((len(sizes), word.max(initial=0) + 1), np.uint64)
        np.bitwise_or.at(self._bits, (row, word), 1 << bit.astype(np.uint64))

    def overlaps(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``index`` with each set in ``others``."""
        words = np.flatnonzero(self._bits[index])
        intersection = self._bits[others[:, None], words] & self._bits[index, words]
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)


def _verify_candidates(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left member of a tile with its matching right members, emitting each pair once."""
    size, is_left, is_right = (
        tile[name].to_numpy() for name in ("size", "left", "right")
    )
    groups = defaultdict(list)
    for member, prefix in enumerate(tile["prefix"].to_numpy()):
        groups[size[member], prefix.tobytes()].append(member)
    representatives = np.array([members[0] for members in groups.values()])
    group_ids = np.empty(len(size), np.int64)
    for group, members in enumerate(groups.values()):
        group_ids[members] = group
    prefix_lists = tile["prefix"].take(representatives)
    prefixes = _Bitsets(
        pc.list_flatten(prefix_lists).to_numpy(),
        pc.list_value_length(prefix_lists).to_numpy(),
    )
    shingle_sets = _Bitsets(*unpack_arrays(tile["shared"], np.uint64))

    def meets_threshold(
        overlap: np.ndarray, index: int, others: np.ndarray
    ) -> np.ndarray:
        union_size = size[index] + size[others] - overlap
        return overlap * threshold.denominator >= union_size * threshold.numerator

    for group, members in enumerate(groups.values()):
        if not is_left[members].any():
            continue
        is_candidate = meets_threshold(
            np.minimum(size[members[0]], size[representatives]),
            members[0],
            representatives,
        )
        is_candidate[is_candidate] = (
            prefixes.overlaps(group, np.flatnonzero(is_candidate)) > 0
        )
        is_candidate[group] = True
        candidates = np.flatnonzero(is_candidate[group_ids] & is_right)
        for member in filter(is_left.__getitem__, members):
            others = candidates[candidates > member] if is_right[member] else candidates
            yield member, others[
                meets_threshold(shingle_sets.overlaps(member, others), member, others)
            ]


def _summarise_links(
    tile: pa.Table, verified: Iterator[tuple[int, np.ndarray]]
) -> pa.Table:
    """Return each linked member's component root within the tile and its count of linked rows."""
    row_counts = tile["rows"].to_numpy()
    member_keys = tile["member"]
    root = np.arange(len(row_counts))
    links = np.zeros(len(row_counts), np.int64)
    for member, matches in verified:
        links[member] += row_counts[matches].sum()
        links[matches] += row_counts[member]
        if (root[matches] != root[member]).any():
            root[np.isin(root, root[matches])] = root[member]
    return pa.table(
        {"member": member_keys, "root": member_keys.take(root), "links": links}
    ).filter(links > 0)
