"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Implements GroupJoin (Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins", 2012):

1. Sort shingles by ascending document frequency. Two similar sets must share a shingle among their
   first few, the *prefix*. A shingle unique to one text cannot match, so it counts towards the set size
   but is not stored. This leaves most texts with no prefix.
2. Collapse texts with the same size and prefix into a *group*.
3. Apply size and positional filters to pairs of groups that share a prefix shingle.
4. Expand the remaining group pairs to their members and verify their similarity.

Clustering only needs enough edges to connect each cluster. The groups sharing a shingle are therefore
first compared with a single pivot, which connects near-duplicates at linear cost, and the full join then
skips pairs that are already connected. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    expr,
    first,
    isnull,
    least,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from starmart.llm.arrays import (
    distinct,
    hash_tuples,
    lengths_to_offsets,
    sliding_windows,
)
from starmart.llm.blocks import (
    BLOCK_BYTES,
    DocumentFrequencyCounter,
    cogroup_with_blocks,
    serialize_block,
)
from starmart.llm.texts import slice_batches, text_bytes, text_digest, row_as_struct
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import expand_runs, has_long_runs
from starmart.storage import materialize, create_scratch_folder, scratch_scope, settle

PROFILE_SCHEMA = """digest binary, doc_id long, size long,
              shared array<long>, prefix array<long>, `group` binary, commonness double"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two texts match if their shingle sets have Jaccard similarity >= ``percent`` percent.

    Text is split on ASCII whitespace, and A-Z is lowercased. A shingle is ``words`` consecutive
    words, or all words of a shorter text. Null and blank texts never match.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive and percent between 1 and 100")

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the cluster's smallest id) for each row.

    Reads ``doc_id`` and ``text``. Rows with duplicate ids are each clustered by their own text. A row with
    a null id is clustered normally, and its ``component_id`` is null only if every id in the cluster is.
    """
    members = settle(_doc_digests(docs).groupBy("doc_id", "digest").count())
    joined = lookup_join(
        members, _cluster_texts(docs, similarity), "digest", spread_by="doc_id"
    )
    spread_by = "doc_id" if has_long_runs(members, "count") else None
    rows = expand_runs(joined, "copy", "count", spread_by=spread_by)
    component_expr = "if(size = 0, doc_id, first.doc_id) AS component_id"
    return rows.selectExpr("doc_id", "size AS n_shingles", component_expr)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per cluster, keeping a row with the smallest id and all its columns.

    Rows with null or blank text belong to no cluster and are all kept.
    """
    canonical_digests = (
        _cluster_texts(docs, similarity)
        .filter("size > 0 AND digest = first.digest")
        .select("digest")
    )
    sort_key = struct(isnull("doc_id"), col("doc_id"))
    deduplicated = docs.groupBy(text_digest()).agg(
        min_by(row_as_struct(docs), sort_key).alias("row")
    )
    blank_docs = docs.filter(~text_bytes().cast("string").rlike(r"[^\x20\x09-\x0D]"))
    return (
        deduplicated.join(canonical_digests, "digest", "left_semi")
        .select("row.*")
        .union(blank_docs)
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from rows to text digests.

    Each pair appears once, as ``left_digest``, ``right_digest`` and ``jaccard``. The mapping has
    ``doc_id`` and ``digest``. A cluster of n distinct near-duplicates yields about n * n / 2 pairs, so
    prefer ``cluster_near_duplicates`` when cluster assignments are enough.
    """
    texts = _build_profiles(docs, similarity).filter("`group` IS NOT NULL")
    groups = texts.select("node", "group", col("group").alias("component"))
    neighbours = groups.select("group", col("node").alias("right"))
    intra_group = lookup_join(
        groups.withColumnRenamed("node", "left"), neighbours, "group", spread_by="left"
    )
    pairs = intra_group.filter("left < right").select("left", "right")
    pairs = pairs.union(_cross_component_pairs(texts, groups, similarity))
    return _verify_pairs(pairs, texts, similarity).select(
        "left_digest", "right_digest", "jaccard"
    ), _doc_digests(docs)


def _doc_digests(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_digest())


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``digest``, ``size`` and the cluster's canonical text (``first``) for each distinct text."""
    path = f"{create_scratch_folder(docs.sparkSession, 'classes')}/rows"
    with scratch_scope(docs.sparkSession):
        profiles = _build_profiles(docs, similarity)
        texts = profiles.filter("`group` IS NOT NULL")

        def build_edges(pairs: DataFrame) -> DataFrame:
            return settle(
                _verify_pairs(pairs, texts, similarity).select("left", "right")
            )

        components = connected_components(
            build_edges(_star_candidate_pairs(texts, similarity)), "left", "right"
        )
        nodes = _with_component(texts.select("node", "group"), components)
        cross_edges = build_edges(_cross_component_pairs(texts, nodes, similarity))
        if not cross_edges.isEmpty():
            components = connected_components(
                cross_edges.union(components), "left", "right"
            )

        assigned = materialize(
            _with_component(
                profiles.select("node", "digest", "doc_id", "size"), components
            )
        )
        canonical = F.min(
            struct(isnull("doc_id").alias("anonymous"), "doc_id", "digest")
        ).alias("first")
        clusters = lookup_join(
            assigned,
            assigned.groupBy("component").agg(canonical),
            "component",
            spread_by="node",
        )
        return settle(clusters.select("digest", "size", "first"), path)


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _build_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one ``node`` per distinct text. Shingles and group are null for texts that cannot match."""
    texts = docs.groupBy(text_digest()).agg(
        F.min(col("doc_id").cast("long")).alias("doc_id"),
        first(text_bytes()).alias("data"),
    )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2 * BLOCK_BYTES):
            yield pa.record_batch({"rows": [serialize_block(batch)]})

    # Block and node ids are assigned on write, so they stay stable. They never appear in the output.
    serialized = texts.mapInArrow(serialize_partition, "rows binary")
    blocks = settle(serialized.withColumn("block", monotonically_increasing_id()))
    counter = DocumentFrequencyCounter(blocks.count())
    counts = settle(
        counter.count(
            blocks, lambda rows: np.concatenate(_shingle_sets(rows, similarity.words))
        )
    )
    profiles = cogroup_with_blocks(
        counts, blocks, partial(_profile_block, similarity, counter), PROFILE_SCHEMA
    )
    return settle(profiles.withColumn("node", monotonically_increasing_id()))


def _shingle_sets(rows: pa.Table, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    word_hashes = []
    for data in rows["data"].to_pylist():
        words = data.lower().split()
        if words:
            words += [b""] * (width - len(words))
        word_hashes.append(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        )
    shingles = hash_tuples(*sliding_windows(np.concatenate(word_hashes), width))
    offsets = lengths_to_offsets([len(hashes) for hashes in word_hashes]).tolist()
    return [
        distinct(shingles[start : max(start, end - width + 1)])
        for start, end in zip(offsets, offsets[1:])
    ]


def _profile_block(
    similarity: SimilarityConfig,
    counter: DocumentFrequencyCounter,
    block: int,
    rows: pa.Table,
    parcels: pa.Table,
) -> pa.Table:
    sets = _shingle_sets(rows, similarity.words)
    sizes = [len(shingles) for shingles in sets]
    counts = np.split(
        counter.lookup(np.concatenate(sets), parcels), lengths_to_offsets(sizes)[1:-1]
    )
    shared, prefixes, groups, mean_log_freqs = zip(
        *map(partial(_build_profile, similarity.percent), sets, counts)
    )
    return pa.table(
        {
            "digest": rows["digest"],
            "doc_id": rows["doc_id"],
            "size": sizes,
            "shared": pa.array(shared, pa.list_(pa.int64())),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "group": pa.array(groups, pa.binary()),
            "commonness": pa.array(mean_log_freqs, pa.float64()),
        }
    )


def _build_profile(percent: int, shingles: np.ndarray, counts: np.ndarray) -> tuple:
    """Return the shared shingles (rarest first), prefix, group key and mean log document frequency."""
    min_overlap = -(-percent * len(shingles) // 100)
    is_shared = counts > 1
    if not 0 < min_overlap <= np.count_nonzero(is_shared):
        return None, None, None, None
    shared = shingles[is_shared][np.argsort(counts[is_shared], kind="stable")].view(
        np.int64
    )
    prefix = shared[: len(shared) - min_overlap + 1]
    return (
        shared,
        prefix,
        xxh3_128_digest(np.append(prefix, len(shingles)).tobytes()),
        np.log(counts).mean(),
    )


def _build_prefix_index(
    leaders: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build an inverted index with one row per prefix shingle of each leader node.

    ``rest`` is the number of shingles from this position on, an upper bound on the overlap with a set
    that shares no earlier shingle. ``previous`` is the preceding shingle.
    """
    prefixes = leaders.join(
        texts.select("node", "size", "prefix", "commonness"), "node"
    )
    min_overlap = expr(f"({similarity.percent} * size + 99) DIV 100")
    return (
        prefixes.withColumn("rest", min_overlap + F.size("prefix") - 1)
        .select("*", posexplode("prefix").alias("place", "shingle"))
        .withColumns(
            {"rest": expr("rest - place"), "previous": expr("get(prefix, place - 1)")}
        )
        .drop("prefix", "place")
    )


def _star_candidate_pairs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Generate a linear number of candidate pairs that are likely to match.

    Each text is paired with its group leader, and each leader with one pivot per prefix shingle. The
    pivot is the group with the most frequent shingles, which among edited copies is the original.
    """
    leaders = materialize(texts.groupBy("group").agg(F.min("node").alias("right")))
    intra_group = lookup_join(
        texts.selectExpr("node AS left", "`group`"), leaders, "group", spread_by="left"
    )
    postings = _build_prefix_index(
        leaders.selectExpr("right AS node"), texts, similarity
    )
    pivot = expr("if(count(*) > 1, max_by(node, commonness), NULL) AS right")
    pivots = materialize(postings.groupBy("shingle").agg(pivot).dropna())
    inter_group = lookup_join(postings, pivots, "shingle", spread_by="node")
    return (
        intra_group.select("left", "right")
        .union(inter_group.select("node", "right"))
        .filter("left <> right")
    )


def _cross_component_pairs(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all node pairs from different components whose groups pass the size and positional filters."""
    nodes = materialize(
        nodes.select("node", struct("group", "component").alias("part"))
    )
    leaders = materialize(nodes.groupBy("part").agg(F.min("node").alias("leader")))
    postings = _build_prefix_index(
        leaders.selectExpr("leader AS node", "part.component"), texts, similarity
    )
    cross_shingles = postings.groupBy("shingle").agg(
        expr("min(component) <> max(component) AS contested")
    )
    cross_shingles = materialize(cross_shingles.filter("contested").select("shingle"))
    probes = settle(lookup_join(postings, cross_shingles, "shingle", spread_by="node"))

    # The overlap must cover a larger fraction of the smaller set, so a shorter prefix of it is indexed.
    size, remaining, other_size, other_remaining = map(
        col, ("size", "rest", "other_size", "other_rest")
    )
    index = probes.filter(similarity.reached(remaining, size, size)).selectExpr(
        "struct(shingle, component) AS entry",
        "node AS other",
        *(f"{name} AS other_{name}" for name in ("size", "rest", "previous")),
    )
    # Join probes to components before groups to avoid generating pairs within a component.
    entries = (
        index.groupBy("entry")
        .agg(F.min("other_size").alias("least_size"))
        .select("*", "entry.shingle")
    )
    probe_matches = lookup_join(probes, entries, "shingle", spread_by="node").filter(
        (col("component") != col("entry.component"))
        & similarity.reached(remaining, size, col("least_size"))
    )
    # Groups that also share the preceding shingle were already paired on that shingle.
    is_new_pair = expr(
        "(previous = other_previous) IS NOT TRUE AND (other_size, other) < (size, node)"
    )
    candidates = lookup_join(
        materialize(probe_matches), index, "entry", spread_by="node"
    ).filter(
        is_new_pair
        & similarity.reached(least(remaining, other_remaining), size, other_size)
    )
    group_pairs = materialize(
        candidates.selectExpr("node AS leader", "other").distinct()
    )

    members = materialize(
        lookup_join(nodes, leaders, "part", spread_by="node").select("leader", "node")
    )
    left_expanded = lookup_join(
        members.toDF("leader", "left"), group_pairs, "leader", spread_by="left"
    )
    pairs = lookup_join(
        members.toDF("other", "right"), left_expanded, "other", spread_by="right"
    )
    return pairs.select("left", "right")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct node pairs that meet the threshold, with their ``jaccard`` similarity."""
    ordered = pairs.selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    )
    joined = pairs = settle(ordered.distinct())
    for side, other_side in (("left", "right"), ("right", "left")):
        columns = (
            col(name).alias(f"{side}_{name}") for name in ("digest", "size", "shared")
        )
        sets = texts.select(col("node").alias(side), *columns)
        joined = lookup_join(joined, sets, side, spread_by=other_side, keys_like=pairs)
    overlap = F.size(array_intersect("left_shared", "right_shared")).cast("long")
    left_size = col("left_size")
    right_size = col("right_size")
    similar_pairs = joined.filter(similarity.reached(overlap, left_size, right_size))
    return similar_pairs.withColumn(
        "jaccard", overlap / (left_size + right_size - overlap)
    )
