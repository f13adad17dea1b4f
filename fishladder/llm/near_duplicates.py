"""Near-duplicate detection using BagMinHash, LSH banding and exact verification of multiset overlap.

Two texts *match* if their signatures share a band and the weighted Jaccard similarity of their
shingles meets the threshold. A duplicate class is a connected component of the match graph. The
classes are computed exactly without enumerating all pairs in a bucket:

1. Exact duplicates are collapsed into one node.
2. Each bucket member is compared with the bucket's *pivot*, the member whose buckets have the largest
   total size (``company``). This connects a cluster of near duplicates with one comparison per member.
3. Members assigned to the same pivot form a *pivot group* (``clan``). Members outside a bucket's largest
   group (*minority members*) are compared with members of other groups. If a bucket has many minority
   members, each is instead compared with the texts that share one of its rarest shingles, provided this
   yields far fewer candidates (:mod:`fishladder.llm.prefix_filter`).

Shingles unique to one candidate cannot contribute to any overlap, which gives an upper bound on similarity.
This bound prunes individual pairs, as well as members that cannot match anything in their bucket, such as
the many texts that only share a boilerplate passage. In step 3, parity bitmaps give a second, tighter
bound (Sandes, Teodoro and Melo, "Bitmap filter", 2020). Neither bound introduces false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.llm.bag_minhash import band_keys, compute_signatures, weighted_jaccard
from fishladder.llm.batches import to_list_array, to_struct_array, make_text_udf
from fishladder.llm.documents import (
    KEY,
    digest,
    key_columns,
    only,
    text_or_empty,
    without,
)
from fishladder.llm.prefix_filter import search_by_prefix
from fishladder.llm.sieve import split_by_bloom_filter
from fishladder.llm.words import SHINGLE_WORDS, build_shingle_multisets
from fishladder.operators.blocks import running_frame
from fishladder.operators.graph import connected_components
from fishladder.operators.skew import (
    SALT,
    broadcast_if_small,
    lookup,
    salted_join,
    with_salt,
)
from fishladder.scratch import Workspace, spool

# Buckets are split into chunks of about this size, each with its own join key, for the join with minority members.
MEMBERS_PER_PART = 256
# A bucket with more minority members than this is *hot*, making those members eligible for prefix filtering.
FEW_OUTSIDERS = 256
# Texts joined on a shingle are shuffled as a pair, which costs about this many within-bucket comparisons.
SHINGLE_MEETING_COST = 16
PARITY_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the default banding, the probability that a pair shares no band is 3 in a million at
    similarity 0.8, and below 1e-12 at similarity 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    entries_per_band: int = 5


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size`` and ``is_representative``.

    ``class_id`` is the smallest id in the class, and is null only if all its ids are null. Each class has
    exactly one representative row, even if the input has duplicate rows. Null and empty texts form one
    class. Texts shorter than a shingle only match texts with the same words. Texts may have any
    length, other columns are ignored, and empty input produces empty output.
    """
    return _cluster_duplicates(docs, config).drop(*KEY, "repeats_representative")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the representative of each class from :func:`near_duplicate_classes`, with all its columns."""
    classes = _cluster_duplicates(docs, config)
    deduplicated = without(docs, classes.where(~F.col("is_representative")))
    duplicate_keys = classes.where("repeats_representative")
    if duplicate_keys.isEmpty():
        return deduplicated
    # The anti join also removed representatives with the same id and text as another row. Restore one row per key.
    rows = only(docs, duplicate_keys).select(
        F.struct("*").alias("document"), *key_columns()
    )
    restored = rows.groupBy(*KEY).agg(
        F.min_by("document", F.xxhash64(F.to_json("document"))).alias("document")
    )
    return deduplicated.union(restored.select("document.*"))


def _cluster_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.spool(_sketch(docs, config))
        nodes = workspace.spool(_distinct_texts(sketches))
        banded = nodes.select(
            "node", "weight", "first.*", F.explode("buckets").alias("bucket")
        ).drop("row", "doc_id")
        shared = workspace.spool(
            banded.groupBy("bucket")
            .agg(F.count("*").alias("n_members"))
            .where("n_members > 1")
        )
        members = workspace.spool(
            lookup(
                split_by_bloom_filter(banded, shared, ["bucket"]).possible,
                shared,
                ["bucket"],
                ["node"],
            )
        )

        texts = workspace.spool(
            _load_candidate_texts(
                workspace.spool(_aggregate_candidates(members)), docs, config
            )
        )
        members = _with_profiles(
            members,
            workspace.spool(_compute_overlap_stats(texts.where("in_crowd"), config)),
        )
        members = workspace.spool(
            lookup(
                members,
                workspace.spool(_select_pivots(members)),
                ["bucket"],
                ["profile.node"],
            )
        )

        pivot_edges = workspace.spool(
            _verify_pairs(_pairs_with_pivots(members, config), texts, config)
        )
        unresolved = workspace.spool(
            _find_unresolved_members(
                members, workspace.spool(_assign_pivot_groups(pivot_edges)), config
            )
        )
        cross_edges = workspace.spool(
            _verify_pairs(
                _pairs_across_groups(unresolved, texts, config, workspace),
                texts,
                config,
            )
        )
        edges = pivot_edges.union(cross_edges).select(
            "node", F.col("other.node").alias("neighbour")
        )
        return spool(
            _assign_class_ids(sketches, nodes, connected_components(edges), workspace),
            "near-duplicate-classes",
        )


def _sketch(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count (``weight``) and LSH ``buckets``, and assign a unique ``row`` id."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        multisets = build_shingle_multisets(texts, config.shingle_words)
        keys = band_keys(
            compute_signatures(multisets, config.bands * config.entries_per_band),
            config.bands,
        )
        row_indices = np.repeat(np.arange(len(texts)), config.bands)
        return to_struct_array(
            weight=multisets.totals(),
            buckets=to_list_array(row_indices, keys.ravel(), len(texts)),
        )

    sketch_col = make_text_udf(compute_sketches, "weight long, buckets array<long>")(
        "text"
    ).alias("sketch")
    sketches = docs.select(
        "doc_id", *key_columns(), digest(text_or_empty()).alias("digest"), sketch_col
    )
    return sketches.select(
        "doc_id",
        *KEY,
        "digest",
        "sketch.*",
        F.monotonically_increasing_id().alias("row"),
    )


def _representative_sort_key() -> Column:
    """Return a sort key whose minimum identifies the document to keep."""
    return F.struct(*KEY, "row", "doc_id")


def _in_large_bucket() -> Column:
    """Return whether the bucket requires more than one comparison."""
    return F.col("n_members") > 2


def _distinct_texts(sketches: DataFrame) -> DataFrame:
    aggs = (F.first(name).alias(name) for name in ("weight", "buckets"))
    texts = sketches.groupBy("digest").agg(
        F.min(_representative_sort_key()).alias("first"),
        F.count("*").alias("n_copies"),
        *aggs,
    )
    return texts.withColumn("node", F.col("first.row"))


def _aggregate_candidates(members: DataFrame) -> DataFrame:
    return members.groupBy("node", *KEY).agg(
        F.max(_in_large_bucket()).alias("in_crowd"), F.sum("n_members").alias("company")
    )


def _load_candidate_texts(
    candidates: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Load each candidate's ``text`` and compute ``parities``, a bitmap in which every shingle flips one bit.

    Bitmap lengths are powers of two, so XOR-folding a bitmap in half gives the bitmap of the next smaller length.
    """

    def compute_parity_bitmaps(texts: pa.Array) -> pa.Array:
        multisets = build_shingle_multisets(texts, config.shingle_words)
        lengths = 1 << np.frexp(multisets.totals() * PARITY_BITS_PER_SHINGLE // 64)[
            1
        ].astype(np.int64)
        bit_indices = multisets.elements.view(np.int64) % (
            64 * lengths[multisets.owners]
        )
        bitmaps = np.zeros(lengths.sum(), np.int64)
        offsets = (np.cumsum(lengths) - lengths)[multisets.owners] + bit_indices // 64
        np.bitwise_xor.at(bitmaps, offsets, multisets.weights % 2 << bit_indices % 64)
        return to_list_array(
            np.repeat(np.arange(len(texts)), lengths), bitmaps, len(texts)
        )

    prefiltered = split_by_bloom_filter(
        docs.select(*key_columns(), "text"), candidates, KEY
    ).possible
    deduplicated = (
        prefiltered.join(broadcast_if_small(candidates), list(KEY))
        .drop(*KEY)
        .dropDuplicates(["node"])
    )
    return deduplicated.withColumn(
        "parities", make_text_udf(compute_parity_bitmaps, "array<long>")("text")
    )


def _explode_shingles(config: SimilarityConfig) -> Column:
    """Explode ``text`` into one row per distinct ``shingle``, with its occurrence count ``n``."""

    def count_shingles(texts: pa.Array) -> pa.Array:
        bags = build_shingle_multisets(texts, config.shingle_words)
        return to_list_array(
            bags.owners,
            to_struct_array(shingle=bags.elements.view(np.int64), n=bags.weights),
            len(texts),
        )

    return F.inline_outer(
        make_text_udf(count_shingles, "array<struct<shingle long, n long>>")("text")
    )


def _compute_overlap_stats(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each text's total bucket size (``company``) and count of shingles found in no other text (``private``)."""
    return (
        texts.select("node", _explode_shingles(config))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n_texts"),
            F.min("node").alias("node"),
            F.min("n").alias("n"),
        )
        .where(F.col("n_texts") == 1)
        .unionByName(texts.select("node", "company"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("company").alias("company"), F.sum("n").alias("private"))
    )


def _with_profiles(members: DataFrame, overlap_stats: DataFrame) -> DataFrame:
    """Build a ``profile`` struct for each member, ordered so that the bucket's pivot sorts first."""
    unshared_weight = F.coalesce(F.when(_in_large_bucket(), F.col("private")), F.lit(0))
    profile = F.struct(
        (-F.zeroifnull("company")).alias("rank"),
        "weight",
        "node",
        unshared_weight.alias("private"),
    )
    joined = members.join(broadcast_if_small(overlap_stats), "node", "left")
    return joined.select("bucket", "n_members", profile.alias("profile"))


def _select_pivots(members: DataFrame) -> DataFrame:
    min_aggs = (
        F.min(f"profile.{name}").alias(f"least_{name}")
        for name in ("weight", "private")
    )
    return members.groupBy("bucket").agg(F.min("profile").alias("pivot"), *min_aggs)


def _profiles_allow_link(
    left: Column, right: Column, config: SimilarityConfig
) -> Column:
    """Check whether two profiles could meet the threshold, assuming all but their ``private`` shingles overlap."""
    max_overlap = F.least(left.weight - left.private, right.weight - right.private)
    return (
        F.try_divide(max_overlap, left.weight + right.weight - max_overlap)
        >= config.threshold
    )


def _parities_allow_link(
    left: Column, right: Column, total_weight: Column, config: SimilarityConfig
) -> Column:
    """Apply the bitmap filter: each differing bit implies a shingle whose count differs between the two texts."""
    length = F.least(F.size(left), F.size(right))

    def add_differing_bits(acc: Column, index: Column) -> Column:
        halves = (
            F.get(bitmap, index + half * length)
            for bitmap in (left, right)
            for half in (0, 1)
        )
        return acc + F.bit_count(
            reduce(lambda a, b: a.bitwiseXOR(b), map(F.zeroifnull, halves))
        )

    hamming_distance = F.aggregate(
        F.sequence(F.lit(0), length - 1), F.lit(0), add_differing_bits
    )
    incomparable = F.greatest(F.size(left), F.size(right)) > 2 * length
    return incomparable | (
        F.try_divide(total_weight - hamming_distance, total_weight + hamming_distance)
        >= config.threshold
    )


def _pairs_with_pivots(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    profile, pivot = F.col("profile"), F.col("pivot")
    candidates = members.where(
        (profile.node != pivot.node) & _profiles_allow_link(profile, pivot, config)
    )
    return candidates.select(profile.node.alias("node"), pivot.alias("other"))


def _assign_pivot_groups(pivot_edges: DataFrame) -> DataFrame:
    """Assign each node to its top-ranked matching pivot. Nodes in a group are connected through that pivot."""
    return pivot_edges.groupBy("node").agg(F.min("other").node.alias("clan"))


def _find_unresolved_members(
    members: DataFrame, groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members that could match a non-pivot member, with their pivot group (``clan``)."""
    profile = F.col("profile")
    min_union = F.greatest(
        profile.weight + F.col("least_private"), profile.private + F.col("least_weight")
    )
    can_match = (
        F.try_divide(profile.weight - profile.private, min_union) >= config.threshold
    )
    unresolved = members.where(
        _in_large_bucket() & (profile.node != F.col("pivot.node")) & can_match
    ).withColumn("node", profile.node)
    with_groups = unresolved.join(broadcast_if_small(groups), "node", "left")
    return with_groups.select(
        "bucket", "profile", F.coalesce("clan", "node").alias("clan")
    )


def _pairs_across_groups(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Generate candidate pairs that could merge two pivot groups. ``main_clan`` is the largest group in a bucket."""
    group_sizes = members.groupBy("bucket", "clan").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "clan")).clan.alias("main_clan"),
        F.sum("count").alias("n_members"),
        (F.sum("count") - F.max("count")).alias("n_outsiders"),
    )
    multi_group_buckets = workspace.spool(bucket_stats.where("n_outsiders > 0"))
    members = lookup(
        members, multi_group_buckets, ["bucket"], ["profile.node"]
    ).withColumn("node", F.col("profile.node"))
    is_hot = F.col("n_outsiders") > FEW_OUTSIDERS
    if multi_group_buckets.where(is_hot).isEmpty():
        return _pairs_in_buckets(members, texts, config)

    hot_members = workspace.spool(members.where(is_hot))
    searched, pairs = _pairs_by_rare_shingles(hot_members, texts, config, workspace)
    remaining = members.where(~is_hot).unionByName(
        hot_members.join(broadcast_if_small(searched), "node", "left_anti")
    )
    return pairs.union(_pairs_in_buckets(remaining, texts, config))


def _pairs_by_rare_shingles(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the minority members that are cheaper to search by prefix than by bucket, and all their candidate pairs."""
    n_comparisons = F.sum(
        F.when(F.col("clan") != F.col("main_clan"), F.col("n_members"))
    )
    nodes = members.groupBy("node", "profile", "clan").agg(
        (n_comparisons / SHINGLE_MEETING_COST).alias("budget")
    )
    nodes = workspace.spool(
        nodes.join(texts.select("node", "text", "parities"), "node")
    )
    shingles = workspace.spool(
        nodes.select("node", "profile.weight", _explode_shingles(config))
    )
    queries = nodes.select("node", "budget").where(F.isnotnull("budget"))
    searched, pairs = search_by_prefix(shingles, queries, config.threshold, workspace)

    left = nodes.select("node", "profile", "clan", "parities")
    right = left.toDF("partner", "other", "other_clan", "other_parities")
    enriched_pairs = salted_join(
        salted_join(pairs, left, ["node"], ["partner"]), right, ["partner"], ["node"]
    )
    return searched, _filter_by_similarity_bounds(
        enriched_pairs.where(F.col("clan") != F.col("other_clan")), config
    )


def _pairs_in_buckets(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Join each bucket's members to its minority members. No pairs are generated within the largest group."""
    members = members.join(texts.select("node", "parities"), "node")
    n_chunks = F.ceil(F.col("n_members") / MEMBERS_PER_PART)
    in_largest_group = F.col("clan") == F.col("main_clan")
    minority_members = members.where(~in_largest_group).select(
        "bucket",
        F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("part"),
        F.col("profile").alias("other"),
        *(F.col(name).alias(f"other_{name}") for name in ("clan", "parities")),
    )
    joined = members.withColumn("part", F.pmod(F.xxhash64("node"), n_chunks)).join(
        minority_members, ["bucket", "part"]
    )
    return _filter_by_similarity_bounds(
        joined.where(in_largest_group | (F.col("clan") < F.col("other_clan"))), config
    )


def _filter_by_similarity_bounds(
    pairs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    left, right = F.col("profile"), F.col("other")
    return (
        pairs.where(_profiles_allow_link(left, right, config))
        .where(
            _parities_allow_link(
                F.col("parities"),
                F.col("other_parities"),
                left.weight + right.weight,
                config,
            )
        )
        .select("node", "other")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs of ``node`` and ``other`` profile whose full texts meet the similarity threshold.

    The ``other`` side can be heavily skewed, so pairs are salted and its text is replicated once per salt.
    """

    def compute_similarity(*batches: pa.Array) -> pa.Array:
        return pa.array(
            weighted_jaccard(
                *(
                    build_shingle_multisets(batch, config.shingle_words)
                    for batch in batches
                )
            )
        )

    is_other = F.col("node") == F.col("host")
    other_text = F.first("text").over(
        running_frame(Window.partitionBy("host", SALT).orderBy(is_other.desc()))
    )
    return (
        with_salt(pairs, ["node"])
        .withColumn("host", F.col("other.node"))
        .withColumn("node", F.explode(F.array("node", "host")))
        .groupBy("host", SALT, "node")
        .agg(F.max("other").alias("other"))
        .join(texts.select("node", "text"), "node")
        .withColumn("host_text", other_text)
        .where(
            ~is_other
            & (
                make_text_udf(compute_similarity, "double")("text", "host_text")
                >= config.threshold
            )
        )
        .select("node", "other")
    )


def _assign_class_ids(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Assign every row to its class. Only texts with an exact or near duplicate need a lookup."""
    duplicates = workspace.spool(
        nodes.join(broadcast_if_small(components), "node", "left")
        .where(F.isnotnull("component") | (F.col("n_copies") > 1))
        .select(
            "digest",
            "first",
            "n_copies",
            F.coalesce("component", "node").alias("class"),
        )
    )
    totals = duplicates.groupBy("class").agg(
        F.min("first").alias("first"), F.sum("n_copies").alias("class_size")
    )
    classes = workspace.spool(
        lookup(
            duplicates.select("digest", "class"),
            workspace.spool(totals),
            ["class"],
            ["digest"],
        )
    )
    first = F.coalesce("first", _representative_sort_key())
    is_representative = F.col("row") == first.row
    return lookup(sketches, classes, ["digest"], ["row"], "left").select(
        "doc_id",
        first.doc_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        is_representative.alias("is_representative"),
        (
            ~is_representative
            & (F.array(*KEY) == F.array(*(first[name] for name in KEY)))
        ).alias("repeats_representative"),
        *KEY,
    )
