"""Build verified edges that give the same connected components as an all-pairs comparison within each LSH bucket.

1. Compare each bucket member with one pivot. The documents that match a pivot form its cluster (the `star` column).
2. A bucket is resolved if all its non-pivot members are in one cluster. In the remaining buckets, counting the
   shingles a member shares with any other cluster gives a guaranteed upper bound on its similarity, and members below
   the threshold are pruned. This removes documents that only share a passage, as well as heavily edited copies.
3. Compare the remaining members across clusters in tiles of bounded size, emitting only edges that merge clusters.

The first two steps are linear in the bucket size, and no step drops a candidate without checking it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, greatest, lit

from tabassay.functions.frames import aggregate
from tabassay.llm.batches import (
    lengths_to_offsets,
    segment_indices,
    segment_sums,
    binary_to_segments,
)
from tabassay.llm.minhash import MinHash
from tabassay.llm.storage import checkpoint_to_parquet

# Target shingle count per block (one side of a tile), and the fixed overhead added to each document's own count.
SHINGLES_PER_BLOCK = 2**18
SHINGLES_PER_MEMBER = 2**10


def find_candidate_buckets(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Bucket (doc_id, signature) rows and return (bucket, doc_id, members) for buckets with multiple documents."""
    doc_buckets = signatures.select(
        "doc_id", explode(minhash.buckets("signature")).alias("bucket")
    )
    bucket_sizes = checkpoint_to_parquet(
        aggregate(doc_buckets, ["bucket"], members="count(*)").where("members > 1")
    )
    return checkpoint_to_parquet(doc_buckets.join(bucket_sizes, "bucket"))


def build_spanning_edges(
    members: DataFrame,
    details: DataFrame,
    minhash: MinHash,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return (doc_id, other) edges between the documents from `find_candidate_buckets`.

    `details` holds (doc_id, n_shingles, signature, shingles) for those documents.
    """
    non_pivots = _get_non_pivot_members(members)
    pivot_edges = _build_pivot_edges(non_pivots, details, minhash)
    clusters = aggregate(
        pivot_edges, ["doc_id"], star="max(struct(centrality, pivot)).pivot"
    )
    clustered_docs = details.join(clusters, "doc_id", "left").withColumn(
        "star", coalesce("star", "doc_id")
    )
    cross_edges = _links_across_stars(
        _get_unresolved_members(non_pivots, clustered_docs, minhash),
        details,
        minhash,
        shingles_per_block,
    )
    return pivot_edges.selectExpr("doc_id", "pivot AS other").union(cross_edges)


def _get_non_pivot_members(members: DataFrame) -> DataFrame:
    """Return all members of each bucket except its pivot.

    The pivot is the member with the largest total bucket size, which tends to be the source of any edited copies.
    """
    centrality = aggregate(members, ["doc_id"], centrality="sum(members)")
    pivot_expr = "max(struct(centrality, doc_id AS pivot))"
    pivots = checkpoint_to_parquet(
        aggregate(
            members.join(centrality, "doc_id"), ["bucket"], best=pivot_expr
        ).select("bucket", "best.*")
    )
    return checkpoint_to_parquet(
        members.drop("members").join(pivots, "bucket").where("doc_id != pivot")
    )


def _build_pivot_edges(
    non_pivots: DataFrame, details: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs = non_pivots.select("doc_id", "pivot", "centrality").distinct()
    for column, predicate in (
        ("signature", minhash.signatures_agree),
        ("shingles", minhash.sets_match),
    ):
        joined = pairs.join(
            details.selectExpr("doc_id", f"{column} AS own"), "doc_id"
        ).join(details.selectExpr("doc_id AS pivot", f"{column} AS theirs"), "pivot")
        pairs = joined.where(predicate("own", "theirs")).select(*pairs.columns)
    return checkpoint_to_parquet(pairs)


def _get_unresolved_members(
    non_pivots: DataFrame, clustered_docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return (bucket, doc_id, star, n_shingles) for non-pivot members that could still match one in another cluster."""
    labelled = non_pivots.select("bucket", "doc_id").join(
        clustered_docs.select("doc_id", "star", "n_shingles"), "doc_id"
    )
    multi_cluster_members = checkpoint_to_parquet(
        _filter_multi_cluster_buckets(labelled).drop("smallest")
    )
    shingles = clustered_docs.join(multi_cluster_members, "doc_id", "semi").selectExpr(
        "doc_id", "star", "explode(shingles) AS shingle"
    )
    shared_shingles = checkpoint_to_parquet(
        aggregate(shingles, ["shingle"], crosses="min(star) != max(star)").where(
            "crosses"
        )
    )
    overlap_bounds = aggregate(
        shingles.join(shared_shingles, "shingle", "semi"),
        ["doc_id"],
        most_common="count(*)",
    )

    max_overlap = col("most_common")
    size = col("n_shingles")
    candidates = checkpoint_to_parquet(
        multi_cluster_members.join(overlap_bounds, "doc_id").where(
            minhash.reaches_threshold(max_overlap, size)
        )
    )
    min_union = size + greatest(col("smallest") - max_overlap, lit(0))
    unresolved = _filter_multi_cluster_buckets(candidates).where(
        minhash.reaches_threshold(max_overlap, min_union)
    )
    return checkpoint_to_parquet(
        unresolved.select("bucket", "doc_id", "star", "n_shingles")
    )


def _filter_multi_cluster_buckets(rows: DataFrame) -> DataFrame:
    """Keep buckets that span multiple clusters, and add each bucket's minimum shingle count as `smallest`."""
    buckets = aggregate(
        rows, ["bucket"], mixed="min(star) != max(star)", smallest="min(n_shingles)"
    )
    return rows.join(
        checkpoint_to_parquet(buckets.where("mixed").drop("mixed")), "bucket"
    )


def _links_across_stars(
    rows: DataFrame, details: DataFrame, minhash: MinHash, shingles_per_block: int
) -> DataFrame:
    """Find cross-cluster edges by hash-partitioning each bucket into blocks and comparing pairs of blocks.

    Blocks of a bucket's largest cluster are never compared with each other.
    """

    def block_count_expr(weight: str, members: str) -> str:
        return f"int(least(ceil(({weight}) / {shingles_per_block}), {members}))"

    cluster_stats = aggregate(
        rows,
        ["bucket", "star"],
        weight=f"sum(n_shingles + {SHINGLES_PER_MEMBER})",
        members="count(*)",
    )
    bucket_stats = aggregate(
        cluster_stats,
        ["bucket"],
        top="max(struct(weight, members, star))",
        weight="sum(weight)",
        members="sum(members)",
    )
    block_counts = checkpoint_to_parquet(
        bucket_stats.where("members > top.members").selectExpr(
            "bucket",
            "top.star AS largest",
            f"{block_count_expr('top.weight', 'top.members')} AS settled",
            f"{block_count_expr('weight - top.weight', 'members - top.members')} AS loose",
        )
    )
    block_assignments = (
        rows.join(block_counts, "bucket")
        .join(details.drop("n_shingles"), "doc_id")
        .selectExpr(
            "bucket",
            "doc_id",
            "star",
            "signature",
            "shingles",
            "int(if(star = largest, loose + pmod(xxhash64(doc_id), settled), pmod(xxhash64(doc_id), loose))) AS block",
            "explode(sequence(0, if(star = largest, loose, loose + settled) - 1)) AS partner",
        )
    )
    tiles = block_assignments.selectExpr(
        "*", "least(block, partner) AS first", "greatest(block, partner) AS second"
    )
    return tiles.groupBy("bucket", "first", "second").applyInArrow(
        lambda tile: _find_tile_edges(tile, minhash), "doc_id long, other long"
    )


def _find_tile_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    ids, clusters, block, partner = (
        tile[name].to_numpy().copy() for name in ("doc_id", "star", "block", "partner")
    )
    signatures = binary_to_segments(tile["signature"], np.uint32)[0].reshape(
        len(tile), -1
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    unique_shingles, codes = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )
    offsets = lengths_to_offsets(sizes)
    in_row = np.zeros(len(unique_shingles), bool)
    min_agreement = minhash.least_agreement

    edges = []
    for row in range(len(tile)):
        candidates = np.flatnonzero(
            (clusters[:row] != clusters[row]) & (block[:row] == partner[row])
        )
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= min_agreement
        ]
        if not len(candidates):
            continue
        row_codes = codes[offsets[row] : offsets[row + 1]]
        in_row[row_codes] = True
        overlap = segment_sums(
            in_row[codes[segment_indices(offsets[candidates], sizes[candidates])]],
            sizes[candidates],
        )
        in_row[row_codes] = False
        for other in candidates[
            minhash.reaches_threshold(overlap, sizes[row] + sizes[candidates] - overlap)
        ]:
            if clusters[other] != clusters[row]:
                clusters[clusters == clusters[other]] = clusters[row]
                edges.append((ids[row], ids[other]))
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"doc_id": endpoints[:, 0], "other": endpoints[:, 1]})
