"""Near-duplicate detection with MinHash LSH.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by LSH band, and candidate pairs are
verified on signatures and then on the full shingle sets. The connected components of the resulting graph are the
duplicate groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from tabassay.functions.frames import aggregate
from tabassay.llm.batches import id_as_long, row_as_struct, text_or_empty
from tabassay.llm.bucket_links import (
    SHINGLES_PER_BLOCK,
    find_candidate_buckets,
    build_spanning_edges,
)
from tabassay.llm.minhash import MinHash
from tabassay.llm.star_components import find_connected_components
from tabassay.llm.storage import checkpoint_to_parquet

ROW_KEY_COLUMNS = ["doc_id", "text_hash"]


def find_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles`, `component_id` (the group's smallest id) and `kept` per document.

    A text shorter than the shingle size is a single shingle. A null text or one without words has no shingles and
    matches nothing. Rows with the same id are treated as one document, using the text with the greatest `text_hash`.
    Rows with a null id are excluded.
    """
    texts = documents.select(id_as_long(), _text_hash(), text_or_empty()).where(
        "doc_id IS NOT NULL"
    )
    max_by_text_hash = "max(struct(text_hash, n_shingles, digest, signature))"
    sketches = checkpoint_to_parquet(
        aggregate(minhash.sketch_table(texts), ["doc_id"], own=max_by_text_hash).select(
            "doc_id", "own.*"
        )
    )
    min_by_doc_id = "min(struct(doc_id, text_hash, n_shingles, signature))"
    distinct_sets = checkpoint_to_parquet(
        aggregate(
            sketches.where("n_shingles > 0"), ["digest"], own=min_by_doc_id
        ).select("digest", "own.*")
    )

    bucket_members = find_candidate_buckets(distinct_sets, minhash)
    candidates = distinct_sets.join(bucket_members, "doc_id", "semi")
    shingle_sets = minhash.set_table(
        texts.join(candidates, ROW_KEY_COLUMNS, "semi")
    ).dropDuplicates(["doc_id"])
    candidate_details = checkpoint_to_parquet(
        candidates.select("doc_id", "n_shingles", "signature").join(
            shingle_sets, "doc_id"
        )
    )
    components = find_connected_components(
        build_spanning_edges(
            bucket_members, candidate_details, minhash, shingles_per_block
        )
    )

    labelled_sets = distinct_sets.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    component_by_digest = checkpoint_to_parquet(
        labelled_sets.selectExpr("digest", "coalesce(component, doc_id) AS component")
    )
    return sketches.join(component_by_digest, "digest", "left").selectExpr(
        *ROW_KEY_COLUMNS,
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each duplicate group, with all its columns. Rows with a null id are kept."""
    representatives = find_duplicate_groups(documents, minhash).where("kept")
    keyed_rows = documents.select(id_as_long(), _text_hash(), row_as_struct(documents))
    deduplicated = (
        keyed_rows.join(representatives, ROW_KEY_COLUMNS, "semi")
        .dropDuplicates(ROW_KEY_COLUMNS)
        .select("document.*")
    )
    return deduplicated.union(documents.where("doc_id IS NULL"))


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")
