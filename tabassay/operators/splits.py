"""Deterministic train/test splits, based on row IDs and independent of row order and partitioning."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tabassay.functions.frames import aggregate, collect_bounded, create_local_df
from tabassay.functions.sql import cast_to_string, quoted
from tabassay.session import materialize
from tabassay.settings import HOLDOUT_EVERY, SEED

MAX_CLASSES = 100_000


def hash_holdout_expr(id_column: str) -> str:
    """Return a SQL predicate for the test rows of an unstratified split. It is stateless, so it works on streams."""
    hash_expr = f"bigint(conv(substr(md5(string({quoted(id_column)})), 1, 8), 16, 10))"
    return f"({hash_expr} % 100 < {100 // HOLDOUT_EVERY})"


def split_by_hash(df: DataFrame, id_column: str) -> DataFrame:
    """Add `is_test`, which is true for about 20% of IDs. Suitable for numeric targets."""
    return df.selectExpr("*", f"{hash_holdout_expr(id_column)} AS is_test")


def stratified_split(
    df: DataFrame, id_column: str, target: str, seed: int = SEED
) -> DataFrame:
    """Hold out exactly 20% of labeled rows, rounded up, with each class within one row of its proportional share.

    Adds class_size, class_test_size and is_test. Within each class, the test rows are those with the smallest seeded
    hashes of their unique integer ID. The full rows are never sorted or shuffled.
    """
    labeled_df = df.selectExpr(
        "*",
        f"{cast_to_string(df, target)} AS _class",
        f"xxhash64({seed}, bigint({quoted(id_column)})) AS _draw",
    ).where("_class IS NOT NULL")
    class_sizes = dict(
        collect_bounded(
            labeled_df.groupBy("_class").count(), MAX_CLASSES, f"classes in {target}"
        )
    )
    quotas = create_local_df(
        df.sparkSession,
        [
            (label, class_sizes[label], quota)
            for label, quota in _allocate_test_quotas(class_sizes).items()
        ],
        "_class string, class_size long, class_test_size long",
    )
    cutoffs = _find_test_hash_cutoffs(
        labeled_df.select("_class", "_draw"),
        quotas,
        max(class_sizes.values(), default=1),
    )
    class_lookup = materialize(quotas.join(broadcast(cutoffs), "_class", "left"))
    return labeled_df.join(broadcast(class_lookup), "_class").selectExpr(
        *map(quoted, df.columns),
        "class_size",
        "class_test_size",
        "coalesce(_draw <= _last_draw, false) AS is_test",
    )


def _allocate_test_quotas(class_sizes: dict[str, int]) -> dict[str, int]:
    """Allocate test rows to classes using the largest remainder method."""
    quotas = {label: size // HOLDOUT_EVERY for label, size in class_sizes.items()}
    n_unallocated = math.ceil(sum(class_sizes.values()) / HOLDOUT_EVERY) - sum(
        quotas.values()
    )
    for label in sorted(
        class_sizes, key=lambda label: (-(class_sizes[label] % HOLDOUT_EVERY), label)
    )[:n_unallocated]:
        quotas[label] += 1
    return quotas


def _find_test_hash_cutoffs(
    hashes: DataFrame, quotas: DataFrame, max_class_size: int
) -> DataFrame:
    """Find the k-th smallest hash in each class, where k is the class's test quota.

    Hashes of 64-bit IDs are uniform and collision-free. Counting by their leading bits therefore narrows the cutoff
    to one small bucket per class, of about the square root of the class size, and only that bucket is sorted.
    """
    bucketed = hashes.selectExpr(
        "*", f"shiftright(_draw, {63 - max_class_size.bit_length() // 2}) AS bucket"
    )
    cutoff_buckets = (
        aggregate(bucketed, ["_class", "bucket"], n="count(*)")
        .join(broadcast(quotas), "_class")
        .selectExpr(
            "*",
            "class_test_size - sum(n) OVER (PARTITION BY _class ORDER BY bucket) + n AS places",
        )
        .where("places BETWEEN 1 AND n")
    )
    return (
        bucketed.join(broadcast(cutoff_buckets), ["_class", "bucket"])
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _class ORDER BY _draw) AS place"
        )
        .where("place = places")
        .selectExpr("_class", "_draw AS _last_draw")
    )
