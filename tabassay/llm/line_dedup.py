"""Line-level deduplication: remove boilerplate lines that occur in many documents, such as menus and licences.

The distinct line hashes of a corpus are partitioned into shards. Each shard uses a minimal perfect hash to index arrays
of fingerprints and document counts, which takes about 35 bits per line and stores neither lines nor full hashes.
The index grows with the corpus, so it is never broadcast: each document sends one probe per distinct line to the shard
that owns it, and gets back only the line numbers to drop. Individual lines are never shuffled or joined.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    split,
    when,
    xxhash64,
    zip_with,
)

from tabassay.functions.frames import aggregate
from tabassay.functions.joins import lookup_join
from tabassay.llm.batches import split_text_batches, row_as_struct, text_or_empty
from tabassay.llm.perfect_hash import PerfectHash
from tabassay.session import materialize

SHARD_SCHEMA = "shard long, load long, level_sizes array<long>, bits binary, fingerprints binary, counts binary"
ROW_KEY_COLUMNS = ["id_hash", "text_hash"]
PROBES_PER_SHARD = 500_000
# Several shards per partition balance the load across tasks.
SHARDS_PER_PARTITION = 4
# Counts are stored as uint16 and saturate at this value.
MAX_COUNT = 2**16 - 1


def drop_duplicate_lines(
    documents: DataFrame, least_documents: int = 10, index: "LineIndex | None" = None
) -> DataFrame:
    """Remove lines that occur in at least `least_documents` documents.

    Returns one row per input row: the original columns in a `document` struct, `n_lines`, `n_dropped` and `kept_text`.

    Texts are split on line feeds, and a null or empty text is one empty line. Lines are compared after trimming ASCII
    whitespace and lower-casing A to Z. Every occurrence of a frequent line is removed, but blank lines are always
    kept. Every row counts as a document, including duplicate rows and rows with a null id.

    If `index` was built from another corpus, that corpus's counts are used. The false positive rate for lines missing
    from the index is then at most 1 in 65,536.
    """
    if not 1 <= least_documents <= MAX_COUNT:
        raise ValueError(f"least_documents must be from 1 to {MAX_COUNT}")
    probes = build_line_probes(documents)
    frequent_lines = (index or LineIndex.build(probes)).probe(probes, least_documents)
    lines_to_drop = aggregate(
        frequent_lines,
        ROW_KEY_COLUMNS,
        dropped="sort_array(flatten(collect_set(numbers)))",
    )
    joined = documents.select(*_row_key_exprs(), row_as_struct(documents)).join(
        lines_to_drop, ROW_KEY_COLUMNS, "left"
    )
    text = text_or_empty("document.text")
    line_numbers = col("dropped")
    return joined.select(
        "document",
        size(split(text, "\n")).cast("long").alias("n_lines"),
        coalesce(array_size(line_numbers), lit(0)).cast("long").alias("n_dropped"),
        when(line_numbers.isNull(), text)
        .otherwise(_remove_lines(text, line_numbers))
        .alias("kept_text"),
    )


def build_line_probes(documents: DataFrame) -> DataFrame:
    """Materialise one row per document and distinct non-empty normalised line, with its line numbers in `numbers`.

    The line's 128-bit hash is split in two: `route` selects the shard and `key` is the lookup key within it.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            line_numbers = defaultdict(list)
            for row_idx, text in enumerate(
                batch["text"].cast(pa.large_binary()).to_pylist()
            ):
                for line_number, line in enumerate(text.lower().split(b"\n")):
                    if normalised := line.strip():
                        line_numbers[
                            row_idx, xxhash.xxh3_128_digest(normalised)
                        ].append(line_number)
            if line_numbers:
                row_indices, digests = zip(*line_numbers)
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take(np.array(row_indices))
                            for name in ROW_KEY_COLUMNS
                        },
                        "route": halves[:, 0],
                        "key": halves[:, 1],
                        "numbers": pa.array(
                            list(line_numbers.values()), pa.list_(pa.int32())
                        ),
                    }
                )

    schema = "id_hash long, text_hash long, route long, key long, numbers array<int>"
    return materialize(
        documents.select(*_row_key_exprs(), text_or_empty()).mapInArrow(
            hash_lines, schema
        )
    )


@dataclass(frozen=True)
class LineIndex:
    """A sharded index of each line's document frequency. A shard's `load` is the sum of its counts."""

    shards: DataFrame
    n_shards: int
    mean_load: float

    @classmethod
    def build(cls, probes: DataFrame) -> "LineIndex":
        """Index every distinct line in the output of `build_line_probes`."""
        n_probes = probes.count()
        n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(
            SHARDS_PER_PARTITION * n_partitions, math.ceil(n_probes / PROBES_PER_SHARD)
        )
        counts = aggregate(
            _assign_shards(probes, n_shards), ["shard", "key"], documents="count(*)"
        )
        shards = materialize(
            counts.groupBy("shard").applyInArrow(_build_shard, SHARD_SCHEMA)
        )
        return cls(shards, n_shards, max(1.0, n_probes / n_shards))

    def probe(self, probes: DataFrame, least_documents: int) -> DataFrame:
        """Return the probes whose line occurs in at least `least_documents` documents.

        To handle skew, a shard with a very common line is replicated and its probes are salted by document (`lane`).
        """
        shards = self.shards.withColumn(
            "lanes", greatest(F.round(col("load") / self.mean_load), lit(1)).cast("int")
        )
        replicas = shards.withColumn(
            "lane", explode(sequence(lit(0), col("lanes") - 1))
        )
        skewed_shards = shards.where("lanes > 1").select("shard", "lanes")
        salted_probes = lookup_join(
            _assign_shards(probes, self.n_shards), skewed_shards, ["shard"], "left"
        ).selectExpr(
            "shard",
            "int(pmod(xxhash64(id_hash, text_hash), coalesce(lanes, 1))) AS lane",
            *ROW_KEY_COLUMNS,
            "key",
            "numbers",
        )

        def filter_frequent(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
            counts = _lookup_counts(
                shard, shard_probes["key"].to_numpy().view(np.uint64)
            )
            return shard_probes.select([*ROW_KEY_COLUMNS, "numbers"]).filter(
                counts >= least_documents
            )

        return (
            salted_probes.groupBy("shard", "lane")
            .cogroup(replicas.groupBy("shard", "lane"))
            .applyInArrow(
                filter_frequent, "id_hash long, text_hash long, numbers array<int>"
            )
        )


def _row_key_exprs() -> list[Column]:
    """Return non-null join keys that match only for rows that drop the same lines.

    Including the id spreads duplicate texts across partitions.
    """
    return [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at `line_numbers`, which must be sorted ascending, from `text`.

    The lines are zipped with a boolean mask. Looking each one up by index would split the text once per line whenever
    a caller's filter is pushed down into the lookup.
    """
    prev_numbers = F.slice(array_prepend(line_numbers, -1), 1, size(line_numbers))
    mask_runs = zip_with(
        line_numbers,
        prev_numbers,
        lambda curr, prev: array_append(
            array_repeat(lit(False), curr - prev - 1), True
        ),
    )
    kept_lines = zip_with(
        split(text, "\n"),
        flatten(mask_runs),
        lambda line, drop: when(~drop.eqNullSafe(True), line),
    )
    return concat_ws("\n", kept_lines)


def _assign_shards(probes: DataFrame, n_shards: int) -> DataFrame:
    return probes.withColumn("shard", pmod("route", lit(n_shards)))


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = lines["key"].to_numpy().view(np.uint64)
    doc_counts = lines["documents"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    fingerprints, counts = np.zeros((2, len(keys)), "<u2")
    slots = perfect_hash.slots(keys)
    fingerprints[slots], counts[slots] = keys.astype("<u2"), np.minimum(
        doc_counts, MAX_COUNT
    )
    return pa.table(
        {
            "shard": lines["shard"][:1],
            "load": [int(doc_counts.sum())],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "fingerprints": [fingerprints.tobytes()],
            "counts": [counts.tobytes()],
        }
    )


def _lookup_counts(shard: pa.Table, keys: np.ndarray) -> np.ndarray:
    if not len(shard):
        return np.zeros(len(keys))
    (row,) = shard.to_pylist()
    fingerprints, counts = (
        np.frombuffer(row[name], "<u2") for name in ("fingerprints", "counts")
    )
    slots = PerfectHash(row["level_sizes"], row["bits"]).slots(keys)
    return np.where(
        (slots >= 0) & (fingerprints[slots] == keys.astype("<u2")), counts[slots], 0
    )
