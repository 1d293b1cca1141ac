"""Score documents with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate of every order. The
weights depend on a bucket, defined by the token's longest context seen in training and the log2 of that context's
count. They are fitted by expectation-maximisation (EM) on leave-one-out counts: each training document is subtracted
from the counts in turn and predicted from the rest, so all training text is used for both counts and weights.

No n-grams are pruned. Counts stay distributed, and each block of documents is joined with only the counts it needs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, shiftright

from tabassay.functions.frames import aggregate
from tabassay.llm.batches import (
    to_single_list_array,
    id_as_long,
    segment_sums,
    split_text_batches,
    text_or_empty,
)
from tabassay.llm.storage import checkpoint_to_parquet
from tabassay.llm.tallies import (
    FAN_OUT_BITS,
    compute_global_counts,
    compress_ints,
    compress_sorted_keys,
    decompress_ints,
    decompress_sorted_keys,
)
from tabassay.llm.words import SortedKeys, Words, split_words

BLOCK_BYTES = 3 * 2**20
MAX_ORDER = 4
# Hash of the end-of-document token.
END_TOKEN_HASH = np.uint64(1)
# Counts are below 2^64, so each context length needs this many log2 buckets.
BUCKETS_PER_ORDER = 64
# Leave-one-out estimates are quantised to half powers of two, which bounds the cost of fitting the weights.
GRID_STEPS_PER_BIT, GRID_BITS = 2, 7
# EM has converged when an iteration improves the per-token log-likelihood by less than this.
TOLERANCE = 1e-9

BLOCK_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, lengths array<long>, vocabulary binary, codes binary,"
    " train_documents long, train_tokens long"
)
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class TrainingSize:
    documents: int
    tokens: int
    distinct_tokens: int

    @property
    def uniform(self) -> float:
        """The uniform probability over the training vocabulary plus one out-of-vocabulary token."""
        return 1 / (self.distinct_tokens + 1)


@dataclass(frozen=True)
class InterpolatedModel:
    """A corpus joined with its n-gram training counts, and per-bucket `weights`: uniform first, then by order."""

    counted: DataFrame
    size: TrainingSize
    weights: np.ndarray

    def scores(self) -> DataFrame:
        """Score each input row: `doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score`.

        `score` is the log10 probability of the text's words and end token. `base_score` is the same under a baseline
        unigram model with add-one smoothing. `n_known` is the number of tokens that are in the training vocabulary.
        """
        size = self.size
        weights = self.weights
        order = self.weights.shape[1] - 1

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _unpack_blocks(batches, order):
                tokens, counts = block.tokens, block.counts
                estimates, buckets = _compute_ml_estimates(
                    tokens, counts, size.tokens, size.documents
                )
                components = zip(weights.T, [size.uniform, *estimates])
                mixture = sum(
                    weight[buckets] * estimate for weight, estimate in components
                )
                yield pa.record_batch(
                    {
                        "doc_id": block.doc_ids,
                        "held_out": block.held_out,
                        "n_tokens": tokens.per_text,
                        "n_known": segment_sums(counts[0] > 0, tokens.per_text),
                        "train_tokens": np.full(len(block.doc_ids), size.tokens),
                        "base_score": tokens.sums(
                            np.log10(
                                (counts[0] + 1)
                                / (size.tokens + size.distinct_tokens + 1)
                            )
                        ),
                        "score": tokens.sums(np.log10(mixture)),
                    }
                )

        return self.counted.mapInArrow(score_blocks, SCORE_SCHEMA)


def fit_language_model(
    documents: DataFrame,
    held_out: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    fan_out_bits: int = FAN_OUT_BITS,
) -> InterpolatedModel:
    """Fit the model on documents where `held_out` is false or null, and prepare all documents for scoring.

    A null or empty text consists of just the end token. Duplicate rows and rows with a null id are counted and scored
    like any other. With no training documents, every token is out of vocabulary and has probability 1.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    texts = documents.select(
        id_as_long(), held_out.eqNullSafe(True).alias("held_out"), text_or_empty()
    )
    packed = texts.mapInArrow(
        lambda batches: _pack_blocks(batches, block_bytes), BLOCK_SCHEMA
    )
    blocks = checkpoint_to_parquet(
        packed.withColumn("block", monotonically_increasing_id())
    )
    n_blocks, n_documents, n_tokens = blocks.selectExpr(
        "count(*)", "sum(train_documents)", "sum(train_tokens)"
    ).first()

    def compute_ngram_totals(n: int) -> DataFrame:
        block_counts = blocks.mapInArrow(
            lambda batches: _count_ngrams(batches, n),
            "block long, keys binary, counts binary",
        )
        return checkpoint_to_parquet(
            compute_global_counts(block_counts, n_blocks, fan_out_bits)
        ).withColumnRenamed("totals", f"totals_{n}")

    blocks_with_counts = blocks.join(compute_ngram_totals(1), "block")
    size = TrainingSize(
        n_documents or 0,
        n_tokens or 0,
        _count_distinct_training_tokens(blocks_with_counts),
    )
    for n in range(2, order + 1):
        blocks_with_counts = blocks_with_counts.join(compute_ngram_totals(n), "block")
    return InterpolatedModel(
        blocks_with_counts, size, _fit_weights(blocks_with_counts, size, order)
    )


def fit_mixture_weights(probabilities: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per column of `probabilities` by EM, weighting the rows by `counts`.

    Each component gets a pseudocount of one, which keeps every weight positive.
    """
    n_components = probabilities.shape[1]
    probabilities = np.vstack([probabilities, np.eye(n_components)])
    counts = np.append(counts, np.ones(n_components))
    frequencies = counts / counts.sum()
    weights = np.full(n_components, 1 / n_components)
    log_likelihood = -np.inf
    while True:
        mixture = probabilities @ weights
        prev_log_likelihood = log_likelihood
        log_likelihood = frequencies @ np.log(mixture)
        if log_likelihood - prev_log_likelihood < TOLERANCE:
            return weights
        weights = weights * ((frequencies / mixture) @ probabilities)


class _Block(NamedTuple):
    """A decoded block. Per order, `ngrams` holds the n-gram ending at each token and `counts` its training count."""

    number: int
    doc_ids: pa.Array
    held_out: np.ndarray
    tokens: Words
    ngrams: list[SortedKeys]
    counts: list[np.ndarray]

    def in_training(self) -> np.ndarray:
        return np.repeat(~self.held_out, self.tokens.per_text)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, block_bytes):
        words = split_words(batch["text"])
        tokens = SortedKeys.of(
            np.insert(words.hashes, np.cumsum(words.per_text), END_TOKEN_HASH)
        )
        vocabulary = tokens.distinct
        codes = tokens.spread(np.arange(len(tokens.distinct)))
        lengths = words.per_text + 1
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": to_single_list_array(batch["doc_id"]),
                "held_out": to_single_list_array(batch["held_out"]),
                "lengths": to_single_list_array(lengths),
                "vocabulary": [compress_sorted_keys(vocabulary)],
                "codes": [compress_ints(codes)],
                "train_documents": [int(is_train.sum())],
                "train_tokens": [int(lengths[is_train].sum())],
            }
        )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[_Block]:
    for batch in batches:
        for row in batch.to_struct_array():
            hashes = decompress_sorted_keys(row["vocabulary"])[
                decompress_ints(row["codes"])
            ]
            tokens = Words(hashes, row["lengths"].values.to_numpy())
            ngrams = [SortedKeys.of(tokens.ngrams(n)) for n in range(1, max_order + 1)]
            counts = [
                keys.spread(decompress_ints(row[f"totals_{n}"]))
                for n, keys in enumerate(ngrams, 1)
            ]
            held_out = row["held_out"].values.to_numpy(zero_copy_only=False)
            yield _Block(
                row["block"].as_py(),
                row["doc_ids"].values,
                held_out,
                tokens,
                ngrams,
                counts,
            )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and local training counts, which are 0 for held-out-only n-grams."""
    for block in _unpack_blocks(batches, 0):
        ngrams = SortedKeys.of(block.tokens.ngrams(order))
        keys = ngrams.distinct
        counts = ngrams.sums(block.in_training())
        yield pa.record_batch(
            {
                "block": [block.number],
                "keys": [compress_sorted_keys(keys)],
                "counts": [compress_ints(counts)],
            }
        )


def _count_distinct_training_tokens(blocks_with_counts: DataFrame) -> int:
    """Return the vocabulary size. A token's c occurrences each add 1 / c, which sums to 1 across all blocks."""

    def sum_inverse_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _unpack_blocks(batches, 1):
            yield pa.record_batch(
                {"share": [float(np.sum(1 / block.counts[0][block.in_training()]))]}
            )

    return round(
        checkpoint_to_parquet(
            blocks_with_counts.mapInArrow(sum_inverse_counts, "share double")
        )
        .selectExpr("sum(share)")
        .first()[0]
        or 0
    )


def _compute_ml_estimates(
    tokens: Words,
    counts: list[np.ndarray],
    n_tokens: int | np.ndarray,
    n_documents: int,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each token's maximum-likelihood estimate for every order, and its bucket.

    Every word is followed by a token, so a context's count equals that of the (n-1)-gram ending at the previous token.
    """
    context_counts = [
        np.broadcast_to(n_tokens, len(tokens.hashes)),
        *(tokens.previous(count, n_documents) for count in counts[:-1]),
    ]
    buckets = np.zeros(len(tokens.hashes), np.int64)
    for order, context_count in enumerate(context_counts, 1):
        buckets = np.where(
            context_count > 0,
            order * BUCKETS_PER_ORDER + np.frexp(context_count)[1] - 1,
            buckets,
        )
    return [
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts)
    ], buckets


def _count_leave_one_out_events(block: _Block, size: TrainingSize) -> pa.RecordBatch:
    """Count a block's training tokens, grouped by bucket and quantised leave-one-document-out estimates."""
    tokens = block.tokens
    is_train = block.in_training()
    loo_counts = [
        (count - tokens.repeats(ngrams)) * is_train
        for ngrams, count in zip(block.ngrams, block.counts)
    ]
    n_other_tokens = size.tokens - np.repeat(tokens.per_text, tokens.per_text)
    estimates, cells = _compute_ml_estimates(
        tokens, loo_counts, n_other_tokens, size.documents - 1
    )
    for estimate in estimates:
        steps = 1 - np.rint(
            GRID_STEPS_PER_BIT * np.log2(np.where(estimate > 0, estimate, 1))
        ).astype(np.int64)
        cells = cells << GRID_BITS | steps * (estimate > 0)
    cells, event_counts = np.unique(cells[is_train], return_counts=True)
    return pa.record_batch({"cell": cells, "events": event_counts})


def _fit_weights(
    blocks_with_counts: DataFrame, size: TrainingSize, order: int
) -> np.ndarray:
    """Fit the weights of every bucket. An empty bucket falls back to the next rarer context's, or to equal weights."""

    def fit_bucket(cells: pa.Table) -> pa.Table:
        bucket = cells["bucket"][0].as_py()
        cells = cells.sort_by("cell")
        shifts = GRID_BITS * (order - np.arange(1, bucket // BUCKETS_PER_ORDER + 1))
        steps = cells["cell"].to_numpy()[:, None] >> shifts & (2**GRID_BITS - 1)
        estimates = np.where(steps > 0, 2 ** ((1 - steps) / GRID_STEPS_PER_BIT), 0)
        weights = fit_mixture_weights(
            np.insert(estimates, 0, size.uniform, axis=1), cells["events"].to_numpy()
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    cells = blocks_with_counts.mapInArrow(
        lambda batches: (
            _count_leave_one_out_events(block, size)
            for block in _unpack_blocks(batches, order)
        ),
        "cell long, events long",
    )
    cell_totals = aggregate(cells, ["cell"], events="sum(events)").withColumn(
        "bucket", shiftright("cell", GRID_BITS * order)
    )
    weights_by_bucket = dict(
        checkpoint_to_parquet(
            cell_totals.groupBy("bucket").applyInArrow(
                fit_bucket, "bucket long, weights array<double>"
            )
        ).collect()
    )

    weight_table = np.zeros(((order + 1) * BUCKETS_PER_ORDER, order + 1))
    for bucket, row in enumerate(weight_table):
        seen_orders, log2_count = divmod(bucket, BUCKETS_PER_ORDER)
        fallback = (
            weight_table[bucket - 1, : seen_orders + 1]
            if log2_count
            else 1 / (seen_orders + 1)
        )
        row[: seen_orders + 1] = weights_by_bucket.get(bucket, fallback)
    return weight_table
