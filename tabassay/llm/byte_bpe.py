"""Encode texts with a `tokenizers` file, producing the same ids as that library with `add_special_tokens=False`."""

import json
import string
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tabassay.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    segment_indices,
    split_text_batches,
    text_bytes,
)
from tabassay.llm.chunk_memo import ChunkCache

# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Latin letters after an optional space, which the byte-level pattern never splits.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ž]+$"
# The NUL byte and its token in a byte-level vocabulary.
SEPARATOR, SEPARATOR_TOKEN = "\0", "Ā"
WORDS_PER_PART, PARTS_PER_CALL = 32, 256
# Cap the document count too, since even documents with almost no tokens use memory.
DOCUMENTS_PER_GROUP = 2**17

BYTE_VALUES = np.arange(256)
IS_LETTER = np.isin(BYTE_VALUES, list(string.ascii_letters.encode()))


class TextEncoder:
    """Batch text encoder. Byte-level BPE results are cached per distinct word; other tokenizers encode whole texts."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        self._added_tokens = [token["content"] for token in settings["added_tokens"]]
        self._memo = (
            ChunkCache(_ChunkEncoder(self._tokenizer, settings))
            if _is_standard_byte_bpe(settings)
            else None
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the token count per text."""
        if self._memo:
            data, sizes = text_bytes(texts)
            ids, lengths = self._memo.encode(
                data, sizes, self._safe_cuts(texts, data, sizes)
            )
        else:
            text_ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            ids = np.fromiter(chain.from_iterable(text_ids), np.uint32)
            lengths = np.fromiter(map(len, text_ids), np.int64)
        return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1

    def encode_groups(
        self, batches: Iterable[pa.RecordBatch], end_id: int, tokens_per_group: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Encode (doc_id, text) batches and yield groups of whole documents as (doc ids, token ids, token counts).

        A group is flushed after the batch that brings it to `tokens_per_group` tokens or `DOCUMENTS_PER_GROUP`
        documents.
        """

        def flush(group: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            doc_ids, ids, lengths = zip(*group)
            group.clear()
            return (
                pa.concat_arrays(doc_ids),
                np.concatenate(ids),
                np.concatenate(lengths),
            )

        buffer = []
        for batch in split_text_batches(batches, min(BATCH_BYTES, tokens_per_group)):
            buffer.append((batch["doc_id"], *self.encode(batch["text"], end_id)))
            n_documents, n_tokens, _ = (sum(map(len, parts)) for parts in zip(*buffer))
            if n_tokens >= tokens_per_group or n_documents >= DOCUMENTS_PER_GROUP:
                yield flush(buffer)
        if buffer:
            yield flush(buffer)

    def _safe_cuts(
        self, texts: pa.Array, data: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the byte positions where the pre-tokenizer splits regardless of context.

        These are the last space before a word and the end of a run of ASCII letters.
        """
        next_bytes = data[1:]
        is_letter = IS_LETTER.take(data)
        starts_word = np.logical_and.reduce(
            [
                next_bytes > ord(" "),
                *(next_bytes != lead for lead in UNICODE_SPACE_LEAD_BYTES),
            ]
        )
        split_mask = np.zeros(len(data), bool)
        split_mask[:-1] = (data[:-1] == ord(" ")) & starts_word
        split_mask[1:] |= is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)
        for added_token in self._added_tokens:
            has_token = pc.match_substring(texts, added_token).to_numpy(
                zero_copy_only=False
            )
            if has_token.any():
                split_mask &= ~np.repeat(has_token, sizes)
        return split_mask


class _ChunkEncoder:
    """Tokenizes many short chunks at once, then maps the ids back to their chunks using each token's byte length.

    Most of the library's overhead is per input part. Plain words need no pre-tokenization, so dozens are joined into
    one part, delimited by a byte that appears in no BPE merge.
    """

    def __init__(self, tokenizer: Tokenizer, settings: dict):
        self._splitting = tokenizer
        self._unsplit = Tokenizer(tokenizer.model)
        self._unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._separator_id = tokenizer.token_to_id(SEPARATOR_TOKEN)
        byte_lengths = {
            token_id: len(token)
            for token, token_id in settings["model"]["vocab"].items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in settings["added_tokens"]
        }
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())

    def __call__(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_plain = pc.match_substring_regex(chunks, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        joined = map(
            SEPARATOR.join,
            batched(
                chunks.filter(is_plain).to_numpy(zero_copy_only=False), WORDS_PER_PART
            ),
        )
        word_ids = _encode_to_ids(self._unsplit, list(joined))
        other_ids = _encode_to_ids(
            self._splitting, chunks.filter(~is_plain).to_pylist()
        )
        ids = np.append(other_ids, word_ids[word_ids != self._separator_id])

        order = np.argsort(is_plain, kind="stable")
        byte_offsets = lengths_to_offsets(pc.binary_length(chunks).to_numpy()[order])
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        starts = np.empty_like(order)
        lengths = np.empty_like(order)
        starts[order], lengths[order] = id_offsets[:-1], np.diff(id_offsets)
        return ids[segment_indices(starts, lengths)], lengths


def _encode_to_ids(tokenizer: Tokenizer, parts: list[str]) -> np.ndarray:
    encodings = (
        tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True, add_special_tokens=False
        )[0]
        for batch in batched(parts, PARTS_PER_CALL)
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )


def _is_standard_byte_bpe(settings: dict) -> bool:
    """Return whether the tokenizer uses the standard byte-level pattern and its tokens preserve the input bytes."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and [token for token in model["vocab"] if SEPARATOR_TOKEN in token]
        == [SEPARATOR_TOKEN]
        and not any(
            token["lstrip"] or token["rstrip"] for token in settings["added_tokens"]
        )
    )
