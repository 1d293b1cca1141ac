"""SentencePiece encoding and decoding, producing the same ids as the `sentencepiece` library.

The library is used only for normalisation. Segmentation uses a streaming Viterbi search, cached per distinct word.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, lit

from tabassay.llm.batches import (
    BATCH_BYTES,
    segments_to_binary,
    slice_by_size,
    segments_to_lists,
    id_as_long,
    lengths_to_offsets,
    segment_indices,
    segment_sums,
    split_text_batches,
    text_bytes,
    text_or_empty,
)
from tabassay.llm.chunk_memo import ChunkCache, broadcast_cached_loader
from tabassay.llm.viterbi import MergeOrderViterbi, StreamingViterbi

# Field numbers and enum values from the model file's protobuf schema.
PIECES_FIELD, TRAINER_FIELD, MODEL_TYPE_FIELD = 1, 2, 3
SPELLING_FIELD, SCORE_FIELD, KIND_FIELD = 1, 2, 3
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# The whitespace marker used in pieces, and the decoded text of the unknown piece.
SPACE_MARK, UNKNOWN_TEXT = "▁", " ⁇ "


def encode_pieces(
    documents: DataFrame, model_file: str, decode_again: bool = False
) -> DataFrame:
    """Encode each document into a (doc_id, text_crc32, piece_ids) row. Null or empty text yields no pieces.

    `text_crc32` is the checksum of the text's UTF-8 bytes. With `decode_again`, the same task also decodes the ids
    into a `text` column, which can be compared with the checksum as a round-trip check.
    """
    get_model = broadcast_cached_loader(
        documents.sparkSession, SentencePieceModel, model_file
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            pieces = get_model().encode(batch["text"])
            encoded = batch.drop_columns("text").append_column(
                "piece_ids", segments_to_lists(*pieces)
            )
            yield (
                encoded.append_column("text", get_model().decode(*pieces))
                if decode_again
                else encoded
            )

    texts_df = documents.select(
        id_as_long(), crc32(text_or_empty()).alias("text_crc32"), text_or_empty()
    )
    schema = "doc_id long, text_crc32 long, piece_ids array<int>"
    return texts_df.mapInArrow(
        encode_batches, f"{schema}, text string" if decode_again else schema
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode `piece_ids` into a `text` column, replacing any existing one.

    A null array decodes to an empty string. Null or out-of-vocabulary ids decode as the unknown piece, and byte pieces
    that are not valid UTF-8 as the replacement character. A round trip returns the text as normalised by the model,
    except that the U+2581 marker becomes a space.
    """
    get_model = broadcast_cached_loader(
        encoded_df.sparkSession, SentencePieceModel, model_file
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["piece_ids"]).fill_null(0).to_numpy()
            for row_slice in slice_by_size(4 * lengths, BATCH_BYTES):
                ids = batch["piece_ids"][row_slice].flatten().fill_null(-1).to_numpy()
                yield batch[row_slice].append_column(
                    "text", get_model().decode(ids, lengths[row_slice])
                )

    input_df = encoded_df.drop("text").withColumn(
        "piece_ids", col("piece_ids").cast("array<int>")
    )
    # Rename columns temporarily because mapInArrow cannot handle column names that contain a dot.
    renamed_df = input_df.toDF(
        *(
            name if name == "piece_ids" else f"other_{i}"
            for i, name in enumerate(input_df.columns)
        )
    )
    return renamed_df.mapInArrow(
        decode_batches, renamed_df.withColumn("text", lit("")).schema
    ).toDF(*input_df.columns, "text")


class SentencePieceModel:
    """A unigram or BPE SentencePiece model. User-defined and unused pieces are not supported."""

    def __init__(self, file: bytes):
        fields = _parse_protobuf_fields(file)
        trainer_spec = dict(
            _parse_protobuf_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == TRAINER_FIELD
                )
            )
        )
        viterbi_cls = {UNIGRAM: StreamingViterbi, BPE: MergeOrderViterbi}.get(
            trainer_spec.get(MODEL_TYPE_FIELD, UNIGRAM)
        )
        pieces = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECES_FIELD
        ]
        if not viterbi_cls or any(
            piece.get(KIND_FIELD, NORMAL) not in (NORMAL, UNKNOWN, CONTROL, BYTE)
            for piece in pieces
        ):
            raise ValueError(
                "only unigram and byte-pair models without user-defined or unused pieces are supported"
            )

        scores = {}
        surfaces = []
        self._ids = {}
        self._byte_ids = {}
        for piece_id, piece in enumerate(pieces):
            piece_type = piece.get(KIND_FIELD, NORMAL)
            piece_text = piece[SPELLING_FIELD].decode().replace(SPACE_MARK, " ")
            if piece_type == NORMAL:
                (scores[piece_text],) = struct.unpack(
                    "<f", piece.get(SCORE_FIELD, bytes(4))
                )
                self._ids[piece_text] = (piece_id,)
                surfaces.append(piece_text.encode())
            elif piece_type == BYTE:
                surfaces.append(
                    bytes.fromhex(piece_text.removeprefix("<0x").removesuffix(">"))
                )
                self._byte_ids[surfaces[-1][0]] = piece_id
            else:
                surfaces.append(UNKNOWN_TEXT.encode() if piece_type == UNKNOWN else b"")
        self._surfaces, self._surface_sizes = text_bytes(
            pa.array(surfaces, pa.binary())
        )
        self._library = sentencepiece.SentencePieceProcessor(model_proto=file)
        self._prefix = " " * self._library.normalize("a").startswith(SPACE_MARK)
        self._viterbi, self._memo = viterbi_cls(scores), ChunkCache(self._encode_chunks)

        # Text can safely be split between two characters whose bytes are never adjacent in a piece,
        # because all Viterbi paths converge there.
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        for piece_text in scores:
            utf8 = piece_text.encode()
            self._joins[list(utf8[:-1]), list(utf8[1:])] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all texts and the number of ids per text."""
        normalized = [
            self._library.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, sizes = text_bytes(pa.array(normalized, pa.large_string()))
        ids, lengths = self._memo.encode(
            data, sizes, ~self._joins[np.roll(data, 1), data]
        )
        if not self._byte_ids:
            # Collapse consecutive unknown characters into a single unknown piece.
            keep_mask = (ids != self._library.unk_id()) | (np.roll(ids, 1) != ids)
            keep_mask[lengths_to_offsets(lengths)[:-1][lengths > 0]] = True
            ids = ids[keep_mask]
            lengths = segment_sums(keep_mask, lengths)
        return ids.astype(np.int32), lengths

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        ids = np.where(
            (ids >= 0) & (ids < len(self._surface_sizes)), ids, self._library.unk_id()
        )
        sizes = self._surface_sizes[ids]
        data = self._surfaces[
            segment_indices(lengths_to_offsets(self._surface_sizes)[ids], sizes)
        ]
        raw_texts = segments_to_binary(data, segment_sums(sizes, lengths)).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self._prefix)
                for text in raw_texts
            ],
            pa.string(),
        )

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, end_offsets = [], []
        for chunk in chunks.to_numpy(zero_copy_only=False):
            for piece in self._viterbi.split(chunk):
                ids += self._ids.get(piece) or self._fallback(piece)
            end_offsets.append(len(ids))
        return np.array(ids, np.uint32), np.diff(end_offsets, prepend=0)

    def _fallback(self, character: str) -> list[int]:
        return (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._library.unk_id()]
        )


def _parse_protobuf_fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into (field number, value) pairs. Non-varint values are returned as raw bytes."""
    fields, offset = [], 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields.append((field_number, read_varint()))
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields.append((field_number, message[offset : offset + size]))
            offset += size
    return fields
