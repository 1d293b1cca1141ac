"""Queries that run each corpus operator on a full table with production settings.

Every query takes a SparkSession and a directory of Parquet tables. Queries that tokenise also take a directory of
vocabulary files, which defaults to the TOKENIZER_DIR environment variable. Texts and ids are reported as checksums.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tabassay.llm.collision_search import find_nearest_neighbors
from tabassay.llm.language_model import fit_language_model
from tabassay.llm.line_dedup import drop_duplicate_lines
from tabassay.llm.main_text import extract_main_text
from tabassay.llm.minhash import MinHash
from tabassay.llm.near_duplicates import find_duplicate_groups
from tabassay.llm.packing import pack_documents
from tabassay.llm.quality_classifier import QualityModel, fit_quality_model
from tabassay.llm.quality_rules import evaluate_documents
from tabassay.llm.sentence_pieces import encode_pieces
from tabassay.llm.storage import new_checkpoint_path
from tabassay.llm.token_shards import write_token_shards

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.5


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the document-level and host-level filters."""
    return evaluate_documents(read_table(spark, sf_dir, "documents")).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_rate",
        "host_rejected",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbors(
        embeddings, embeddings.where("vec_id % 100 = 0"), k=10
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return find_duplicate_groups(
        read_table(spark, sf_dir, "documents"), MinHash(shingle_words=4)
    ).drop("text_hash")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six of seven folds of the corpus."""
    return fit_language_model(
        read_table(spark, sf_dir, "documents"), held_out=in_fold(2, of=7), order=3
    ).scores()


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    scored_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        in_fold(1, of=3).alias("held_out"),
        train_quality_model(spark, sf_dir).score().alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def token_shards(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as wavelet-matrix shards, then read them back and return one row per document."""
    documents = read_table(spark, sf_dir, "documents")
    path = new_checkpoint_path(spark, "token-shards")
    shards = write_token_shards(
        documents, path, get_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir), end_id=0
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines that occur in 10 or more documents and return line counts and a checksum of the remaining text."""
    return drop_duplicate_lines(
        read_table(spark, sf_dir, "documents"), least_documents=10
    ).selectExpr(
        "document.doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def sentence_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's piece ids and whether they round-trip to the original text."""
    model_file = get_vocabulary_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    decoded_df = encode_pieces(
        read_table(spark, sf_dir, "documents"), model_file, decode_again=True
    )
    return decoded_df.selectExpr(
        "doc_id",
        "bigint(size(piece_ids)) AS n_pieces",
        "piece_ids",
        "crc32(text) AS decoded_crc32",
        "crc32(text) = text_crc32 AS round_trip",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the location of each document piece."""
    return list_packed_pieces(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def list_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return one row per piece, with a checksum of its token ids in the packed sequence."""
    sequences_df = pack_documents(
        documents,
        get_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir),
        end_id=1,
        capacity=2048,
    )
    pieces_df = sequences_df.selectExpr(
        "sequence_id",
        """inline(transform(pieces, piece -> struct(
        piece.doc_id AS doc_id, piece.start AS start, piece.length AS length,
        crc32(substring(ids, int(4 * piece.offset + 1), int(4 * piece.length))) AS ids_crc32,
        piece.doc_tokens AS doc_tokens, piece.offset AS offset
    )))""",
    )
    return pieces_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def train_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train the quality classifier on two thirds of the labels, using each text as of the time it was labelled."""
    labels = read_table(spark, sf_dir, "labels").where(~in_fold(1, of=3))
    return fit_quality_model(read_table(spark, sf_dir, "documents"), labels)


def in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold` out of `of` folds. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the query `name`. It expects views with the same names as the tables."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
