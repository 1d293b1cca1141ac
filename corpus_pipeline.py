"""Pipeline from raw documents to packed training sequences: two quality filters, two deduplication steps, and packing.

Each stage takes the session, the previous stage's output, and the table directory. All stages but the last preserve
the input columns. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tabassay.llm.line_dedup import drop_duplicate_lines
from tabassay.llm.minhash import MinHash
from tabassay.llm.near_duplicates import drop_near_duplicates
from tabassay.llm.quality_rules import WORD_PATTERN, evaluate_documents
from tabassay.llm.queries import (
    MIN_QUALITY_SCORE,
    train_quality_model,
    list_packed_pieces,
    read_table,
)
from tabassay.llm.storage import new_checkpoint_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and all documents from sources that mostly fail the rules."""
    return (
        evaluate_documents(docs, carry=docs.columns).where("kept").select("document.*")
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rated low quality by a classifier trained on the labels in `sf_dir`. Null text counts as empty."""
    return docs.where(
        train_quality_model(spark, sf_dir).score("text") >= MIN_QUALITY_SCORE
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute `n_chars`.

    Documents that lose all their words are dropped. Documents with no removed lines are unchanged, even if null
    or empty.
    """
    document = col("document")
    cleaned_document = document.withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        cleaned_document = cleaned_document.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    result = when(col("n_dropped") > 0, cleaned_document).otherwise(document)
    deduplicated_df = drop_duplicate_lines(docs, least_documents=10)
    filtered_df = deduplicated_df.where(
        (col("n_dropped") == 0) | col("kept_text").rlike(WORD_PATTERN)
    )
    return filtered_df.select(result.alias("document")).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Documents with no words or no id are always kept."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return one row per document piece."""
    return list_packed_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_checkpoint_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
