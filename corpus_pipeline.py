"""Turn raw documents into training token ids: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes a session, the previous stage's output, and the data directory, which contains ``labels``
and ``benchmark``. Every stage except the last preserves its input columns, regardless of their names.
Null and empty texts pass through every stage and produce no token ids. Duplicate rows are reduced to one.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.llm import sentence_pieces
from crossledger.llm.decontamination import to_question_answer_pairs, find_leaks
from crossledger.llm.near_duplicates import drop_near_duplicates
from crossledger.llm.pii.bootstrap import generate_synthetic_labels
from crossledger.llm.pii.detection import mask_personal_data
from crossledger.llm.pii.tagger import Tagger
from crossledger.llm.reports import (
    SENTENCEPIECE_MODEL_FILE,
    TOXICITY_THRESHOLD,
    fit_toxicity,
)
from crossledger.llm.tables import read_table, store
from crossledger.llm.vocabularies import resolve_tokenizer_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely to be toxic."""
    scored_df = fit_toxicity(docs, sf_dir).score(_nest_other_columns(docs))
    return _unnest_other_columns(
        scored_df.where(F.col("score") < TOXICITY_THRESHOLD), docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and an 80% similarity threshold."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are contaminated with a benchmark item."""
    flagged_df = find_leaks(
        _nest_other_columns(docs),
        to_question_answer_pairs(read_table(spark, sf_dir, "benchmark")),
    )
    return _unnest_other_columns(flagged_df.where(~F.col("contaminated")), docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    masked_df = mask_personal_data(docs, Tagger.fit(generate_synthetic_labels(docs)))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text`` into ``ids`` and ``n_tokens``. ``round_trip`` flags whether decoding restores the text."""
    other_cols = F.struct(
        *docs.drop("text", "ids", "n_tokens", "round_trip").columns
    ).alias("others")
    hashed_df = docs.select(
        other_cols,
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"),
        "doc_id",
        "text",
    )
    return sentence_pieces.encode(
        hashed_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), with_decoded=True
    ).select(
        "others.*",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.xxhash64("decoded") == F.col("digest")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_people),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct to avoid name collisions with an operator's output columns."""
    return docs.select(F.struct(*docs.drop("text").columns).alias("others"), "text")


def _unnest_other_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select("others.*", "text").select(*docs.columns)
