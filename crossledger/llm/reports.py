"""Reports that apply each operator to the tables in a data directory and return one row per document or page.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.llm import sentence_pieces
from crossledger.llm.capture_index import build_capture_index
from crossledger.llm.decontamination import to_question_answer_pairs, find_leaks
from crossledger.llm.importance import fit_log_ratios, resample
from crossledger.llm.language_model import BloomModel, score_unigram_baseline
from crossledger.llm.line_rules import RULES, clean_lines, add_text_metrics
from crossledger.llm.near_duplicates import group_near_duplicates
from crossledger.llm.pii.bootstrap import generate_synthetic_labels
from crossledger.llm.pii.detection import find_personal_data
from crossledger.llm.pii.patterns import PII_KINDS
from crossledger.llm.pii.tagger import Tagger
from crossledger.llm.tables import read_table, row_key, sample_labels, text_or_empty
from crossledger.llm.token_counts import count_tokens
from crossledger.llm.toxicity import ToxicityModel
from crossledger.llm.vocabularies import resolve_tokenizer_path
from crossledger.llm.warc import read_archives, write_archives
from crossledger.storage.output import Output

# Documents with a toxicity probability at or above this threshold are rejected.
TOXICITY_THRESHOLD = 0.3

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document.

    The per-kind counts and ``base_sha256`` cover pattern matches only. ``spans`` lists both pattern matches and
    spans added by the tagger as ``kind:start:end``, and ``n_tagged`` counts the added spans.
    """

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans.kind", lambda span_kind: span_kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = _read_texts(spark, data_dir)
    return find_personal_data(
        documents, Tagger.fit(generate_synthetic_labels(documents))
    ).select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("pattern_spans")).cast("long").alias("n_tagged"),
    )


def quality_sample(
    spark: SparkSession,
    data_dir: str,
    share: float | None = None,
    max_labelled: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Report each document's importance weight and whether resampling towards high-quality text selects it.

    The target set is the documents with quality 1 among at most ``max_labelled`` labelled ones. ``share`` is the
    fraction of all rows to sample. It defaults to the positive label rate, or to 1 if there are no labels.
    """
    documents = _read_texts(spark, data_dir)
    labels = sample_labels(
        read_table(spark, data_dir, "labels"), "quality", max_labelled
    )
    if share is None:
        share = labels.agg(F.coalesce(F.avg("label"), F.lit(1.0))).first()[0]
    target_df = documents.join(
        F.broadcast(labels.where("label = 1")), "doc_id", "left_semi"
    )
    return resample(
        documents,
        fit_log_ratios(target_df, documents),
        round(share * documents.count()),
        seed,
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    byte_counts_df = _read_texts(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    token_counts_df = count_tokens(
        byte_counts_df, resolve_tokenizer_path(tokenizer, tokenizer_dir)
    )
    return token_counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def language_scores(spark: SparkSession, data_dir: str, order: int = 2) -> DataFrame:
    """Report each document's log10 probability under the n-gram model and an exact-count unigram baseline.

    Both are trained on six of seven folds; documents in the remaining fold are flagged ``held_out``.
    """
    documents = _read_texts(spark, data_dir)
    train_df = documents.where(~_is_held_out(7))
    scores = (
        BloomModel.fit(train_df, order)
        .score(documents)
        .groupBy("key")
        .agg(F.max("score").alias("score"))
    )
    baseline = score_unigram_baseline(
        documents.select(row_key().alias("key"), "doc_id", "text"), train_df
    )
    return baseline.join(scores, "key").select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to ``archives`` in ``output_dir``, read them back and return their capture index."""
    archive_dir = Output(spark, output_dir).path("archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    index = build_capture_index(read_archives(spark, archive_dir, with_payloads=False))
    return index.select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "position", "capture_number"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability. One fold of four is ``held_out`` from training."""
    documents = _read_texts(spark, data_dir)
    return (
        fit_toxicity(documents, data_dir)
        .score(documents, drop=["text"])
        .select(
            "doc_id",
            _is_held_out(4),
            "score",
            (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
            F.size("passages").cast("long").alias("n_passages"),
        )
    )


def fit_toxicity(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents' labels in ``data_dir``, holding out one fold of four for evaluation."""
    return ToxicityModel.fit(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").where(~_is_held_out(4)),
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Report each document's text metrics, the number of lines removed by cleaning, and whether it is kept.

    Documents that are too short or too repetitive are flagged ``base_failed``, regardless of the line-level rules.
    """
    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * word_count
    )
    return clean_lines(add_text_metrics(_read_texts(spark, data_dir))).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        *("n_lines", *(f"n_{rule}_lines" for rule in RULES), "lost_share"),
    )


def piece_digests(
    spark: SparkSession,
    data_dir: str,
    model: str = SENTENCEPIECE_MODEL_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report each document's SentencePiece token count, with SHA-256 digests of the token ids and decoded text."""
    encoded_df = sentence_pieces.encode(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(model, tokenizer_dir),
        with_decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, similarity: float = 0.85
) -> DataFrame:
    """Report each document's near-duplicate group, identified by its smallest id, and whether the document is kept."""
    groups = group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words, similarity
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, the benchmark items it leaks and the maximum overlap scores."""
    benchmark_items = to_question_answer_pairs(read_table(spark, data_dir, "benchmark"))
    return find_leaks(
        _read_texts(spark, data_dir), benchmark_items, drop=("text",)
    ).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(
            F.array_max(f"leaks.{metric}").alias(metric)
            for metric in ("bm25", "question_overlap", "answer_overlap")
        ),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(num_folds: int) -> Column:
    """Flag rows whose id hashes to fold index 2 of ``num_folds``. Rows with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )
