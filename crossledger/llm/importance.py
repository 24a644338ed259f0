"""Data selection by importance resampling, following Xie et al. (2023).

The target and raw texts are each modelled as a bag of hashed unigrams and bigrams. A document's weight is the
ratio of its probabilities under the two models. Adding Gumbel noise to the log weights and taking the top *k*
samples without replacement in proportion to the weights.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.llm.batches import Columns, append_columns, map_batches
from crossledger.llm.tables import store
from crossledger.llm.words import Words, split_words

# The search for the k-th key stops narrowing once at most this many rows remain between its bounds.
_FINALISTS = 10_000


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, buckets: int = 1 << 16, prior: float = 10.0
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the ``text`` of ``target`` to that in ``raw``.

    Both tables are counted in full. The target model is smoothed towards the raw model with ``prior`` pseudocounts
    per bucket, so a small target has little effect and an empty one gives every document the same weight.
    """
    target_counts = _count_buckets(target, buckets)
    raw_counts = _count_buckets(raw, buckets)
    raw_probabilities = (raw_counts + 1) / (raw_counts + 1).sum()
    return np.log(
        (target_counts / raw_probabilities + prior * buckets)
        / (target_counts.sum() + prior * buckets)
    )


def resample(
    documents: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Sample ``k`` documents in proportion to their weights, or all non-blank documents if there are fewer.

    Returns one row per input row: ``doc_id``, ``n_words``, ``log_weight``, ``sample_key`` and ``kept``. A null or
    blank text has log weight 0 and a null key, and is never selected. The noise is a hash of the id, text and
    ``seed``, so task retries are deterministic. Duplicate rows tie; if the tie spans rank *k*, only enough of
    them are kept to reach ``k``.
    """
    ratios_broadcast = documents.sparkSession.sparkContext.broadcast(log_ratios)
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12) + 0.5
    ) / float(1 << 52)
    weighted_df = append_columns(
        documents.select("doc_id", "text", (-F.log(-F.log(uniform))).alias("noise")),
        lambda batch: _compute_log_weights(batch["text"], ratios_broadcast.value),
        "n_words long, log_weight double",
        drop=["text"],
    )
    sample_key = F.when(F.col("n_words") > 0, F.col("log_weight") + F.col("noise"))
    keyed_df = store(
        weighted_df.withColumns(
            {"sample_key": sample_key, "row": F.monotonically_increasing_id()}
        ),
        "sample-keys",
    )
    is_selected = _is_in_top_k(keyed_df.select("sample_key", "row").dropna(), k)
    return keyed_df.select(
        "doc_id", "n_words", "log_weight", "sample_key", is_selected.alias("kept")
    )


def _is_in_top_k(keys: DataFrame, k: int) -> Column:
    """Return a predicate for the top ``k`` rows by key, computed without a global sort.

    Each iteration draws a bounded sample from the remaining candidates, then narrows them using two
    sampled pivots that are expected to bracket the *k*-th key.
    """
    sort_key = F.struct("sample_key", "row")

    def to_literal(row: tuple[float, int]) -> Column:
        return F.struct(
            F.lit(row[0]).alias("sample_key"), F.lit(row[1]).cast("long").alias("row")
        )

    num_remaining = keys.count()
    k = min(k, num_remaining)
    if k <= 0:
        return F.lit(False)
    while num_remaining > _FINALISTS:
        sample = sorted(keys.orderBy(F.xxhash64("row")).take(_FINALISTS), reverse=True)
        expected_rank, margin = k * _FINALISTS // num_remaining, _FINALISTS // 40 + 1
        upper, lower = (
            to_literal(sample[np.clip(expected_rank + offset, 1, _FINALISTS - 2)])
            for offset in (-margin, margin)
        )
        num_above, num_not_below = keys.agg(
            F.count_if(sort_key > upper), F.count_if(sort_key >= lower)
        ).first()
        if k <= num_above:
            keys = keys.where(sort_key > upper)
            num_remaining = num_above
        elif k <= num_not_below:
            keys = keys.where(sort_key.between(lower, upper))
            num_remaining = num_not_below - num_above
            k = k - num_above
        else:
            keys = keys.where(sort_key < lower)
            num_remaining = num_remaining - num_not_below
            k = k - num_not_below
    return F.col("sample_key").isNotNull() & (
        sort_key >= to_literal(sorted(keys.collect())[-k])
    )


def _extract_features(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[Words, np.ndarray]]:
    words = split_words(texts)
    for ngrams in (words, words.ngrams(2)):
        yield ngrams, (ngrams.hashes % np.uint64(buckets)).view(np.int64)


def _compute_log_weights(texts: pa.Array, log_ratios: np.ndarray) -> Columns:
    (unigrams, unigram_buckets), (bigrams, bigram_buckets) = _extract_features(
        texts, len(log_ratios)
    )
    return {
        "n_words": unigrams.sizes,
        "log_weight": unigrams.sums(log_ratios[unigram_buckets])
        + bigrams.sums(log_ratios[bigram_buckets]),
    }


def _compute_partial_counts(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for _, bucket_ids in _extract_features(batch["text"], buckets):
            counts += np.bincount(bucket_ids, minlength=buckets)
    yield {"bucket": np.flatnonzero(counts), "occurrences": counts[counts > 0]}


def _count_buckets(documents: DataFrame, buckets: int) -> np.ndarray:
    partial_counts = map_batches(
        documents.select("text"),
        partial(_compute_partial_counts, buckets),
        "bucket long, occurrences long",
    )
    bucket_ids, occurrences = (
        partial_counts.groupBy("bucket").sum("occurrences").toArrow().columns
    )
    return np.bincount(bucket_ids.to_numpy(), occurrences.to_numpy(), buckets)
