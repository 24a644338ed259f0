"""Toxic passage detection using maximal scoring segments.

Each word is scored by its log-odds of appearing in a toxic rather than a clean document. The algorithm of
Ruzzo and Tompa (1999) then finds all maximal scoring segments. In clean text, high segment scores are rare
events with an exponential tail (Karlin and Altschul, 1990). That tail, fitted on clean documents, determines
which passages are significant for a given text length and how they combine into a document-level score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.llm.batches import Columns, append_columns, to_list_array, map_batches
from crossledger.llm.tables import sample_labels, store
from crossledger.llm.words import HashIndex, Terms, Words, combine_hashes, split_terms

# A word gets its own score if its absolute log-odds reach this threshold and are significant after correcting
# for the number of words frequent enough to test. All other words share one neutral score, because weak
# associations reflect topic or language.
_INFORMATIVE_LOG_ODDS = 2.0
_MIN_TESTABLE_USES = 4
_MIN_EVIDENCE = 7.0

# Stem lengths in bytes. A word missing from the lexicon falls back to its longest stem that has a score.
_STEM_BYTES = (7, 5)

# Upper bound on the neutral score. It is negative so that passages cannot extend indefinitely.
_MAX_NEUTRAL_SCORE = -0.01

# The tail is fitted on passages from clean documents that score above this threshold.
_TAIL_START = 1.0

# Scale used to normalise evidence. Surprisal beyond this level is close to conclusive.
_SUFFICIENT_SURPRISAL = 20.0

# Upper bound on the log-odds of a text with no passages, regardless of the class balance in the training data.
_MAX_INTERCEPT = -2.0

_CLASS_NAMES = ("clean", "toxic")
_PASSAGES_SCHEMA = (
    "n_words long, passages array<struct<start: long, end: long, log_odds: double>>"
)


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[tuple[int, int]]:
    """Return the first and last index of every maximal scoring segment, in linear time.

    The inputs cover only the positive elements of a sequence, giving the cumulative sum before and after each.
    """
    # Each entry is (first index, last index, index of the nearest earlier segment with a lower starting sum).
    segments: list[tuple[int, int, int]] = []
    for last in range(len(sums_before)):
        first, predecessor = last, len(segments) - 1
        while True:
            while (
                predecessor >= 0
                and sums_before[segments[predecessor][0]] >= sums_before[first]
            ):
                predecessor = segments[predecessor][2]
            if (
                predecessor < 0
                or sums_after[segments[predecessor][1]] >= sums_after[last]
            ):
                break
            merged_segment = segments[predecessor]
            del segments[predecessor:]
            first, _, predecessor = merged_segment
        segments.append((first, last, predecessor))
    return [(first, last) for first, last, _ in segments]


@dataclass
class Lexicon:
    """Informative words and stems, with their counts (``uses``) in clean texts (row 0) and toxic texts (row 1).

    ``shares`` holds each class's proportion of all word occurrences. ``doubts`` holds the probability that each
    word's association with a class is spurious. Words missing from ``index`` get the ``neutral`` score.
    """

    index: HashIndex
    uses: np.ndarray
    doubts: np.ndarray
    shares: np.ndarray
    prior: float
    neutral: float

    @classmethod
    def fit(cls, examples: DataFrame, prior: float, max_words: int) -> "Lexicon":
        """Fit the lexicon from per-class word counts, smoothed by a Dirichlet prior with pseudocount ``prior``."""
        counts = map_batches(
            examples,
            _count_uses,
            "word long, clean long, toxic long, texts long, contexts long",
        )
        word_count = F.col("clean") + F.col("toxic")
        # Cap each word's count at its estimated number of distinct contexts, so a copied phrase counts only once.
        n_contexts = -64 * F.log1p(-F.bit_count(F.bit_or("contexts")) / 64)
        discounted = (
            (F.sum(name) * F.least(n_contexts / F.sum(word_count), F.lit(1.0))).alias(
                name
            )
            for name in _CLASS_NAMES
        )
        counts = store(
            counts.groupBy("word").agg(*discounted, F.sum("texts").alias("texts")),
            "word-labels",
        )
        *totals, n_tests = counts.agg(
            *map(F.sum, _CLASS_NAMES), F.count_if(word_count >= _MIN_TESTABLE_USES)
        ).first()
        totals = np.array([total or 0 for total in totals]) + 1.0
        shares = totals / totals.sum()

        def llr_term(observed: Column, share: float) -> Column:
            return F.when(
                observed > 0, observed * F.log(observed / (word_count * share))
            ).otherwise(0.0)

        llr = llr_term(F.col("clean"), shares[0]) + llr_term(F.col("toxic"), shares[1])
        log_odds = F.log(
            (F.col("toxic") / shares[1] + prior) / (F.col("clean") / shares[0] + prior)
        )
        # Correct the log-likelihood ratio (LLR) threshold for multiple testing, so at most about one word passes
        # by chance. Words found in a single text are excluded because they reflect its topic.
        min_llr = max(np.log(n_tests + 1), _MIN_EVIDENCE)
        informative = counts.where(
            (llr >= min_llr)
            & (F.abs(log_odds) >= _INFORMATIVE_LOG_ODDS)
            & (F.col("texts") > 1)
        )
        # A word just above the threshold is more likely spurious than not, so its odds are shrunk accordingly.
        null_prob = 1 - 1 / (1 + F.exp(min_llr + 2 - llr))
        informative = (
            informative.orderBy(llr.desc(), "word")
            .limit(max_words)
            .select("word", null_prob, *_CLASS_NAMES)
            .toArrow()
        )
        word_hashes, null_probs, *class_counts = (
            column.to_numpy() for column in informative.columns
        )
        neutral_score = min(
            _compute_log_odds(totals - np.sum(class_counts, axis=1), shares, prior),
            _MAX_NEUTRAL_SCORE,
        )
        return cls(
            HashIndex(word_hashes.view(np.uint64)),
            np.array(class_counts),
            null_probs,
            shares,
            prior,
            neutral_score,
        )

    def scores(self, words: Terms, labels: np.ndarray | None = None) -> np.ndarray:
        """Return the log-odds of each word.

        Pass ``labels`` only for training texts. Each text's own occurrences are then subtracted from the counts
        (leave-one-out), so calibration treats it like unseen data.
        """
        matches = np.stack(
            [self.index.find(hashes) for hashes in _hash_words_and_stems(words)]
        )
        in_vocab = np.flatnonzero(matches.max(axis=0) >= 0)
        matches = matches[:, in_vocab]
        text_ids = words.owners[in_vocab]
        entry_ids = np.choose((matches >= 0).argmax(axis=0), matches)
        class_counts = self.uses[:, entry_ids]
        if labels is not None:
            counted_keys = np.sort(
                (text_ids << 32 | matches)[
                    (matches >= 0) & _is_distinct_use(words)[in_vocab]
                ]
            )
            left, right = (
                np.searchsorted(counted_keys, text_ids << 32 | entry_ids, side)
                for side in ("left", "right")
            )
            class_counts[labels[text_ids], np.arange(len(in_vocab))] -= right - left
        null_probs = self.doubts[entry_ids]
        scores = np.full(len(words.hashes), self.neutral)
        scores[in_vocab] = np.log(
            null_probs
            + (1 - null_probs)
            * np.exp(_compute_log_odds(class_counts, self.shares, self.prior))
        )
        scores[_is_consecutive_repeat(words)] = 0
        return scores

    def passages(self, texts: pa.Array, labels: np.ndarray | None = None) -> Columns:
        """Return each text's word count and maximal scoring passages. See ``scores`` for ``labels``."""
        words = split_terms(texts)
        scores = self.scores(words, labels)
        first_words = []
        last_words = []
        passage_scores = []
        for text_id in np.flatnonzero(words.sums(scores > 0)):
            start = words.bounds[text_id]
            text_scores = scores[start : words.bounds[text_id + 1]]
            positive_idx = np.flatnonzero(text_scores > 0)
            prefix_sums = np.append(0, text_scores.cumsum())
            sums_before = prefix_sums[positive_idx].tolist()
            sums_after = prefix_sums[positive_idx + 1].tolist()
            for first, last in find_maximal_segments(sums_before, sums_after):
                if sums_after[last] - sums_before[first] > _TAIL_START:
                    first_words.append(start + positive_idx[first])
                    last_words.append(start + positive_idx[last])
                    passage_scores.append(sums_after[last] - sums_before[first])
        first_words = np.array(first_words, int)
        last_words = np.array(last_words, int)
        spans = pa.StructArray.from_arrays(
            [*words.span(first_words, last_words), np.array(passage_scores)],
            ["start", "end", "log_odds"],
        )
        return {
            "n_words": words.sizes,
            "passages": to_list_array(
                spans, np.searchsorted(first_words, words.bounds)
            ),
        }


@dataclass
class Tail:
    """Exponential tail model of passage scores in clean text.

    A clean text of *n* words is expected to have ``rate * n * exp(-decay * s)`` passages that score above *s*.
    """

    rate: float
    decay: float
    max_expected: float

    @classmethod
    def fit(cls, clean_df: DataFrame, max_expected: float) -> "Tail":
        """Fit a peaks-over-threshold model.

        Ten pseudo-observations shrink the decay towards 1, its theoretical value for true log-odds.
        """
        excess = F.aggregate(
            "passages.log_odds",
            F.lit(0.0),
            lambda acc, score: acc + score - _TAIL_START,
        )
        n_peaks, total_excess, n_words = (
            clean_df.agg(F.sum(F.size("passages")), F.sum(excess), F.sum("n_words"))
            .fillna(0)
            .first()
        )
        decay = (n_peaks + 10) / (total_excess + 10)
        return cls(
            (n_peaks + 1) / (n_words + 1) * np.exp(decay * _TAIL_START),
            decay,
            max_expected,
        )

    def surprise(self, passage: Column) -> Column:
        """Return the surprisal: the negative log of the passage's E-value in a clean text of the same length."""
        return self.decay * passage["log_odds"] - F.log(self.rate * F.col("n_words"))

    def significant(self) -> Column:
        """Return the row's statistically significant passages."""
        return F.filter(
            "passages",
            lambda passage: self.surprise(passage) >= -np.log(self.max_expected),
        )

    def evidence(self) -> Column:
        """Sum the softplus of each passage's surprisal, damping large totals. Insignificant passages add almost 0."""

        def add_softplus(acc: Column, passage: Column) -> Column:
            surprisal = self.surprise(passage)
            return (
                acc
                + F.greatest(surprisal, F.lit(0.0))
                + F.log1p(F.exp(-F.abs(surprisal)))
            )

        return F.asinh(
            F.aggregate("passages", F.lit(0.0), add_softplus) / _SUFFICIENT_SURPRISAL
        )


@dataclass
class ToxicityModel:
    """Toxicity classifier combining a lexicon, a tail model and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    tail: Tail
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_labelled: int = 100_000,
        max_words: int = 200_000,
        prior: float = 2.0,
        max_expected: float = 0.05,
    ) -> "ToxicityModel":
        """Train on at most ``max_labelled`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

        Near-duplicates are removed first; otherwise their rare words would appear to predict the label.
        ``max_words`` caps the lexicon size. A passage is significant if a clean text of the same length is expected
        to have at most ``max_expected`` that score as high. Without toxic examples, every text gets a low score.
        """
        labelled_df = documents.select("doc_id", "text").join(
            F.broadcast(sample_labels(labels, "toxic", max_labelled)), "doc_id"
        )
        duplicate_groups = append_columns(
            labelled_df, _compute_minhash_keys, "family long"
        ).groupBy("family", "label")
        examples = store(
            duplicate_groups.agg(F.min("text").alias("text")).drop("family"),
            "labelled-texts",
        )
        lexicon = Lexicon.fit(examples, prior, max_words)
        lexicon_bc = documents.sparkSession.sparkContext.broadcast(lexicon)
        passages_df = append_columns(
            examples,
            lambda batch: lexicon_bc.value.passages(
                batch["text"], batch["label"].to_numpy()
            ),
            _PASSAGES_SCHEMA,
            ["text"],
        )
        passages_df = store(passages_df, "labelled-passages")
        tail = Tail.fit(passages_df.where("label = 0"), max_expected)
        calibration_df = passages_df.groupBy(
            F.round(tail.evidence(), 3).alias("evidence"), "label"
        ).count()
        intercept, slope = _fit_logistic_curve(sorted(calibration_df.collect()))
        return cls(lexicon, tail, min(intercept, _MAX_INTERCEPT), slope)

    def score(self, documents: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
        """Add ``n_words``, the significant ``passages`` and ``score``, the probability that the ``text`` is toxic.

        Each passage has a ``start`` and an exclusive ``end`` in code points, and its ``log_odds``. Null and empty
        texts have no passages and get the lowest score. Each input row, including duplicates, yields one output
        row. Other columns are preserved unless they are listed in ``drop`` or share a name with an output column.
        """
        lexicon_bc = documents.sparkSession.sparkContext.broadcast(self.lexicon)
        passages_df = append_columns(
            documents,
            lambda batch: lexicon_bc.value.passages(batch["text"]),
            _PASSAGES_SCHEMA,
            drop,
        )
        probability = 1 / (
            1 + F.exp(-self.intercept - self.slope * self.tail.evidence())
        )
        return passages_df.withColumns(
            {"passages": self.tail.significant(), "score": probability}
        )


def _compute_minhash_keys(batch: pa.RecordBatch) -> Columns:
    """Compute each text's minimum word-trigram hash, which near-duplicates usually share."""
    words = split_terms(batch["text"])
    trigrams = words.ngrams(3)
    keys = np.zeros(len(batch), np.uint64)
    np.add.at(keys, words.owners, words.hashes)
    keys[trigrams.sizes > 0] = np.minimum.reduceat(
        trigrams.hashes, trigrams.bounds[:-1][trigrams.sizes > 0]
    )
    return {"family": keys.view(np.int64)}


def _hash_words_and_stems(words: Terms) -> list[np.ndarray]:
    return [words.hashes, *map(words.stems, _STEM_BYTES)]


def _is_consecutive_repeat(words: Terms) -> np.ndarray:
    """Flag words that repeat the previous word and therefore add no new evidence."""
    return words.hashes == _get_previous_word_hashes(words)


def _is_distinct_use(words: Terms) -> np.ndarray:
    """Flag each bigram's first occurrence in a text, excluding consecutive repeats, so repeated lines count once."""
    bigram_keys = combine_hashes(
        combine_hashes(
            words.owners.astype(np.uint64), _get_previous_word_hashes(words)
        ),
        words.hashes,
    )
    is_first = np.zeros(len(bigram_keys), bool)
    is_first[np.unique(bigram_keys, return_index=True)[1]] = True
    return is_first & ~_is_consecutive_repeat(words)


def _get_previous_word_hashes(words: Terms) -> np.ndarray:
    hashes = np.roll(words.hashes, 1)
    hashes[words.bounds[:-1][words.sizes > 0]] = 0
    return hashes


def _compute_log_odds(
    class_counts: np.ndarray, shares: np.ndarray, prior: float
) -> np.ndarray:
    clean, toxic = (
        np.maximum(count, 0) / share + prior
        for count, share in zip(class_counts, shares)
    )
    return np.log(toxic / clean)


def _count_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each word or stem's per-class counts, document frequency and bitmap of preceding words."""
    for batch in batches:
        words = split_terms(batch["text"])
        is_counted = _is_distinct_use(words)
        is_toxic = batch["label"].to_numpy()[words.owners] == 1
        context_bits = np.uint64(1) << (
            _get_previous_word_hashes(words) >> np.uint64(58)
        )
        for hashes in _hash_words_and_stems(words):
            counted_idx = np.flatnonzero(is_counted & (hashes != 0))
            counted_words = Words(
                hashes[counted_idx], np.searchsorted(counted_idx, words.bounds)
            )
            vocab, doc_freqs = np.unique(
                counted_words.distinct().hashes, return_counts=True
            )
            vocab_ids = HashIndex(vocab).find(counted_words.hashes)
            contexts = np.zeros_like(vocab)
            np.bitwise_or.at(contexts, vocab_ids, context_bits[counted_idx])
            class_counts = np.bincount(
                is_toxic[counted_idx] * len(vocab) + vocab_ids, minlength=2 * len(vocab)
            )
            signed_columns = {
                "word": vocab.view(np.int64),
                "contexts": contexts.view(np.int64),
            }
            yield {
                **signed_columns,
                "texts": doc_freqs,
                **dict(zip(_CLASS_NAMES, np.split(class_counts, 2))),
            }


def _fit_logistic_curve(points: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit a logistic regression to (evidence, label, count) points by Newton's method. Return (intercept, slope).

    A few pseudo-observations keep the curve finite and increasing when the labels are separable or all the same.
    """
    pseudo_points = [(0.0, 0, 1.0), (0.0, 1, 0.05), (1.0, 0, 0.05), (1.0, 1, 1.0)]
    evidence, labels, counts = np.array([*points, *pseudo_points]).T
    features = np.stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    for _ in range(200):
        fitted = 1 / (1 + np.exp(-weights @ features))
        hessian = features * counts * fitted * (1 - fitted) @ features.T
        step = np.linalg.solve(hessian, features @ (counts * (labels - fitted)))
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            return float(weights[0]), float(max(weights[1], 0))
    raise ArithmeticError("the calibration curve did not converge")
