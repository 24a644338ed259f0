"""Tests for line-level quality rules and importance resampling. The low-quality text is synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossledger.llm import importance
from crossledger.llm.importance import fit_log_ratios, resample
from crossledger.llm.line_rules import LineRules, clean_lines, add_text_metrics
from crossledger.llm.reports import quality_verdicts
from tests.llm.support import DOCUMENTS_SCHEMA, make_documents_df, generate_prose
from tests.support import get_physical_plan, to_sorted_rows, make_df

LINES = {
    "A whole sentence ends here.": None,
    'She said: "Go home!"': None,
    "Pipes | are rare, but they do occur in prose at 5% of sites.": None,
    "": None,
    "Home | News | Sport | Weather.": "navigation",
    "Read more »": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "The article went on about its privacy policy" + " and on" * 30 + ".": None,
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def test_lines_are_labelled_with_first_violated_rule(spark):
    violations_df = make_documents_df(spark, list(LINES)).select(
        "text", LineRules().broken_by(F.col("text"))
    )
    assert dict(violations_df.collect()) == LINES


def test_clean_lines_drops_lines_then_rejects_documents_over_loss_threshold(spark):
    texts = [
        "Home\n  Nine char.\r\n\nStays too.",
        "1234567\nThirteen now.",
        "abc\nSeven!.",
        " \n",
        None,
    ]
    cleaned_df = clean_lines(
        make_documents_df(spark, texts).withColumn("kept", F.lit("old"))
    )
    assert to_sorted_rows(
        cleaned_df,
        "doc_id",
        "clean_text",
        "n_lines",
        "n_navigation_lines",
        "lost_share",
        "kept",
    ) == [
        (0, "  Nine char.\r\n\nStays too.", 3, 1, pytest.approx(4 / 24), True),
        (1, "Thirteen now.", 2, 0, 0.35, False),
        (2, "Seven!.", 2, 0, 0.3, True),
        (3, " \n", 0, 0, 0, False),
        (4, "", 0, 0, 0, False),
    ]


def test_words_in_overlapping_repeated_ngrams_are_counted_once(spark):
    texts = ["a a a", "a a a a", "a b c x a b c y b c", "a b c A b c", "a b", None]
    assert to_sorted_rows(
        add_text_metrics(make_documents_df(spark, texts)), "doc_id", "n_repeat_words"
    ) == list(enumerate([0, 4, 6, 0, 0, 0]))


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many n-grams, about twenty pairs collide on their 32-bit hash.
    distinct_words_df = make_documents_df(
        spark, [" ".join(map(str, range(400_000)))]
    ).repartition(1)
    assert to_sorted_rows(
        add_text_metrics(distinct_words_df), "n_words", "n_repeat_words"
    ) == [(400_000, 0)]


def test_filter_on_repeat_count_takes_linear_time(spark, tmp_path):
    make_documents_df(spark, [generate_prose(100_000, 1)]).write.parquet(
        str(tmp_path / "long")
    )
    assert (
        add_text_metrics(spark.read.parquet(str(tmp_path / "long")))
        .where("n_repeat_words > 0")
        .count()
        == 1
    )


def test_quality_rules_plan_has_no_python_udf_or_shuffle(spark, sample):
    plan = get_physical_plan(quality_verdicts(spark, sample))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_resample_selects_documents_similar_to_target(spark):
    clean_texts = [generate_prose(100, seed) for seed in range(400)]
    noisy_texts = [
        generate_prose(100, -seed).replace(" ", "## ") for seed in range(200)
    ]
    raw_df = make_documents_df(
        spark, [*clean_texts[:200], *noisy_texts, "", None]
    ).withColumn("noise", F.lit("mine"))
    log_ratios = fit_log_ratios(
        make_documents_df(spark, clean_texts[200:]), raw_df, buckets=4096, prior=1
    )
    assert to_sorted_rows(
        resample(raw_df, log_ratios, 200).where("kept"), "doc_id"
    ) == [(doc_id,) for doc_id in range(200)]
    assert resample(raw_df, log_ratios, 1000).where("kept").count() == 400


def test_documents_are_sampled_in_proportion_to_weight(spark, monkeypatch):
    monkeypatch.setattr(importance, "_FINALISTS", 300)
    # All features hash to one bucket: a one-word text has weight 2, and a two-word text (two unigrams, one bigram) 8.
    documents_df = make_documents_df(spark, ["a", "a b"] * 20_000)
    sample_pdf = resample(documents_df, np.log([2.0]), 1000).toPandas()
    assert sample_pdf.kept.sum() == 1000
    assert (
        sample_pdf[sample_pdf.kept].sample_key.min()
        > sample_pdf[~sample_pdf.kept].sample_key.max()
    )
    assert (sample_pdf[sample_pdf.kept].n_words == 2).mean() == pytest.approx(
        0.8, abs=0.04
    )
    repartitioned_pdf = (
        resample(documents_df.repartition(3), np.log([2.0]), 1000)
        .where("kept")
        .toPandas()
    )
    assert set(repartitioned_pdf.doc_id) == set(sample_pdf[sample_pdf.kept].doc_id)


def test_sample_size_is_exact_with_tied_rows(spark):
    duplicates_df = make_df(spark, DOCUMENTS_SCHEMA, [(1, "the same")] * 5)
    assert [
        resample(duplicates_df, np.zeros(8), k).where("kept").count() for k in (0, 3)
    ] == [0, 3]
