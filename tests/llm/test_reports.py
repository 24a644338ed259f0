"""Check each report on sample, edge-case and empty tables against SQL, tokenizer libraries or brute force."""

import base64
import hashlib
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crossledger import plain_sql
from crossledger.llm import reports
from crossledger.llm.pii.patterns import PII_KINDS
from crossledger.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import reference_components, reference_pii_spans
from tests.support import assert_same_rows

REPORTS = (
    reports.personal_data,
    reports.quality_sample,
    reports.token_counts,
    reports.language_scores,
    reports.archived_pages,
    reports.toxicity_scores,
    reports.quality_verdicts,
    reports.piece_digests,
    reports.duplicate_groups,
    reports.benchmark_leaks,
)


@pytest.fixture(scope="module")
def result(spark, sample, odd_corpus, empty_corpus):
    """Yield a function that returns a report's cached output for a data directory.

    Each report runs on all three directories concurrently, since a single run leaves most cores idle.
    """
    futures = {}

    def get_result(report, data_dir: str) -> pa.Table:
        for corpus_dir in (sample, odd_corpus, empty_corpus):
            if (report, corpus_dir) not in futures:
                futures[report, corpus_dir] = pool.submit(
                    lambda corpus_dir=corpus_dir: report(spark, corpus_dir).toArrow()
                )
        return futures[report, data_dir].result()

    with ThreadPoolExecutor(3) as pool:
        yield get_result


@pytest.fixture(params=["sample", "odd_corpus"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return to_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"), *columns)


def to_tuples(table: pa.Table, *columns: str) -> list[tuple]:
    return list(zip(*(table[name].to_pylist() for name in columns)))


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT doc_id, text FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(plain_sql.build_statement(name)))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_returns_one_row_per_input_row_and_handles_empty_tables(
    result, odd_corpus, empty_corpus, report
):
    table_name, key = (
        ("pages", "page_id")
        if report is reports.archived_pages
        else ("documents", "doc_id")
    )
    assert Counter(to_tuples(result(report, odd_corpus), key)) == Counter(
        stored(odd_corpus, table_name, key)
    )
    assert result(report, empty_corpus).num_rows == 0
    assert (
        result(report, empty_corpus).schema.types
        == result(report, odd_corpus).schema.types
    )


def test_personal_data_includes_all_reference_pattern_spans(result, folder):
    def build_expected_row(doc_id, text):
        spans = reference_pii_spans(text)
        counts = Counter(kind for _, _, kind in spans)
        return (
            doc_id,
            *(counts[kind] for kind in PII_KINDS),
            sha256(",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)),
        )

    actual = result(reports.personal_data, folder)
    documents = stored(folder, "documents", "doc_id", "text")
    summary_rows = to_tuples(
        actual, "doc_id", *(f"n_{kind}" for kind in PII_KINDS), "base_sha256"
    )
    assert Counter(summary_rows) == Counter(
        build_expected_row(*row) for row in documents
    )
    reported_spans = {
        (doc_id, span)
        for doc_id, spans in to_tuples(actual, "doc_id", "spans")
        for span in spans.split(",")
        if span
    }
    assert reported_spans >= {
        (doc_id, f"{kind}:{start}:{end}")
        for doc_id, text in documents
        for start, end, kind in reference_pii_spans(text)
    }
    assert {doc_id for doc_id, _ in reported_spans} <= {
        doc_id for doc_id, text in documents if re.search("[0-9@]", text or "")
    }


def test_token_counts_match_reference_tokenizer(result, folder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))

    def build_expected_row(doc_id, text):
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        return doc_id, len(text.encode()), n_tokens, n_tokens > 2048

    actual = to_tuples(
        result(reports.token_counts, folder),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    documents = stored(folder, "documents", "doc_id", "text")
    assert Counter(actual) == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in documents
    )


def test_piece_digests_match_sentencepiece(result, folder):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(reports.SENTENCEPIECE_MODEL_FILE)
    )
    encoded = [
        (doc_id, processor.encode(text or ""))
        for doc_id, text in stored(folder, "documents", "doc_id", "text")
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    digests = result(reports.piece_digests, folder)
    assert Counter(to_tuples(digests, *digests.column_names)) == Counter(expected)


def test_baseline_scores_match_reference_sql(result, folder):
    scores = result(reports.language_scores, folder)
    assert_same_rows(
        scores.drop_columns("score"), run_reference_sql(folder, "unigram_scores")
    )
    assert all(
        -8 * n_tokens < score < 0
        for n_tokens, score in to_tuples(scores, "n_tokens", "score")
    )


def test_ngram_model_outperforms_baseline_on_held_out_texts(result, sample):
    held_out_pdf = result(reports.language_scores, sample).to_pandas().query("held_out")
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()


def test_text_metrics_match_reference_sql(result, folder):
    actual = result(reports.quality_verdicts, folder)
    expected = run_reference_sql(folder, "text_measures")
    assert_same_rows(actual.select(expected.column_names), expected)
    assert (True, True) not in to_tuples(actual, "base_failed", "kept")


@pytest.mark.parametrize(
    "report",
    [reports.quality_sample, reports.quality_verdicts],
    ids=lambda report: report.__name__,
)
def test_quality_filters_keep_high_quality_and_drop_most_low_quality_documents(
    result, sample, report
):
    labelled_pdf = (
        result(report, sample)
        .join(pq.read_table(f"{sample}/labels.parquet"), "doc_id")
        .to_pandas()
    )
    keep_rate = labelled_pdf.query("n_words >= 50").groupby("quality").kept.mean()
    assert keep_rate[1] > 0.97 and keep_rate[0] < 0.3


def test_toxicity_report_separates_held_out_toxic_and_clean_documents(result, sample):
    labelled_scores = result(reports.toxicity_scores, sample).join(
        pq.read_table(f"{sample}/labels.parquet"), "doc_id"
    )
    flag_rate = (
        labelled_scores.to_pandas().query("held_out").groupby("toxic").predicted.mean()
    )
    assert flag_rate[1] > 0.9 and flag_rate[0] < 0.05


def test_toxicity_scores_are_probabilities(result, folder):
    scores = to_tuples(result(reports.toxicity_scores, folder), "score", "predicted")
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for score, predicted in scores
    )


def test_archived_pages_have_expected_digests_and_revisit_references(result, folder):
    pages = [
        (page_id, (html or "").encode())
        for page_id, html in stored(folder, "pages", "page_id", "html")
    ]

    def build_expected_row(page_id, payload):
        original_id = max(
            other_id
            for other_id, other_payload in pages
            if other_payload == payload and other_id is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            *(
                ("response", None)
                if original_id == page_id
                else ("revisit", original_id)
            ),
        )

    index = result(reports.archived_pages, folder)
    assert Counter(to_tuples(index, *index.column_names[:5])) == Counter(
        build_expected_row(*page) for page in pages
    )


def test_duplicate_groups_match_all_pairs_reference(result, folder):
    groups = result(reports.duplicate_groups, folder)
    expected = reference_components(
        stored(folder, "documents", "doc_id", "text"), 3, "0.85"
    )
    assert Counter(to_tuples(groups, *groups.column_names)) == Counter(
        (*row, row[0] == row[2]) for row in expected
    )


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    result, folder
):
    def normalize_text(text):
        return " ".join(["", *re.findall(r"[^\W_]+", (text or "").lower()), ""])

    benchmark_items = [
        normalize_text(text)
        for (text,) in stored(folder, "benchmark", "text")
        if len(normalize_text(text).split()) >= 8
    ]
    documents = [
        (doc_id, normalize_text(text))
        for doc_id, text in stored(folder, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in documents
    ]
    assert Counter(
        to_tuples(result(reports.benchmark_leaks, folder), "doc_id", "contaminated")
    ) == Counter(expected)
