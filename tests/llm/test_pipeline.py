"""End-to-end tests for the corpus pipeline, from raw documents to token ids."""

from concurrent.futures import ThreadPoolExecutor

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from crossledger.llm.reports import SENTENCEPIECE_MODEL_FILE
from crossledger.llm.tables import read_table, store
from crossledger.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import make_edge_case_rows, generate_prose
from tests.support import to_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, planted):
    documents_df = raw_df = read_table(spark, planted, "documents")
    removed_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == raw_df.dtypes
        previous_df, documents_df = documents_df, store(
            stage(spark, documents_df, planted), name
        )
        removed_ids_by_stage[name] = [
            doc_id
            for (doc_id,) in to_sorted_rows(
                previous_df.join(documents_df, "doc_id", "left_anti"), "doc_id"
            )
        ]
    assert list(removed_ids_by_stage.values()) == [
        list(range(200, 241)),
        [300, 301],
        [302],
        [],
        [],
    ]

    masked_text = f"{generate_prose(90, 303)} Write to [EMAIL] today."
    ids = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).encode(masked_text)
    actual = to_sorted_rows(
        documents_df.where("doc_id = 303"),
        "n_chars",
        "score",
        "ids",
        "n_tokens",
        "round_trip",
    )
    assert actual == [(len(masked_text), "mine", ids, len(ids), True)]


def test_pipeline_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    with ThreadPoolExecutor(2) as pool:
        edge_case_df, empty_df = pool.map(
            lambda data_dir: corpus_pipeline.run(spark, data_dir),
            (odd_corpus, empty_corpus),
        )
    # Two rows are dropped: one duplicate and the document that contains a benchmark item.
    assert edge_case_df.count() == len(make_edge_case_rows()) - 2
    assert to_sorted_rows(edge_case_df.where("n_tokens = 0"), "doc_id") == [
        (None,),
        (0,),
        (1,),
    ]
    assert empty_df.count() == 0 and empty_df.dtypes == edge_case_df.dtypes
