"""Detect and mask PII in a corpus. Both operations run in a single pass with no shuffle."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crossledger.llm.batches import Columns, append_columns
from crossledger.llm.pii.patterns import (
    PII_PREFILTER_PATTERN,
    Span,
    sort_spans,
    is_plausible,
    pattern_spans,
)
from crossledger.llm.pii.tagger import SPANS_TYPE, Tagger


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace ``text`` with ``pattern_spans`` (regex matches) and ``spans`` (regex matches plus tagger spans).

    A span has a ``start`` and an exclusive ``end`` in code points, and a ``kind``. A tagger span is included if
    it is plausible for its kind and isn't contained in a regex match.

    Null and empty texts have no spans, and long texts aren't truncated. Every input row produces one output row,
    including duplicates. Other columns are preserved unless they share a name with an output column.
    """
    schema = f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    return append_columns(
        documents,
        lambda batch: _detect_spans(batch["text"], tagger),
        schema,
        drop=["text"],
    )


def mask_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. A null text stays null, and all other
    columns are unchanged.
    """

    def mask_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "text": list(
                map(
                    _mask_spans,
                    batch["text"].to_pylist(),
                    _detect_spans(batch["text"], tagger)["spans"],
                )
            )
        }

    return append_columns(documents, mask_batch, "text string").select(
        *documents.columns
    )


def _detect_spans(text_array: pa.Array, tagger: Tagger) -> Columns:
    text_array = text_array.fill_null("")
    texts = text_array.to_pylist()
    prefilter_mask = pc.match_substring_regex(
        text_array, PII_PREFILTER_PATTERN
    ).to_pylist()
    matched = [
        pattern_spans(text) if is_candidate else []
        for text, is_candidate in zip(texts, prefilter_mask)
    ]
    return {
        "pattern_spans": matched,
        "spans": list(map(_merge_spans, texts, matched, tagger.spans(texts))),
    }


def _merge_spans(text: str, matched: list[Span], tagged: list[Span]) -> list[Span]:
    extra_spans, max_end, match_idx = [], 0, 0
    for start, end, kind in tagged:
        while match_idx < len(matched) and matched[match_idx][0] <= start:
            max_end = max(max_end, matched[match_idx][1])
            match_idx = match_idx + 1
        if end > max_end and is_plausible(kind, text[start:end]):
            extra_spans.append((start, end, kind))
    return sort_spans(matched + extra_spans)


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for start, end, kind in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
