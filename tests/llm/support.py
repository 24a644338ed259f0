"""Synthetic text generators and naive reference implementations of the operators."""

import re
import string
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
VOCABULARY = [
    *_SYLLABLES,
    *(first + second for first in _SYLLABLES for second in _SYLLABLES),
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(3, len(VOCABULARY) + 3)]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic edge cases. The email address and phone number are fictitious.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two ",
    "  two leading, three trailing   ",
    "It's x1y'z, they'LL 3.14!?\n\n'sa a'b ''s",
    "İstanbul ΟΔΟΣ ΑΣ.Β ẞ ﬁ é ≠ ́a a b c\x85d\x1ce",
    "中文没有空格。😀😀 \x00\x7f�\U000e0001",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <s> </s><unk>",
    "▁a ▁ b▁▁c ▁ ā x",
    " " * 70 + "a" * 5000 + " " + "é" * 300,
    "😀 write to ann@example.org or call +1 (202) 555-0143",
    "a b c a b c a b\nsame line\nsame line\n\n\nsame line \n#*$%&|<>",
]


def words(count: int, seed: object) -> list[str]:
    """Sample synthetic words from a Zipf distribution."""
    return Random(str(seed)).choices(VOCABULARY, _ZIPF_WEIGHTS, k=count)


def generate_prose(word_count: int, seed: object) -> str:
    """Generate synthetic text with ten words per sentence and five sentences per line."""
    separators = {9: ". ", 19: ". ", 29: ". ", 39: ". ", 49: ".\n"}
    return (
        "".join(
            word + separators.get(i % 50, " ")
            for i, word in enumerate(words(word_count, seed))
        ).rstrip(" .\n")
        + "."
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a very long text, a duplicate row, an ID with two texts, and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(60_000, "long"),
                generate_prose(80, "twice"),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (4, generate_prose(70, "same id")),
        (None, generate_prose(60, "no id")),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def write_corpus(
    data_dir: Path, documents=(), labels=(), benchmark=(), pages=()
) -> str:
    """Write the corpus tables as Parquet, adding document columns whose names collide with the operators' columns."""
    colliding_columns = (
        "score",
        "key",
        "row",
        "ids",
        "leaks",
        "n_words",
        "kept",
        "others",
    )
    tables = {
        "documents": (
            ", ".join(
                [
                    DOCUMENTS_SCHEMA,
                    "n_chars long",
                    *(f"{name} string" for name in colliding_columns),
                ]
            ),
            documents,
        ),
        "labels": ("doc_id long, quality int, toxic int", labels),
        "benchmark": ("item_id long, text string", benchmark),
        "pages": ("page_id long, url string, html string", pages),
    }
    for name, (ddl, rows) in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row)) | dict.fromkeys(colliding_columns, "mine")
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def reference_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def reference_shingles(text: str | None, size: int) -> set[tuple]:
    """Return the distinct shingles of ``size`` words. A shorter, non-empty text yields a single shingle."""
    tokens = reference_words(text)
    return (
        {tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))}
        if tokens
        else set()
    )


def reference_components(
    rows: list[tuple], shingle_size: int, min_similarity: str
) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in the connected component) per row, using all-pairs Jaccard similarity."""
    shingle_sets = [
        set(map(hash, reference_shingles(text, shingle_size))) for _, text in rows
    ]
    threshold = Fraction(min_similarity)
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            min_size
            and min_size * threshold.denominator >= max_size * threshold.numerator
            and groups[i] != groups[j]
        ):
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if (
                overlap * threshold.denominator
                >= (min_size + max_size - overlap) * threshold.numerator
            ):
                groups = [
                    groups[i] if group == groups[j] else group for group in groups
                ]
    ids_by_group = defaultdict(list)
    for (doc_id, _), group in zip(rows, groups):
        ids_by_group[group] += [] if doc_id is None else [doc_id]
    return [
        (row[0], len(shingles), min(ids_by_group[group], default=None))
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]


def reference_pii_spans(text: str | None) -> list[tuple]:
    """Return (start, end, kind) spans of PII in standard formats, using unoptimized regexes."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value: str) -> bool:
        luhn_terms = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return (
            12 <= len(luhn_terms) <= 19
            and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])
