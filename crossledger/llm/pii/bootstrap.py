"""Generate labelled training spans for an unlabelled corpus by inserting synthetic PII into its text.

The synthetic values cover more formats than the regex patterns do. Dates, amounts and other non-PII numbers are
inserted without a label as negative examples, so that the tagger learns the difference.
"""

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.llm.batches import Columns, map_batches
from crossledger.llm.pii.patterns import PII_PREFILTER_PATTERN, Span
from crossledger.llm.pii.tagger import EXAMPLE_CHARS, SPANS_TYPE
from crossledger.llm.tables import text_or_empty
from crossledger.storage.workspace import materialize

# Template placeholders: # is a digit, N a number up to 255, H up to four hex digits and W a word.
PII_TEMPLATES = {
    "email": (
        "W@W.W",
        "W.W@W.W",
        "W.##@W#.W.W",
        "W_W#@W-W.W",
        "W+W@W.W.W",
        "W [at] W [dot] W",
        "W(at)W.W",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "1#.#.#.N", "H:H:H:H:H:H:H:H"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "+## ## #### ####",
        "+###########",
    ),
}
NON_PII_TEMPLATES = (
    *(
        "#",
        "N",
        "####",
        "######",
        "#.#",
        "#.#.##",
        "N.##",
        "N,###,###",
        "$N.##",
        "##%",
        "(####)",
        "[N]",
        "+N",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "####-####",
        "N-N",
        "N N N",
        "#### ####",
    ),
    *(
        "@W",
        "W.W",
        "W.W.W",
        "W-W",
        "W_W",
        "(W)",
        "https://W.W/W",
        "HHHHHHHHHH",
        '"HHHHHHHHHHH"',
        "W | W",
    ),
)
_CONTEXT_DELIMITERS = ((" ", " "),) * 5 + (
    (" ", ". "),
    (" ", ", "),
    ("\n", " "),
    (": ", "\n"),
    (" <", "> "),
    (" ", "!! "),
)


def generate_synthetic_labels(
    documents: DataFrame, num_examples: int = 12_000
) -> DataFrame:
    """Generate about ``num_examples`` short rows of ``text`` and ``spans`` from excerpts of at most as many documents.

    Excerpts that might contain real PII are excluded, because it would be left unlabelled.
    """
    text = text_or_empty()
    start = F.pmod(
        F.xxhash64(text), F.greatest(F.length(text) - EXAMPLE_CHARS, F.lit(1))
    ).cast("int")
    excerpts_df = documents.select(
        F.substring(text, start + 1, EXAMPLE_CHARS).alias("excerpt")
    )
    may_contain_pii = F.col("excerpt").rlike(PII_PREFILTER_PATTERN)
    sample_df = excerpts_df.orderBy(
        may_contain_pii, F.length("excerpt") < EXAMPLE_CHARS, F.xxhash64("excerpt")
    ).limit(num_examples)
    sample_df = materialize(
        sample_df.select(
            F.when(may_contain_pii, "").otherwise(F.col("excerpt")).alias("excerpt")
        ).distinct()
    )
    repeat_index = F.explode(
        F.sequence(F.lit(1), F.lit(-(-num_examples // max(sample_df.count(), 1))))
    )
    return map_batches(
        sample_df.select("excerpt", repeat_index.alias("turn")),
        _label_excerpts,
        f"text string, spans {SPANS_TYPE}",
    )


def generate_value(template: str, rng: Random) -> str:
    """Generate a random value in the format of ``template``."""

    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "W":
            letters = rng.choice(
                [string.ascii_lowercase] * 8 + [string.ascii_letters, "aeéèünorst"]
            )
            return "".join(rng.choices(letters, k=rng.randint(2, 8)))
        if match[0] == "H":
            return f"{rng.randrange(1 << rng.choice([8, 16, 16, 16])):x}"
        return str(rng.randrange(256 if match[0] == "N" else 10))

    return re.sub("[#NHW]", fill_placeholder, template)


def insert_synthetic_value(excerpt: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert at most one synthetic value into ``excerpt``. Return the text, plus the value's span if it is PII."""
    kind = rng.choice(
        [
            *PII_TEMPLATES,
            "email",
            "phone",
            "harmless",
            "harmless",
            "harmless",
            "harmless",
            None,
        ]
    )
    if kind is None:
        return excerpt, []
    value = generate_value(rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES)), rng)
    context_chars = max(EXAMPLE_CHARS - len(value) - 4, 0)
    split_pos = rng.randint(0, context_chars)
    left = excerpt[:split_pos].rstrip()
    right = excerpt[split_pos:context_chars].lstrip()
    prefix, suffix = rng.choice(_CONTEXT_DELIMITERS)
    left = left + prefix if rng.random() < 0.9 else ""
    right = suffix + right if rng.random() < 0.9 else ""
    return left + value + right, (
        [(len(left), len(left) + len(value), kind)] if kind in PII_TEMPLATES else []
    )


def _label_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        examples = [
            insert_synthetic_value(
                row["excerpt"], Random(f"{row['turn']} {row['excerpt']}")
            )
            for row in batch.to_pylist()
        ]
        yield dict(zip(("text", "spans"), zip(*examples)))
