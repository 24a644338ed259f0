"""Line-level cleaning: remove non-prose lines, then flag each document by the fraction of text removed.

All logic uses built-in row-level expressions, so there is no shuffle and no Python on the executors.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.llm.tables import text_or_empty

SYMBOLS = "#*$%&|<>"
RULES = ("navigation", "boilerplate", "punctuation")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SENTENCE_TERMINATORS = ".!?…:;。！？؟।"
_CLOSING_PUNCTUATION = "\"')]»”’」）"
_MENU_SEPARATOR = r" [|»›>•·/] "

# Common labels of standalone navigation links.
MENU_ITEMS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next",
    "previous",
    "read more",
    "share",
    "back to top",
    "skip to content",
)

# Common phrases in copyright, cookie and browser notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for filtering lines, and the maximum fraction of characters a document may lose."""

    max_separators_per_word: float = 0.15
    max_notice_chars: int = 200
    max_marks_per_word: float = 0.5
    max_lost_share: float = 0.3
    menu_items: tuple[str, ...] = MENU_ITEMS
    notices: tuple[str, ...] = BOILERPLATE_PHRASES

    def broken_by(self, line: Column) -> Column:
        """Return the name of the first rule that a trimmed line violates, or null."""
        word_count = (
            F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
        )
        separator_count = F.regexp_count(line, F.lit(_MENU_SEPARATOR))
        symbol_count = F.regexp_count(line, F.lit(f"[{re.escape(SYMBOLS)}]|[!?][!?]+"))
        is_short = F.length(line) <= self.max_notice_chars
        is_menu_item = is_short & F.btrim(F.lower(line), F.lit(" .…»›>")).isin(
            *self.menu_items
        )
        is_boilerplate = is_short & F.lower(line).rlike(
            "|".join(map(re.escape, self.notices)) or "(?!)"
        )
        ends_sentence = F.right(
            F.rtrim(F.right(line, F.lit(8)), F.lit(_CLOSING_PUNCTUATION)), F.lit(1)
        ).isin(*_SENTENCE_TERMINATORS)
        return (
            F.when(line == "", F.lit(None))
            .when(
                is_menu_item
                | (
                    separator_count
                    > F.greatest(word_count * self.max_separators_per_word, F.lit(1))
                ),
                "navigation",
            )
            .when(is_boilerplate, "boilerplate")
            .when(
                ~ends_sentence | (symbol_count > word_count * self.max_marks_per_word),
                "punctuation",
            )
        )


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove the lines of each ``text`` that violate a rule, and flag documents that lose too much text.

    A line is *navigation* if it is a single link or a list of links, and *boilerplate* if it is a short
    notice. It fails *punctuation* if it doesn't end a sentence or has too many symbols. Blank lines are kept.

    Adds ``clean_text``, ``n_lines`` (non-blank), ``n_<rule>_lines``, ``lost_share`` (fraction of characters
    removed, measured on trimmed lines) and ``kept``, overwriting any columns with those names. A null or blank
    text loses nothing but has ``kept`` set to false. Rows are evaluated independently, so ids and duplicates
    have no effect.
    """

    def classify_line(line: Column) -> Column:
        return F.struct(
            line["raw"],
            F.length(line["bare"]).alias("size"),
            rules.broken_by(line["bare"]).alias("rule"),
        )

    def count_chars(line_structs: Column) -> Column:
        return F.aggregate(
            line_structs["size"], F.lit(0).cast("long"), lambda acc, size: acc + size
        )

    def count_violations(rule: str) -> Column:
        return F.size(
            F.filter(lines["rule"], lambda violated_rule: violated_rule == rule)
        ).cast("long")

    trimmed_lines = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda raw: F.struct(
            raw.alias("raw"), F.btrim(raw, F.lit(_WHITE_SPACE)).alias("bare")
        ),
    )
    # Hold the classified lines in the output column, since a temporary column could collide with an input column.
    lines = F.col("clean_text")
    valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
    invalid_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    metrics_df = documents.withColumn(
        "clean_text", F.transform(trimmed_lines, classify_line)
    ).withColumns(
        {
            "clean_text": F.array_join(valid_lines["raw"], "\n"),
            "n_lines": F.size(F.array_remove(lines["size"], 0)).cast("long"),
            **{f"n_{rule}_lines": count_violations(rule) for rule in RULES},
            "lost_share": count_chars(invalid_lines)
            / F.greatest(count_chars(lines), F.lit(1)),
        }
    )
    return metrics_df.withColumn(
        "kept", (F.col("n_lines") > 0) & (F.col("lost_share") <= rules.max_lost_share)
    )


def add_text_metrics(documents: DataFrame) -> DataFrame:
    """Add document-level metrics for ``text``, overwriting any columns with the same names.

    ``n_words`` and ``word_chars`` count the tokens delimited by ASCII whitespace and their code points.
    ``n_symbols`` counts the characters in ``SYMBOLS``, and ``n_dup_lines`` the non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by trigrams that occur more than once. All metrics
    are 0 for a null or blank text.
    """
    text = text_or_empty()
    words = F.col("n_words")
    lines = F.col("n_dup_lines")
    trigrams = F.col("n_repeat_words")
    # Three of the output columns temporarily hold the arrays they count, so each array is built only once.
    tokenized_df = documents.withColumns(
        {
            "n_words": F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            "n_dup_lines": F.filter(
                F.split(text, "\n"),
                lambda line: F.btrim(line, F.lit(_WHITE_SPACE)) != "",
            ),
        }
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{re.escape(SYMBOLS)}]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(trigrams),
    }
    hashed_df = tokenized_df.withColumn("n_repeat_words", _hash_trigrams(words))
    # The generator blocks predicate pushdown: a filter pushed below this step would re-split the text for every word.
    candidates_df = hashed_df.withColumn(
        "n_repeat_words",
        F.explode_outer(F.array(_find_candidate_repeats(words, trigrams))),
    )
    return candidates_df.withColumns(
        {name: metric.cast("long") for name, metric in metrics.items()}
    )


def _hash_trigrams(words: Column) -> Column:
    """Return a sorted array with one long per trigram: its hash in the upper 32 bits, its position in the lower."""
    positions = F.sequence(F.lit(0), F.size(words) - 3)
    packed_hashes = F.transform(
        positions,
        lambda pos: F.shiftleft(F.xxhash64(*_get_trigram(words, pos)), 32).bitwiseOR(
            pos
        ),
    )
    return F.sort_array(F.when(F.size(words) >= 3, packed_hashes).otherwise(F.array()))


def _find_candidate_repeats(words: Column, packed_hashes: Column) -> Column:
    """Return the text and position of the few trigrams that share a hash, sorted so that duplicates are adjacent."""
    matching_pairs = F.zip_with(
        packed_hashes,
        F.slice(packed_hashes, 2, F.size(packed_hashes)),
        lambda left, right: F.when(
            F.shiftright(left.bitwiseXOR(right), 32) == 0, F.array(left, right)
        ),
    )

    def resolve_trigram(packed_hash: Column) -> Column:
        position = packed_hash.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *_get_trigram(words, position)).alias("run"),
            position.alias("place"),
        )

    return F.sort_array(
        F.transform(
            F.array_distinct(F.flatten(F.array_compact(matching_pairs))),
            resolve_trigram,
        )
    )


def _get_trigram(words: Column, position: Column) -> list[Column]:
    return [F.get(words, position + offset) for offset in range(3)]


def _count_repeated_words(trigrams: Column) -> Column:
    def get_repeated_positions(left: Column, right: Column) -> Column:
        positions = (
            trigram["place"] + offset
            for trigram in (left, right)
            for offset in range(3)
        )
        return F.when(left["run"] == right["run"], F.array(*positions))

    repeated_positions = F.zip_with(
        trigrams, F.slice(trigrams, 2, F.size(trigrams)), get_repeated_positions
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(repeated_positions))))
