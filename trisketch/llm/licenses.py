"""License detection by sentence matching (German, Manabe and Inoue, 2010), using only built-in Spark functions.

Each text is split into sentences. Sentences containing a legal keyword are normalized and mapped to the IDs of known
license sentences, and the ID sequence is matched against ordered rules. This makes detection robust to line wrapping,
comment markers and spelling variants, while still distinguishing licenses that differ by a single clause.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm import license_rules
from trisketch.llm.frames import pack_row, unpack_row

# ID for a sentence that mentions a license but matches no known pattern.
UNKNOWN = "unknown"

# Matches a blank line, or terminal punctuation followed by whitespace (except in the abbreviations "v." and "ver.").
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)(?<!\bver\.)\s|\n[ \t\r]*\n"

Rule = tuple[str, Sequence[str]]


@dataclass(frozen=True)
class LicenseCatalog:
    """Patterns and rules used by a license scan. See ``license_rules`` for the defaults and their descriptions."""

    sentences: Mapping[str, str] = field(
        default_factory=lambda: license_rules.SENTENCE_PATTERNS
    )
    rules: Sequence[Rule] = license_rules.RULES
    fallback_rules: Sequence[Rule] = license_rules.FALLBACK_RULES
    equivalents: Sequence[tuple[str, str]] = license_rules.PHRASE_REPLACEMENTS
    keywords: Sequence[str] = license_rules.KEYWORDS
    marks: Sequence[tuple[str, str]] = license_rules.SYMBOL_REPLACEMENTS


def scan_licenses(
    docs: DataFrame,
    catalog: LicenseCatalog = LicenseCatalog(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``licenses`` (sorted SPDX identifiers) and ``license_sentences`` (matched sentence IDs, in text order).

    An unrecognized sentence that mentions a license is reported as ``unknown``, which flags the text for review.
    All licenses in a list or SPDX expression are reported, whether they are joined by "and" or "or".

    Each row is scanned independently and in full, without a shuffle. Empty input produces empty output. Null texts,
    empty texts and texts without a notice get empty arrays. Licenses are deduplicated per row. Existing columns with
    the same names are overwritten.
    """
    # Wrapping these expressions in explode() stops the optimizer from inlining them at every reference.
    texts_df = pack_row(docs, text=F.explode(F.array(F.lower(text_column))))
    sentences_df = texts_df.select(
        "row",
        F.explode(F.array(_extract_sentence_ids(F.col("text"), catalog))).alias(
            "sentences"
        ),
    )
    sentence_ids = F.col("sentences")
    licenses = F.when(
        F.size(sentence_ids) > 0, _match_rules(sentence_ids, catalog)
    ).otherwise(F.array())
    return unpack_row(sentences_df, licenses=licenses, license_sentences=sentence_ids)


def _extract_sentence_ids(text: Column, catalog: LicenseCatalog) -> Column:
    def has_keyword(col: Column) -> Column:
        return reduce(or_, (col.contains(keyword) for keyword in catalog.keywords))

    sentences = F.transform(
        F.filter(F.split(text, _SENTENCE_END_PATTERN), has_keyword),
        lambda s: _normalize_sentence(s, catalog),
    )
    clauses = F.flatten(
        F.transform(
            sentences,
            lambda sentence: F.split(sentence, f" (?={license_rules.LICENSE_LABEL} )"),
        )
    )
    sentence_ids = F.flatten(
        F.transform(clauses, lambda clause: _match_known_sentences(clause, catalog))
    )
    return F.when(has_keyword(text), sentence_ids).otherwise(F.array())


def _normalize_sentence(sentence: Column, catalog: LicenseCatalog) -> Column:
    for pattern, replacement in (
        *catalog.marks,
        (r"[^\p{L}\p{N}]+", " "),
        *catalog.equivalents,
    ):
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_known_sentences(sentence: Column, catalog: LicenseCatalog) -> Column:
    """Return matching sentence IDs in text order. Several can match when lines lack terminal punctuation."""
    match_positions = F.array(
        *(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{p})\b"))
            for p in catalog.sentences.values()
        )
    )
    sentence_ids = F.lit(list(catalog.sentences))

    def get_ordered_ids(positions: Column) -> Column:
        sorted_positions = F.sort_array(F.array_distinct(F.array_remove(positions, 0)))
        matched_ids = F.transform(
            sorted_positions,
            lambda pos: F.element_at(
                sentence_ids, F.array_position(positions, pos).cast("int")
            ),
        )
        is_unknown = (F.array_max(positions) == 0) & sentence.rlike(
            r"\blicens(?:e|ed|es|ing)\b"
        )
        return F.when(is_unknown, F.lit([UNKNOWN])).otherwise(matched_ids)

    return F.transform(F.array(match_positions), get_ordered_ids)[0]


def _match_rules(sentence_ids: Column, catalog: LicenseCatalog) -> Column:
    sequence = F.concat(
        F.lit("<"),
        F.array_join(F.array_remove(sentence_ids, UNKNOWN), "><"),
        F.lit(">"),
    )
    primary_matches, fallback_matches = (
        _apply_rules(sequence, rules)
        for rules in (catalog.rules, catalog.fallback_rules)
    )
    mentions_license = (F.size(primary_matches) > 0) | F.array_contains(
        sentence_ids, UNKNOWN
    )
    return F.sort_array(
        F.array_distinct(
            F.when(mentions_license, primary_matches).otherwise(fallback_matches)
        )
    )


def _apply_rules(sequence: Column, rules: Sequence[Rule]) -> Column:
    """Replace each run of ``<sentence>`` tokens that matches a rule with ``[license]``, then extract the licenses."""
    if any(
        re.search(r"[<>\[\]]", name)
        for license_id, ids in rules
        for name in (license_id, *ids)
    ):
        raise ValueError(
            "the names of licenses and sentences must not contain brackets"
        )
    replacements = F.lit(
        [
            ["".join(f"<{name}>" for name in ids), f"[{license_id}]"]
            for license_id, ids in rules
        ]
    )
    rewritten = F.aggregate(
        replacements.cast("ARRAY<ARRAY<STRING>>"),
        sequence,
        lambda acc, pair: F.replace(acc, pair[0], pair[1]),
    )
    return F.regexp_extract_all(rewritten, F.lit(r"\[([^\]]+)\]"))
