"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using built-in Spark SQL functions.

Each text is split into sentences, which are normalised and mapped to the IDs of known licence sentences. The sequence
of IDs is then matched against ordered rules. Matching ignores line wrapping, comment markers, case and punctuation.
Merely mentioning a licence does not produce a match.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    expr,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from lapwright.functions.sql import literal
from lapwright.llm.columns import let, with_struct_fields
from lapwright.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Maximum number of unknown sentences allowed between two sentences of a rule.
MAX_GAP = 2

_UNKNOWN_SENTENCE_ID = "_"
# A sentence ends at a blank line or at terminal punctuation followed by whitespace, except for the period in "v. 2".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]{0,80}+\n"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect licences in ``text`` and add the results to ``docs``, replacing any columns with the same names.

    ``licenses`` lists the distinct licences in order of appearance. ``license`` is the most restrictive one (the first
    on a tie), or null if there are none. ``license_category`` is its category. Without a licence, the category is
    ``unknown`` if known sentences matched no rule, and ``none`` otherwise. ``license_sentences`` lists the IDs of the
    known sentences.

    Each row is scanned independently and in full, without a shuffle. Null text is treated as empty.
    """
    rank_by_license = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    rank_map = expr(
        f"map_from_arrays({literal(list(rank_by_license))}, {literal(list(rank_by_license.values()))})"
    )

    def build_result(sentence_ids: Column, licenses: Column) -> Column:
        known_ids = array_remove(sentence_ids, _UNKNOWN_SENTENCE_ID)
        ranks = transform(licenses, lambda name: rank_map[name])
        max_rank = array_max(ranks)
        fallback_category = when(size(known_ids) > 0, "unknown").otherwise("none")
        return struct(
            licenses.alias("licenses"),
            get(licenses, (array_position(ranks, max_rank) - 1).cast("int")).alias(
                "license"
            ),
            coalesce(get(lit(list(CATEGORIES)), max_rank), fallback_category).alias(
                "license_category"
            ),
            known_ids.alias("license_sentences"),
        )

    def match_licenses(sentence_ids: Column) -> Column:
        return let(
            _apply_rules(sentence_ids, rules),
            lambda licenses: build_result(sentence_ids, licenses),
        )

    return with_struct_fields(
        docs, let(let(lower(col("text")), _identify_sentences), match_licenses)
    )


def _has_license_keyword(lowered: Column) -> Column:
    return reduce(or_, (lowered.contains(keyword) for keyword in LICENSE_KEYWORDS))


def _empty_string_array() -> Column:
    return array().cast("ARRAY<STRING>")


def _identify_sentences(lowered: Column) -> Column:
    """Return a text's sentence IDs in order. One sentence can match several IDs if punctuation is missing."""

    def match_patterns(normalised: Column) -> Column:
        matches = (
            struct(
                regexp_instr(normalised, lit(rf"\b(?:{pattern})\b")).alias("at"),
                lit(sentence_id).alias("name"),
            )
            for sentence_id, pattern in SENTENCE_PATTERNS.items()
        )
        return array_sort(F.filter(array(*matches), lambda match: match["at"] > 0))[
            "name"
        ]

    def identify_sentence(sentence: Column) -> Column:
        cleaned = trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
        matched_ids = when(
            _has_license_keyword(sentence),
            let(replace(cleaned, lit("licenc"), lit("licens")), match_patterns),
        )
        return let(
            matched_ids,
            lambda ids: when(size(ids) > 0, ids).otherwise(
                array(lit(_UNKNOWN_SENTENCE_ID))
            ),
        )

    sentence_ids = flatten(
        transform(split(lowered, _SENTENCE_END_PATTERN), identify_sentence)
    )
    return when(_has_license_keyword(lowered), sentence_ids).otherwise(
        _empty_string_array()
    )


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply rules in order, replacing matched sentence IDs with ``<licence>``, and return the distinct licences."""
    rule_table = expr(
        literal(
            [
                [
                    _rule_pattern(rule),
                    f" <{rule.license}>",
                    _last_required_sentence(rule),
                ]
                for rule in rules
            ]
        )
    )

    def apply_rule(sequence: Column, rule: Column) -> Column:
        return when(
            sequence.contains(rule[2]), regexp_replace(sequence, rule[0], rule[1])
        ).otherwise(sequence)

    replaced = aggregate(
        rule_table,
        concat(lit(" "), array_join(sentence_ids, " "), lit(" ")),
        apply_rule,
    )
    licenses = array_distinct(regexp_extract_all(replaced, lit("<(.*?)>")))
    return when(
        exists(sentence_ids, lambda sentence_id: sentence_id != _UNKNOWN_SENTENCE_ID),
        licenses,
    ).otherwise(_empty_string_array())


def _last_required_sentence(rule: LicenseRule) -> str:
    return next(
        (
            token
            for token in reversed(rule.sentences.split())
            if not token.endswith("?")
        ),
        "",
    )


def _rule_pattern(rule: LicenseRule) -> str:
    gap_pattern = f"(?: {_UNKNOWN_SENTENCE_ID}){{0,{MAX_GAP}}}"
    tokens = rule.sentences.split()
    return "".join(
        f"(?: {re.escape(token.rstrip('?'))}(?= ){gap_pattern}){'?' * token.endswith('?')}"
        for token in tokens
    )
