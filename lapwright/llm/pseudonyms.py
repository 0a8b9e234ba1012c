"""Replace PII with format-preserving pseudonyms, using only built-in Spark SQL functions.

A value that passes its format's validation is mapped by a keyed permutation to another valid value of the same length
and format. The mapping is one-to-one and consistent across documents, with no lookup table to build, shuffle or secure.
Numbers that fail validation, and all other text, are left unchanged.

Anyone with the key can reverse the mapping. Secrets derived from it appear in the query plan, so plans and event logs
need the same protection as the key. Names and street addresses have no fixed format and aren't detected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lapwright.llm.columns import let, with_struct_fields
from lapwright.llm.feistel import FeistelCipher
from lapwright.llm.personal_formats import FORMATS, PiiFormat

# A match must not be part of a longer word or dotted number, though a date may be followed by a time.
_START_BOUNDARY = r"(?<![0-9A-Za-z])(?<!\d\.)"
_END_BOUNDARY = r"(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d:))"


def pseudonymise_text(
    text: Column,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    inverse: bool = False,
) -> Column:
    """Return a struct of the pseudonymised ``text`` and its ``pseudonyms`` (``kind``, ``value``) in match order.

    A null text stays null, with no pseudonyms. With ``inverse``, pseudonyms are mapped back to the original values.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    pii_pattern = f"{_START_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_END_BOUNDARY}"
    prefilter = f"[{''.join(dict.fromkeys(fmt.cue for fmt in formats))}]"

    def apply_format(match: Column, fmt: PiiFormat) -> Column:
        value = fmt.pseudonym(match, FeistelCipher(key, fmt.kind, inverse))
        record = struct(lit(fmt.kind).alias("kind"), value.alias("value"))
        return when(match.rlike(f"^(?:{fmt.pattern})$"), record)

    def replace_match(match: Column) -> Column:
        return coalesce(*(apply_format(match, fmt) for fmt in formats))

    def rewrite_text(matches: Column, replacements: Column) -> Column:
        values = zip_with(
            replacements["value"], matches, lambda new, old: coalesce(new, old)
        )
        parts = zip_with(
            split(text, pii_pattern),
            values,
            lambda prefix, value: concat_ws("", prefix, value),
        )
        return struct(
            when(size(matches) > 0, array_join(parts, ""))
            .otherwise(text)
            .alias("text"),
            F.filter(replacements, lambda record: record["value"].isNotNull()).alias(
                "pseudonyms"
            ),
        )

    empty_array = array().cast("ARRAY<STRING>")
    matches = when(
        text.rlike(prefilter), regexp_extract_all(text, lit(pii_pattern), 0)
    ).otherwise(empty_array)
    return let(
        matches,
        lambda old: let(
            transform(old, replace_match), lambda new: rewrite_text(old, new)
        ),
    )


def pseudonymise_documents(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymise ``text`` and add a ``pseudonyms`` column, replacing any existing column of that name.

    Rows are processed independently, without a shuffle. Text length is preserved; null and empty texts are unchanged.
    """
    return with_struct_fields(docs, pseudonymise_text(col("text"), key, formats))


def restore_documents(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace the pseudonyms in ``text`` with their original values."""
    return docs.withColumn(
        "text", pseudonymise_text(col("text"), key, formats, inverse=True)["text"]
    )
