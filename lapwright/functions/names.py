"""Name comparison that ignores case, accents, Unicode form and extra whitespace."""

import unicodedata
from functools import cache

from lapwright.functions.sql import literal

# No character beyond the first two Unicode planes decomposes into ASCII.
_DECOMPOSABLE_CODE_POINTS = range(0x80, 0x20000)
_SEPARATOR = "§"


@cache
def _build_ascii_folding_map() -> dict[str, str]:
    """Map each character to the ASCII part of its NFKD decomposition, omitting characters that have none."""
    decomposable_chars = filter(
        unicodedata.decomposition, map(chr, _DECOMPOSABLE_CODE_POINTS)
    )
    folding_map = {
        char: unicodedata.normalize("NFKD", char).encode("ascii", "ignore").decode()
        for char in decomposable_chars
    }
    return {
        char: replacement for char, replacement in folding_map.items() if replacement
    }


def normalised_name(field: str) -> str:
    """Normalise a name by folding it to ASCII (NFKD), lowercasing and collapsing whitespace. Null becomes an empty string.

    Spark has no built-in Unicode normalisation, so each character is mapped through a lookup table. This avoids
    serialising the rows, which contain whole documents, for a Python UDF.
    """
    folding_map = _build_ascii_folding_map()
    position = f"instr({literal(''.join(folding_map))}, letter) - 1"
    replacement = f"get(split({literal(_SEPARATOR.join(folding_map.values()))}, '{_SEPARATOR}'), {position})"
    ascii_chars = f"transform(split(coalesce({field}, ''), ''), letter -> if(ascii(letter) < 128, letter, {replacement}))"
    return rf"trim(regexp_replace(lower(array_join({ascii_chars}, '')), r'\s+', ' '))"


def names_differ(left: str, right: str) -> str:
    """Check whether two names differ after normalisation. The result is never null."""
    return f"(NOT ({left} <=> {right}) AND {normalised_name(left)} != {normalised_name(right)})"
