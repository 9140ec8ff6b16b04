"""Text keys that compare ignoring case, accents and trailing blanks.

Labels such as status, channel, category or region arrive in several
spellings ("Completed", "COMPLETED", "Completed  "). Grouping uses a folded
key (lower case, trailing blanks dropped, Latin letters reduced to their
base letter) that is a plain binary string, so aggregation stays on the
hash-based, code-generated path. Each group then shows its most frequent
spelling, ties going to the smallest in binary order.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters outside the rule below that still compare equal to a base letter
# when case and accents are ignored: stroke and bar letters, dotless i.
_SPECIAL_BASES = {"ø": "o", "ł": "l", "đ": "d", "ð": "d", "ħ": "h", "ŧ": "t", "ı": "i"}
# Letters that compare equal to two base letters.
_EXPANSIONS = {"ß": "ss", "æ": "ae", "œ": "oe"}

# Latin-1 Supplement, Latin Extended-A/B and Latin Extended Additional.
_LATIN_RANGES = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))


def _accent_table() -> tuple[str, str]:
    """Lower-case accented Latin letters and the base letter each decomposes to."""
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for code in range(lo, hi + 1):
            ch = chr(code)
            if ch != ch.lower():
                continue
            base = unicodedata.normalize("NFD", ch)[0]
            if base != ch and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base.lower())
    for ch, base in _SPECIAL_BASES.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, BASES = _accent_table()


def fold(x: str | Column) -> Column:
    """Binary comparison key: lower case, no trailing blanks, accents removed."""
    c = F.col(x) if isinstance(x, str) else x
    key = F.regexp_replace(F.rtrim(F.lower(c)), r"\p{M}+", "")
    key = F.translate(key, ACCENTED, BASES)
    for ch, base in _EXPANSIONS.items():
        key = F.replace(key, F.lit(ch), F.lit(base))
    return key


def shown(x: str | Column) -> Column:
    """The most frequent spelling in the group, ties to the smallest in binary order."""
    c = F.col(x) if isinstance(x, str) else x
    return F.mode(c, True)


def same_text(x: str | Column, value: str) -> Column:
    """``x`` equals ``value`` ignoring case, accents and trailing blanks."""
    return fold(x) == fold(F.lit(value))


def key_name(column: str) -> str:
    """Name of the folded key column that stands for ``column`` while grouping."""
    return f"_{column}_key"


def with_keys(df, *columns: str):
    """Add a folded key column next to each text column."""
    return df.withColumns({key_name(c): fold(c) for c in columns})
