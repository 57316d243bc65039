"""Names as people write them: one spelling for comparison."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_WIDTH_SPACE = "​"
ACCENTS = r"[̀-ͯ]"


def composed_letters() -> list[str]:
    """Letter, accent and the one sign for both, for the small letters of Latin, Greek and Cyrillic.

    Letters with two accents come after those with one, so that they can be composed in order.
    """
    found = []
    for sign in map(chr, range(0xC0, 0x2000)):
        parts = unicodedata.decomposition(sign).split()
        if len(parts) == 2 and not parts[0].startswith("<") and sign == sign.lower():
            found.append("".join(chr(int(p, 16)) for p in parts) + sign)
    return sorted(found, key=lambda s: len(unicodedata.normalize("NFD", s[2])))


def compose(text: Column) -> Column:
    """``text`` (in small letters) with each letter and its accent as one sign; plain text is left as it is."""
    signs = F.split(F.lit(" ".join(composed_letters())), " ")
    composed = F.aggregate(signs, text, lambda done, s: F.replace(done, F.substring(s, 1, 2), F.substring(s, 3, 1)))
    return F.when(text.rlike(ACCENTS), composed).otherwise(text)


def comparable_name(name: str | Column) -> Column:
    """``name`` without regard to case, outer spaces, zero-width spaces and split accents; null if nothing is left."""
    name = F.col(name) if isinstance(name, str) else name
    return F.nullif(compose(F.lower(F.trim(F.replace(name, F.lit(ZERO_WIDTH_SPACE), F.lit(""))))), F.lit(""))
