"""Text comparison rules.

Two rules are used throughout:

* Codes and enum values (status, action, barcode, jobID, setting keys) compare
  after lower-casing and trimming trailing spaces.  ``code_key`` builds that key
  as a plain binary string, so joins and groupings on it stay hash based.
* Free text (customer names, device names and types, locations) compares
  ignoring case, accents and trailing spaces.  That is ICU's
  ``UNICODE_CI_AI_RTRIM`` collation, which also equates letters such as ``ß``
  and ``ss``; ``loose`` applies it inside expressions only, so results keep
  their stored spelling.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOSE_COLLATION = "UNICODE_CI_AI_RTRIM"
# Substring search needs a collation without the trailing-space rule.
SEARCH_COLLATION = "UNICODE_CI_AI"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_key(c: str | Column) -> Column:
    """Lower-cased value without trailing spaces; NULL stays NULL."""
    return F.lower(F.rtrim(_col(c)))


def code_is(c: str | Column, value: str) -> Column:
    """``c`` equals ``value`` as a code (case and trailing spaces ignored); NULL never matches."""
    return code_key(c) == F.lit(value.lower().rstrip(" "))


def code_in(c: str | Column, values) -> Column:
    return code_key(c).isin([v.lower().rstrip(" ") for v in values])


def action_key(c: str | Column) -> Column:
    """Command verbs compare ignoring case and surrounding spaces."""
    return F.lower(F.trim(_col(c)))


def loose(c: str | Column) -> Column:
    """The value under the loose collation, for equality, grouping and ordering."""
    return F.collate(_col(c), LOOSE_COLLATION)


def loose_equals(c: str | Column, value: str) -> Column:
    return loose(c) == F.lit(value)


def _plain_letters() -> tuple[str, str]:
    """Latin letters with accents, and the same letters without."""
    accented = [c for c in map(chr, range(0xC0, 0x250)) if len(unicodedata.normalize("NFD", c)) > 1]
    return "".join(accented), "".join(unicodedata.normalize("NFD", c)[0] for c in accented)


ACCENTED, PLAIN = _plain_letters()


def without_accents(c: str | Column) -> Column:
    """The value with accents taken off Latin letters and ``ß`` written as ``ss``."""
    return F.replace(F.translate(_col(c), ACCENTED, PLAIN), F.lit("ß"), F.lit("ss"))


def has_wildcards(term: str) -> bool:
    return "%" in term or "_" in term


def loose_contains(c: str | Column, term: str) -> Column:
    """``term`` occurs inside ``c`` ignoring case and accents.

    ``%`` and ``_`` in the term act as LIKE wildcards.  LIKE accepts no
    accent-insensitive collation, so accents are taken off both sides first.
    """
    if has_wildcards(term):
        plain = term.translate(str.maketrans(ACCENTED, PLAIN)).replace("ß", "ss").replace("\\", "\\\\")
        return without_accents(c).ilike("%" + plain + "%")
    return F.contains(F.collate(_col(c), SEARCH_COLLATION), F.lit(term))
