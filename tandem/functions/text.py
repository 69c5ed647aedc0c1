"""Text expressions for camera export lines and the jobs' text outputs.

Patterns use ``\\A`` and ``\\z`` rather than ``^`` and ``$``: in Java regular
expressions ``$`` also matches before a final line terminator, which would let
``"12\\n"`` pass as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A field that holds a base-10 id or time: 1 to 18 ASCII digits (always fits a bigint).
DIGITS_PATTERN = r"\A[0-9]{1,18}\z"

#: A pair-file line: ``[car1,car2,n]`` with ASCII digits and nothing else.
PAIR_LINE_PATTERN = r"\A\[([0-9]{1,18}),([0-9]{1,18}),([0-9]{1,18})\]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(line: Column | str) -> Column:
    """Remove one carriage return at the very end of a line (CRLF files)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def trim_spaces(c: Column | str) -> Column:
    """Trim ASCII spaces (U+0020 only) at both ends."""
    return F.regexp_replace(_col(c), r"\A +| +\z", "")


def remove_spaces(c: Column | str) -> Column:
    """Remove every space character (U+0020)."""
    return F.regexp_replace(_col(c), " ", "")


def is_digits(c: Column | str) -> Column:
    """True when the text is 1 to 18 ASCII digits; null input gives false."""
    return F.coalesce(_col(c).rlike(DIGITS_PATTERN), F.lit(False))


def drop_last_char(c: Column | str) -> Column:
    """The text without its last character ('' stays '')."""
    x = _col(c)
    return F.substring(x, F.lit(1), F.greatest(F.length(x) - 1, F.lit(0)))


def split_fields(line: Column | str) -> Column:
    """Split on every comma, keeping leading, inner and trailing empty fields."""
    return F.split(_col(line), ",", -1)


def normalize_text(c: Column | str) -> Column:
    """Unicode lower case, trimmed, inner white-space runs collapsed to one space."""
    x = F.lower(_col(c))
    x = F.regexp_replace(x, r"(?U)\s+", " ")
    return F.regexp_replace(x, r"(?U)\A\s+|\s+\z", "")


def pair_line(car1: Column | str, car2: Column | str, n: Column | str) -> Column:
    """``[car1,car2,n]`` -- the pair file's line."""
    return F.format_string("[%d,%d,%d]", _col(car1), _col(car2), _col(n))


def convoy_line(cars: Column | str, n: Column | str) -> Column:
    """``[car,car,...]n`` -- the convoy file's line (members as given, comma-joined)."""
    return F.concat(
        F.lit("["), F.array_join(F.transform(_col(cars), lambda x: x.cast("string")), ","),
        F.lit("]"), _col(n).cast("string"),
    )


def itemset_line(items: Column | str, freq: Column | str) -> Column:
    """``[[a, b]],freq`` -- the itemset file's line."""
    return F.concat(
        F.lit("[["), F.array_join(F.transform(_col(items), lambda x: x.cast("string")), ", "),
        F.lit("]],"), _col(freq).cast("string"),
    )


def support_line(car: Column | str, n: Column | str) -> Column:
    """``(car,n)`` -- the support file's line."""
    return F.concat(F.lit("("), _col(car).cast("string"), F.lit(","), _col(n).cast("string"), F.lit(")"))
