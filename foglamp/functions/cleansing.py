"""Column expressions of the cleansing rules.

All of them are built from Spark built-ins, so they stay inside whole-stage
code generation and never move rows through Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from foglamp import rules

PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing spaces; tabs and other blanks stay."""
    return F.trim(_col(c))


def plain_number(c) -> Column:
    """Read trimmed text of the form ``-?digits[.digits]`` as a double, else NULL.

    Spark's own cast accepts ``NaN``, ``Infinity``, exponents and type suffixes;
    the pattern check turns all of those into NULL.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.cast("double"))


def split_period(c) -> tuple[Column, Column]:
    """Split period text ``YYYY-MM`` into (year, month) integers.

    year is the first four characters of the trimmed text; month is the text
    after the first ``-``, or the whole trimmed text when there is none.
    Unreadable parts are NULL.
    """
    t = trim_spaces(c)
    dash = F.instr(t, "-")
    year = F.substring(t, 1, 4).try_cast("int")
    month = F.when(dash > 0, t.substr(dash + 1, F.length(t))).otherwise(t).try_cast("int")
    return year, month


def mutual_fill(a, b) -> tuple[Column, Column]:
    """Each column falls back to the other when NULL, then is trimmed.

    An empty string is not NULL and does not fall back.
    """
    a, b = _col(a), _col(b)
    return trim_spaces(F.coalesce(a, b)), trim_spaces(F.coalesce(b, a))


def point_parts(lon, lat) -> tuple[Column, Column]:
    """Parse longitude and latitude text into doubles.

    Both are NULL unless both are plain numbers within +-180 and +-90.
    """
    x, y = plain_number(lon), plain_number(lat)
    valid = x.isNotNull() & y.isNotNull() & (F.abs(x) <= 180) & (F.abs(y) <= 90)
    return F.when(valid, x), F.when(valid, y)


def lookup(c, mapping: Mapping, default: Column | None = None) -> Column:
    """Look a value up in a literal mapping; missing keys give ``default``."""
    c = _col(c)
    if not mapping:
        return default if default is not None else F.lit(None)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), c)
    return found if default is None else F.coalesce(found, default)


def fold_category(c, folds: Mapping[str, str] = rules.CATEGORY_FOLDS) -> Column:
    """Trim a category label and fold old labels into current ones."""
    t = trim_spaces(c)
    return lookup(t, folds, default=t)


def blank_to_null(c) -> Column:
    """Trim text; an empty result becomes NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def severity_score(c, scores: Mapping[str, int] = rules.SEVERITY) -> Column:
    """Severity score of a category label, NULL when unknown."""
    return lookup(c, scores).cast("int")


def membership_flag(c, members: Iterable[str]) -> Column:
    """1 when the value is one of ``members`` (exact match), else 0; NULL gives 0."""
    return F.when(_col(c).isin(list(members)), F.lit(1)).otherwise(F.lit(0))


def season(month, seasons: Mapping[int, str] = rules.SEASONS) -> Column:
    """Season name of a month number; other numbers give NULL."""
    return lookup(month, seasons)


def make_point(lon, lat) -> Column:
    """A point struct (lon, lat) from coordinate text, NULL unless both parts are valid."""
    x, y = point_parts(lon, lat)
    return F.when(x.isNotNull(), F.struct(x.alias("lon"), y.alias("lat")))


def recode(c, mapping: Mapping[str, str]) -> Column:
    """Trim a label and map listed values to new ones; other values pass through."""
    t = trim_spaces(c)
    return lookup(t, mapping, default=t)


def parse_measure(c, sentinel: str = rules.MISSING_MEASURE, strip: str = "") -> Column:
    """A measure as a double: characters in ``strip`` removed, the sentinel and any
    text that is not a plain number read as NULL."""
    t = _col(c)
    for ch in strip:
        t = F.replace(t, F.lit(ch), F.lit(""))
    return F.when(trim_spaces(t) != F.lit(sentinel), plain_number(t))
