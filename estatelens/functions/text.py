"""Native column expressions that turn scraped text into typed values.

Every function takes and returns a ``Column`` and stays inside Spark's
expression engine (no Python UDFs), so whole-stage code generation and
predicate pushdown keep working around them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, including tabs and the no-break and other Unicode spaces.
WS = r"[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]"

# Property type words, tested in this order against the lower-cased title.
PROPERTY_TYPES = ["apartment", "townhouse", "bungalow", "villa", "mansion", "house",
                  "land", "commercial"]

# Whole values that mean "missing" when listings are read back from CSV.
MISSING_TOKENS = ["N/A", "n/a", "NA", "NULL", "null", "None", "NaN", "nan"]

# Trailing words that a location name drops (any case, after white space).
LOCATION_SUFFIXES = ["Area", "Estate", "Town"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim Unicode white space at both ends (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def parse_price(c) -> Column:
    """Delete everything but ASCII digits and dots, then read a number.

    Suffixes are ignored ('12.4M' gives 12.4); a remainder that is empty or
    not a number ('1.2.3') gives null.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return digits.try_cast("double")


def parse_price_with_units(c) -> Column:
    """As ``parse_price``, with a leading 'KSh.' dropped whole and a final 'M' read as millions."""
    text = F.regexp_replace(trim_ws(c), r"(?i)^KSh\.", "")
    scale = F.when(text.rlike(f"(?i)[0-9]{WS}*M$"), F.lit(1_000_000.0)).otherwise(F.lit(1.0))
    return parse_price(text) * scale


def to_millions(c) -> Column:
    return _col(c) / F.lit(1_000_000.0)


def first_int(c) -> Column:
    """First run of ASCII digits as an int; null without digits or on overflow."""
    return F.regexp_extract(_col(c), r"[0-9]+", 0).try_cast("int")


def property_type(title) -> Column:
    """First type word found anywhere in the lower-cased title, capitalised."""
    lowered = F.lower(_col(title))
    expr = F.lit("Unknown")
    for word in reversed(PROPERTY_TYPES):
        expr = F.when(lowered.contains(word), F.lit(word.capitalize())).otherwise(expr)
    return F.when(_col(title).isNull(), F.lit("Unknown")).otherwise(expr)


def clean_location(c) -> Column:
    """Text before the first comma, trimmed, minus one trailing suffix word."""
    head = trim_ws(F.substring_index(_col(c), ",", 1))
    suffix = "|".join(LOCATION_SUFFIXES)
    stripped = F.regexp_replace(head, f"(?i){WS}+({suffix})$", "")
    return trim_ws(stripped)


def parse_created_date(c) -> Column:
    """Day, full English month name (any case) and four-digit year."""
    collapsed = trim_ws(F.regexp_replace(_col(c), f"{WS}+", " "))
    checked = F.when(collapsed.rlike(r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$"), collapsed)
    return F.try_to_date(checked, "d MMMM yyyy")


def year_month_label(date_col) -> Column:
    return F.date_format(_col(date_col), "yyyy-MM")


def clean_tags(c) -> Column:
    """Trim every item, drop blank items, keep order and repeats; null -> []."""
    trimmed = F.transform(F.coalesce(_col(c), F.array().cast("array<string>")), trim_ws)
    return F.filter(trimmed, lambda x: x.isNotNull() & (F.length(x) > 0))


def split_tags(c) -> Column:
    """Split comma-joined tag text into cleaned items; null text -> []."""
    return clean_tags(F.when(_col(c).isNotNull(), F.split(_col(c), ",")))


def join_tags(c) -> Column:
    return F.array_join(_col(c), ", ")


def nullify_missing(c) -> Column:
    """Whole values that are empty or a missing-value token become null."""
    col = _col(c)
    return F.when((col == "") | col.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)
