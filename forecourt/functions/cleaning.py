"""Scalar cleaning expressions.

Every function takes and returns a ``Column`` and is built only from
built-in Spark expressions, so it runs inside whole-stage code generation.
NULL in gives NULL out unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions._util import as_col

# Full state names (lower case) and the postal codes they normalise to.
STATE_CODES = {
    "california": "CA",
    "texas": "TX",
    "new york": "NY",
    "florida": "FL",
    "washington": "WA",
    "illinois": "IL",
    "colorado": "CO",
    "arizona": "AZ",
}

# Whitespace as the email rule understands it: space, tab, newline, form feed, carriage return.
_NOT_AT_OR_SPACE = "[^@ \\t\\n\\f\\r]+"
EMAIL_PATTERN = "^" + _NOT_AT_OR_SPACE + "@" + _NOT_AT_OR_SPACE + "\\." + _NOT_AT_OR_SPACE + "\\z"

# A full calendar date, optionally followed by a time with up to six fractional digits.
FULL_TIMESTAMP_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    "([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)?\\z"
)

# An ISO calendar date, YYYY-MM-DD.
ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"

# Letters followed by digits, the shape that gets a hyphen in a part number.
_PART_NUMBER_SHAPE = "^([A-Z]+)([0-9]+)\\z"


def digits_only(c) -> Column:
    """Remove every character that is not an ASCII digit."""
    return F.regexp_replace(as_col(c), "[^0-9]", "")


def clean_phone(c) -> Column:
    """Digits only; an 11-digit number starting with 1 loses that 1.

    Any other length passes through, so ``n/a`` becomes ``''``.
    """
    d = digits_only(c)
    return F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)


def clean_state(c) -> Column:
    """Map full state names to their code; otherwise trim and upper-case."""
    t = F.trim(as_col(c))
    key = F.lower(t)
    out = None
    for name, code in STATE_CODES.items():
        out = F.when(key == name, F.lit(code)) if out is None else out.when(key == name, F.lit(code))
    return out.otherwise(F.upper(t))


def title_case(c) -> Column:
    """Trim, upper-case the first character and lower-case all the rest."""
    t = F.trim(as_col(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2))))


def clean_email(c) -> Column:
    """Empty to NULL, then lower-case, then trim spaces."""
    return F.trim(F.lower(F.nullif(as_col(c), F.lit(""))))


def is_valid_email(c) -> Column:
    """True for ``local@host.suffix`` without whitespace or a second ``@``.

    Tests the raw value; NULL and empty text give false, never NULL.
    """
    return F.coalesce(as_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def parse_date(c, formats=("M/d/yyyy", "yyyy-M-d")) -> Column:
    """Trimmed text read with the first format that parses; otherwise NULL.

    Years have four digits, months and days one or two. The parser alone would
    also take leading zeros beyond that, so the shape is tested first.
    """
    t = F.trim(as_col(c))

    def shape(f: str) -> str:
        return "^" + f.replace("yyyy", "[0-9]{4}").replace("M", "[0-9]{1,2}").replace("d", "[0-9]{1,2}") + "\\z"

    return F.coalesce(*[F.when(t.rlike(shape(f)), F.try_to_date(t, f)) for f in formats])


def is_plausible_age(c, as_of, lo: int = 16, hi: int = 100) -> Column:
    """Calendar-year difference between ``as_of`` and the date is in [lo, hi]."""
    return (F.year(F.lit(as_of)) - F.year(as_col(c))).between(lo, hi)


def normalize_category(c, fixes: dict[str, str] | None = None, blank_to_null: bool = False) -> Column:
    """Lower-case and trim, then replace known misspellings."""
    v = F.trim(F.lower(as_col(c)))
    if blank_to_null:
        v = F.nullif(v, F.lit(""))
    if fixes:
        out = None
        for wrong, right in fixes.items():
            out = F.when(v == wrong, F.lit(right)) if out is None else out.when(v == wrong, F.lit(right))
        v = out.otherwise(v)
    return v


def canonical_name(c, aliases: dict[str, list[str]]) -> Column:
    """Known spellings (compared lower-cased, untrimmed) map to one name; others get ``title_case``."""
    col = as_col(c)
    low = F.lower(col)
    out = None
    for name, spellings in aliases.items():
        cond = low.isin(*spellings)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(title_case(col)) if out is not None else title_case(col)


def extract_integer(c) -> Column:
    """Keep the digits and cast strictly to int; text without digits is an error."""
    return digits_only(c).cast("int")


def clean_part_number(c) -> Column:
    """Drop spaces and hyphens, upper-case, and hyphenate a letters-then-digits result."""
    u = F.upper(F.translate(as_col(c), " -", ""))
    return F.when(u.rlike(_PART_NUMBER_SHAPE), F.regexp_replace(u, _PART_NUMBER_SHAPE, "$1-$2")).otherwise(u)


def nullable_id(c) -> Column:
    """Empty text to NULL, otherwise a strict cast to bigint."""
    return F.nullif(as_col(c), F.lit("")).cast("long")


def is_iso_date_text(c) -> Column:
    """Text that is a real ISO date (YYYY-MM-DD); NULL for NULL."""
    col = as_col(c)
    return col.rlike(ISO_DATE_PATTERN) & col.try_cast("date").isNotNull()


def is_full_timestamp_text(c) -> Column:
    """Text that is a real date with an optional time of up to six fractional digits; NULL for NULL."""
    col = as_col(c)
    return col.rlike(FULL_TIMESTAMP_PATTERN) & col.try_cast("timestamp_ntz").isNotNull()


def to_date(c) -> Column:
    """Strict ISO date: text that is not YYYY-MM-DD or not a real date fails the job; NULL stays NULL."""
    col = as_col(c)
    bad = F.raise_error(F.concat(F.lit("not an ISO date: "), col))
    return F.when(col.isNull(), F.lit(None).cast("date")).when(is_iso_date_text(col), col.cast("date")).otherwise(bad)


def to_timestamp(c) -> Column:
    """Strict timestamp without zone: text that is not a full date and time fails the job; NULL stays NULL."""
    col = as_col(c)
    bad = F.raise_error(F.concat(F.lit("not a timestamp: "), col))
    return (F.when(col.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(is_full_timestamp_text(col), col.cast("timestamp_ntz")).otherwise(bad))


def to_timestamp_lenient(c) -> Column:
    """Timestamp when the text is a full date with an optional time, else NULL."""
    col = as_col(c)
    return F.when(col.rlike(FULL_TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(as_col(c).cast("date"), "month")


def month_start_timestamp(c) -> Column:
    """Midnight of the first day of the month, as a timestamp without zone."""
    return month_start(c).cast("timestamp_ntz")


def to_temporal(c, type_: str = "timestamp", strict: bool = True) -> Column:
    """Cast text to ``date`` or ``timestamp`` (without zone).

    Strict casts fail the job on bad text; the lenient timestamp accepts only
    a full date with an optional time and gives NULL otherwise.
    """
    if type_ == "date":
        return to_date(c) if strict else F.when(as_col(c).rlike(FULL_TIMESTAMP_PATTERN), as_col(c).try_cast("date"))
    return to_timestamp(c) if strict else to_timestamp_lenient(c)


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without zone, with no time-zone conversion."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, as_col(c).cast("timestamp_ntz"))
