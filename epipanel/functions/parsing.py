"""Column expressions that turn feed text into typed values.

All of them stay inside Spark's generated code: no Python runs per row.
Each returns null instead of raising when the text does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Notification dates: exactly eight ASCII digits, year month day.
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
# Reading dates: four-digit year, two-digit month and day, dash separated.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The first signed decimal number in a text, as the attribute cleaning reads it.
FIRST_NUMBER_PATTERN = r"([-+]?[0-9]*\.?[0-9]+)"
# A whole cell holding one decimal number (after ',' became '.').
DECIMAL_PATTERN = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Integer text: optional sign, then ASCII digits.
INTEGER_PATTERN = r"^[-+]?[0-9]+\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white-space characters trimmed from codes and cells.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(col_(c), F.lit(WHITE_SPACE))


def parse_compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; anything else, including impossible days, gives null."""
    c = col_(c)
    return F.when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; other forms such as ``dd/MM/yyyy`` give null."""
    c = col_(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_decimal(c: Column | str) -> Column:
    """A measure cell: trimmed, decimal comma or dot, else null (blank, ``-``, words)."""
    text = F.replace(strip_space(c), F.lit(","), F.lit("."))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def extract_number(c: Column | str) -> Column:
    """The lenient indicator reading: ',' to '.', then the first number found, else null.

    ``1.045,2`` gives 1.045, ``≈ 45,2`` gives 45.2, ``1e-05`` gives 1 and a
    name without digits gives null.  Never apply it to keys or dates.
    """
    found = F.regexp_extract(F.replace(col_(c).cast("string"), F.lit(","), F.lit(".")),
                             FIRST_NUMBER_PATTERN, 1)
    return F.when(found != "", found.try_cast("double"))


def zero_non_finite(c: Column | str) -> Column:
    """Null, NaN, +inf and -inf become 0; finite values pass through."""
    c = col_(c).cast("double")
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def is_integer_text(c: Column | str) -> Column:
    """True when the trimmed text is an optional sign followed by ASCII digits."""
    return F.coalesce(strip_space(c).rlike(INTEGER_PATTERN), F.lit(False))


def drop_check_digit(c: Column | str) -> Column:
    """Floor-divide an integer code (bigint or integer text) by 10 and give it as decimal text.

    For a non-negative code this drops the last digit of the digit string,
    so codes of any length work without overflow.  A negative code rounds
    towards minus infinity, as floor division does.
    """
    t = col_(c).cast("string")
    digits = F.regexp_replace(F.regexp_replace(t, r"^[+-]", ""), r"^0+(?=[0-9])", "")
    head = F.when(F.length(digits) > 1, digits.substr(F.lit(1), F.length(digits) - 1)).otherwise(F.lit("0"))
    last = digits.substr(F.length(digits), F.lit(1))
    up = (head.try_cast("decimal(38,0)") + F.lit(1)).cast("string")
    negative = F.when(digits == "0", F.lit("0")).when(last == "0", F.concat(F.lit("-"), head)) \
        .otherwise(F.concat(F.lit("-"), up))
    return F.when(t.isNull(), F.lit(None).cast("string")).when(t.startswith("-"), negative).otherwise(head)


def key_from_file_name(c: Column | str) -> Column:
    """A weather file's municipality key: its name up to the first '.' or '-'."""
    return F.regexp_extract(col_(c), r"^([^.\-]*)", 1)
