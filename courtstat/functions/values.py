"""Column expressions that read the export's text fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent and
# surrounding spaces.  Text such as 'DNP', '29:02', '1,000' or 'NaN' does not
# match and reads as NULL.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"

# The only characters plain decimal text can hold.
NUMBER_CHARS = "0123456789.eE+- "

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# 'MMM dd, yyyy' as in 'MAR 09, 2022'; the month abbreviation in any case.
MONTH_DAY_YEAR_PATTERN = r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$"

# Month abbreviations in calendar order, used to turn 'MAR' into 3.
MONTH_ABBREVIATIONS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_number(c: str | Column) -> Column:
    """The text read as a double, or NULL when it is not a plain number.

    Text made only of digits, signs, points, exponent marks and spaces is
    handed to the cast, which rejects malformed combinations; anything else
    (letters such as 'DNP', 'NaN' or a 'd' suffix, colons, commas) is NULL
    without casting.  This character test is cheaper than matching
    NUMBER_PATTERN and accepts the same texts.
    """
    c = _col(c)
    plain = F.length(F.translate(c, NUMBER_CHARS, "")) == 0
    return F.when(plain, F.trim(c).try_cast("double"))


def minutes_played(c: str | Column) -> Column:
    """Minutes written as a number or as minutes:seconds ('9:30' is 9.5), else NULL."""
    c = _col(c)
    clock = r"^ *([0-9]+):([0-5]?[0-9]) *$"
    part = lambda i: F.regexp_extract(c, clock, i).try_cast("double")
    return F.coalesce(read_number(c), F.when(c.rlike(clock), part(1) + part(2) / F.lit(60.0)))


def is_unreadable_number(c: str | Column) -> Column:
    """True for non-NULL text that does not read as a number."""
    c = _col(c)
    return c.isNotNull() & read_number(c).isNull()


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den when den > 0; 0.0 when den is NULL or not above 0.

    A NULL numerator over a positive denominator stays NULL.
    """
    num, den = _col(num), _col(den)
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def true_shooting(points: str | Column, fga: str | Column, fta: str | Column) -> Column:
    """points / (2 * (FGA + 0.44 * FTA)), guarded like safe_ratio."""
    attempts = _col(fga) + F.lit(0.44) * _col(fta)
    return safe_ratio(_col(points), F.lit(2.0) * attempts)


def iso_date(c: str | Column) -> Column:
    """yyyy-MM-dd text as a date; anything else (or an impossible date) is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def date_in(c: str | Column, formats: Sequence[str]) -> Column:
    """The text as a date in the first of the formats that reads it, else NULL. Month names may have any case."""
    c = _col(c)
    return F.coalesce(*(F.try_to_date(F.initcap(c) if "MMM" in f else c, f) for f in formats))


def game_date(c: str | Column) -> Column:
    """A game date written as yyyy-MM-dd or as 'MMM dd, yyyy', else NULL."""
    c = _col(c)
    mon = F.regexp_extract(c, MONTH_DAY_YEAR_PATTERN, 1)
    day = F.regexp_extract(c, MONTH_DAY_YEAR_PATTERN, 2)
    year = F.regexp_extract(c, MONTH_DAY_YEAR_PATTERN, 3)
    month_pos = F.instr(F.lit(MONTH_ABBREVIATIONS), F.upper(mon))
    month = ((month_pos + F.lit(2)) / F.lit(3)).cast("int")
    as_iso = F.concat_ws(
        "-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0")
    )
    long_form = F.when(
        c.rlike(MONTH_DAY_YEAR_PATTERN) & ((month_pos % F.lit(3)) == F.lit(1)),
        F.try_to_date(as_iso, "yyyy-MM-dd"),
    )
    return F.coalesce(iso_date(c), long_form)


def padded_game_id(c: str | Column) -> Column:
    """Game id left-padded with zeros to 10 characters (longer ids unchanged)."""
    c = _col(c)
    return F.when(F.length(c) < 10, F.lpad(c, 10, "0")).otherwise(c)


def index_number(c: str | Column) -> Column:
    """The leading index of a line as a number, for ordering."""
    return read_number(c)


def season_label(start_year: str | Column) -> Column:
    """'YYYY-YY' season label from the first year: 2021 -> '2021-22', 1999 -> '1999-00'."""
    y = _col(start_year).cast("int")
    return F.concat(
        y.cast("string"), F.lit("-"), F.lpad(((y + F.lit(1)) % F.lit(100)).cast("string"), 2, "0")
    )


def short_season(c: str | Column) -> Column:
    """'2021-2022' as '2021-22'; other texts unchanged."""
    return F.regexp_replace(_col(c), "^([0-9]{4})-[0-9]{2}([0-9]{2})$", "$1-$2")


def whole_dollars(c: str | Column) -> Column:
    """'$12,460,030' or '12460030' as a whole number; NULL for 'N/A' and the like."""
    c = _col(c)
    stripped = F.regexp_replace(F.regexp_replace(c, r"^\$", ""), ",", "")
    return F.when(stripped.rlike(r"^[0-9]+$"), stripped.try_cast("bigint"))
