"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, or a
# point followed by digits.  Exponents, hex, "NaN" and "Infinity" are not
# accepted, so such text never turns into a number by accident.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Missing-value marker of the series service.
MISSING_MARKER = "."


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Trimmed text to double; '.', empty, null and anything else give null."""
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def value_status(c: str | Column) -> Column:
    """'number', 'missing' ('.', empty or null) or 'bad' for a raw value text."""
    t = F.trim(col(c))
    return (F.when(t.isNull() | (t == "") | (t == MISSING_MARKER), F.lit("missing"))
            .when(t.rlike(DECIMAL_PATTERN), F.lit("number"))
            .otherwise(F.lit("bad")))


def parse_separated_number(c: str | Column) -> Column:
    """Numbers written with thousands separators ("1,234"); markers give null."""
    t = F.regexp_replace(F.trim(col(c)), ",", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def marker_flag(c: str | Column) -> Column:
    """The text of a parenthesised marker such as (D) or (NA), else null."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^\(.*\)$"), F.regexp_extract(t, r"^\((.*)\)$", 1))


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round ties to even on the binary value: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    x = col(c)
    return F.rint(x * scale) / scale if digits else F.rint(x)


def pct(ratio: str | Column) -> Column:
    """A ratio as a percent: rounded half-even to 4 decimals, then times 100.

    Adding 0.0 turns a negative zero into zero.
    """
    return round_half_even(ratio, 4) * 100.0 + 0.0


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, null when either is null or the denominator is 0."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def rate_percent(numerator: str | Column, denominator: str | Column) -> Column:
    """pct(numerator / denominator) with division by zero giving null."""
    return pct(ratio(numerator, denominator))


def relative_change(current: str | Column, prior: str | Column) -> Column:
    """pct((x - p) / p); null when x or p is null or p is 0.  Not annualised."""
    x, p = col(current).cast("double"), col(prior).cast("double")
    return pct(F.try_divide(x - p, p))


EXACT_DECIMAL = "decimal(38,10)"


def exact_sum(c: str | Column) -> Column:
    """Sum of decimal values without rounding error, whatever the order rows arrive in.

    Values are summed as decimal(38,10), so partial sums merged in any order
    give the same result; the total is returned as a double.
    """
    return F.sum(col(c).cast(EXACT_DECIMAL)).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values: exact decimal sum divided once by the count."""
    return F.try_divide(exact_sum(c), F.count(col(c)).cast("double"))


def year_to_date(year: str | Column) -> Column:
    """A numeric or text year as 1 January of that year; bad text gives null."""
    y = col(year).cast("string")
    return F.make_date(F.trim(y).try_cast("int"), F.lit(1), F.lit(1))


def trimmed(c: str | Column) -> Column:
    return F.trim(col(c))


def is_state_code(c: str | Column) -> Column:
    """Area codes of the form SS000 (two digits then 000)."""
    return col(c).rlike(r"^[0-9]{2}000$")


def is_county_code(c: str | Column) -> Column:
    """Five-digit area codes that are not state totals."""
    return col(c).rlike(r"^[0-9]{5}$") & ~is_state_code(c)


def area_type(c: str | Column, other: str = "county") -> Column:
    """Kind of an employment area code: nation, state, metro, county or other."""
    x = col(c)
    result = (F.when(x == "US000", F.lit("nation"))
              .when(is_state_code(x), F.lit("state"))
              .when(x.rlike(r"^C[0-9]{4}$"), F.lit("metro")))
    if other == "county":
        return result.otherwise(F.lit("county"))
    return result.when(x.rlike(r"^[0-9]{5}$"), F.lit("county")).otherwise(F.lit(other))


def numeric_code_between(c: str | Column, lo: int, hi: int) -> Column:
    """True when a text code made only of digits, read as a number, is in [lo, hi].

    Codes with letters such as US000 or C1010 are false, never an error.
    """
    t = F.trim(col(c))
    number = t.try_cast("decimal(38,0)")
    return F.coalesce(t.rlike(r"^[0-9]+$") & number.between(lo, hi), F.lit(False))


def split_part(c: str | Column, separator: str, index: int) -> Column:
    """The index-th (0-based) piece of a split on a literal separator, null if absent."""
    import re

    return F.get(F.split(col(c), re.escape(separator), -1), index)


def fill_template(template: str, **values: Column) -> Column:
    """Fill each placeholder of a text template once, at its first occurrence.

    ``fill_template("qcew/YEAR/QTR.csv", YEAR=F.col("year"), QTR=...)``.
    Placeholders are replaced in the order given, each in the text left by
    the previous replacement, so a value is never re-scanned for a later
    placeholder.  A null value gives a null result.
    """
    parts: list[str | Column] = [template]
    for name, value in values.items():
        for i, part in enumerate(parts):
            if isinstance(part, str) and name in part:
                head, tail = part.split(name, 1)
                parts[i:i + 1] = [head, value.cast("string"), tail]
                break
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts if not (isinstance(p, str) and p == "")])
