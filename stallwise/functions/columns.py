"""Column expressions shared by the shop jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the shop's e-mail pattern allows: local part, '@', domain, '.', TLD.
# \z anchors at the very end (Java's $ would accept a final newline).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}\z"

# Password policy: 8+ characters of letters, digits and @$!%*?&, with at least
# one lower case letter, one upper case letter, one digit and one of @$!%*?&.
PASSWORD_PATTERN = r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)(?=.*[@$!%*?&])[A-Za-z\d@$!%*?&]{8,}\z"

# A national id number: exactly 13 ASCII digits.
SSN_PATTERN = r"^[0-9]{13}\z"

FILLED_STAR = "★"
EMPTY_STAR = "☆"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(price: str | Column = "price", quantity: str | Column = "quantity") -> Column:
    """price * quantity as an exact decimal (decimal(10,2) * int -> decimal(21,2))."""
    return col(price) * col(quantity).cast("decimal(10,0)")


def zero_sum(c: Column, dtype: str = "decimal(31,2)") -> Column:
    """An empty sum is 0, not null."""
    return F.coalesce(c, F.lit(0).cast(dtype))


def zero_pad(n: str | Column, width: int) -> Column:
    """Decimal digits of n, left-padded with zeros to at least ``width``; never cut
    (``lpad`` would cut longer numbers)."""
    return F.format_string(f"%0{width}d", col(n).cast("bigint"))


def last_digits(n: str | Column, k: int) -> Column:
    """Last k characters of a number's decimal text, e.g. 2026 -> '026'."""
    return F.right(col(n).cast("string"), F.lit(k))


def code_number(code: str | Column, offset: int = 4) -> Column:
    """The leading decimal digits of a code from character ``offset`` on, 0 when
    none; never raises on bad codes."""
    digits = F.regexp_extract(F.substring(col(code), offset, 1 << 30), r"^[0-9]+", 0)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def or_default(c: str | Column, default) -> Column:
    """``c``, or the default where it is null, an empty text or the number 0 (0.00 too). The text '0' stays."""
    c = col(c)
    d = default if isinstance(default, Column) else F.lit(default)
    text = c.cast("string")
    empty = F.when(F.typeof(c) == "string", text == "").otherwise(text.try_cast("double") == 0)
    return F.when(c.isNull() | empty, d).otherwise(c)


def blank(c: str | Column) -> Column:
    """Missing for a required field: null or exactly ''."""
    c = col(c)
    return c.isNull() | (c.cast("string") == "")


def money(c: str | Column) -> Column:
    """'$' and two decimals."""
    return F.concat(F.lit("$"), F.round(col(c).cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string"))


def ellipsis(c: str | Column, n: int) -> Column:
    """First n characters, and '...' when the text was longer."""
    c = col(c)
    return F.when(F.length(c) > n, F.concat(F.left(c, F.lit(n)), F.lit("..."))).otherwise(c)


def stars(avg: str | Column) -> Column:
    """floor(avg) filled stars followed by empty ones, five in all."""
    k = F.least(F.greatest(F.floor(col(avg)).cast("int"), F.lit(0)), F.lit(5))
    return F.concat(F.repeat(F.lit(FILLED_STAR), k), F.repeat(F.lit(EMPTY_STAR), 5 - k))


def stock_label(availability: str | Column) -> Column:
    a = col(availability)
    return F.when(a > 0, F.concat(F.lit("In Stock ("), a.cast("string"), F.lit(" available)"))) \
        .otherwise(F.lit("Out of Stock"))


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only (non-ASCII letters keep their case)."""
    return F.translate(col(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def like_term_to_regex(term: str) -> str:
    """A LIKE term ('%' any run, '_' one character, all else literal) as a Java
    regex; rlike searches, so it finds the term anywhere in the value."""
    out = []
    for ch in term:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append("\\x{%x}" % ord(ch))
    return "(?s)" + "".join(out)


def like_contains_ascii_ci(c: str | Column, term: str) -> Column:
    """``c LIKE '%term%'`` where ASCII letters compare without case, other
    letters exactly, '%' and '_' are wildcards and every other character
    (backslash included) is literal."""
    return ascii_lower(c).rlike(like_term_to_regex(ascii_lower_text(term)))


def ascii_lower_text(s: str) -> str:
    return "".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in s)


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp (sessions run in UTC)."""
    return F.to_date(col(c))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0.0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def rows() -> Column:
    """count(*) of a group."""
    return F.count(F.lit(1))
