"""Column expressions for the text rules chat users run into.

Everything here builds JVM-side Spark expressions, so callers stay inside
whole-stage code generation. Regular expressions are Java patterns: ``(?U)``
makes ``\\s`` follow the Unicode White_Space property, and the extra range
U+001C..U+001F completes it to the set of characters Python treats as white
space (the set chat clients and bots strip).
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatframe.functions.time import utc_format

# One character class for "white space": Unicode White_Space plus the four
# information separators U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"
_WS_CHARS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())

# Unicode decimal digits (general category Nd). They come in runs of ten with
# values 0..9, so the ASCII replacement string repeats "0123456789".
_ND_DIGITS = "".join(
    chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"
)
_ASCII_FOR_ND = "".join(str(unicodedata.decimal(ch)) for ch in _ND_DIGITS)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (both ends, Unicode-aware)."""
    return F.btrim(col_of(c), F.lit(_WS_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or white space only (null stays null)."""
    return strip_ws(c) == ""


NON_WS = r"[^\s\x{1c}-\x{1f}]"


def has_non_ws(c: Column | str) -> Column:
    """True when the text holds at least one character that is not white space."""
    return col_of(c).rlike(rf"(?U){NON_WS}")


def ascii_digits(c: Column | str) -> Column:
    """Map every Unicode decimal digit to its ASCII digit."""
    return F.translate(col_of(c), _ND_DIGITS, _ASCII_FOR_ND)


def split_ws(c: Column | str) -> Column:
    """Split on runs of white space, ignoring leading and trailing runs."""
    stripped = strip_ws(c)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, rf"(?U){WS}+")
    )


def parse_integer(c: Column | str) -> tuple[Column, Column]:
    """Read integer text the way Python's ``int()`` does.

    Returns ``(well_formed, value)``: ``well_formed`` is true for an optional
    sign, Unicode decimal digits and single underscores between digits;
    ``value`` is the 64-bit value, null when malformed or out of range.
    """
    text = col_of(c)
    well_formed = text.rlike(r"\A[+-]?\p{Nd}+(?:_\p{Nd}+)*\z")
    cleaned = F.regexp_replace(ascii_digits(text), "_", "")
    value = F.when(well_formed, cleaned.try_cast("bigint"))
    return well_formed, value


def like_pattern(term: Column | str) -> Column:
    """The ``'%' + term + '%'`` search pattern, made safe for ``ilike``.

    A backslash escapes only a following backslash, ``%`` or ``_``; every
    other backslash is dropped, so no search term can make the job fail.
    """
    raw = F.concat(F.lit("%"), col_of(term), F.lit("%"))
    return F.regexp_replace(raw, r"(\\[\\%_])|\\", "$1")


# White space a browser's parseInt skips: tab, line feed, vertical tab, form
# feed, carriage return, space, no-break space, the other space separators
# (U+1680, U+2000..U+200A, U+202F, U+205F, U+3000), line and paragraph
# separators (U+2028, U+2029) and the byte-order mark (U+FEFF).
BROWSER_WS = (
    "\t\n\x0b\x0c\r \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
)
LEADING_INT_PATTERN = "\\A[" + BROWSER_WS + "]*([+-]?[0-9]+)"


def leading_int(c: Column | str) -> Column:
    """``parseInt`` of browser input: skip leading white space, optional sign,
    then ASCII digits up to the first other character; null without digits.
    Out-of-range values become null."""
    digits = F.regexp_extract(col_of(c), LEADING_INT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


_LIMB = 10**8


def _div(value: Column, by: int) -> Column:
    """Whole-number division of non-negative longs."""
    return F.call_function("div", value, F.lit(by).cast("long"))


def _times(limbs: Column, factor: Column) -> Column:
    """A number in limbs of eight digits, lowest first, times a factor below 2**30."""

    def step(done: Column, limb: Column) -> Column:
        value = limb * factor + done["carry"]
        return F.struct(
            _div(value, _LIMB).alias("carry"),
            F.concat(done["limbs"], F.array(value % _LIMB)).alias("limbs"),
        )

    start = F.struct(F.lit(0).cast("long").alias("carry"), F.array().cast("array<bigint>").alias("limbs"))

    def finish(done: Column) -> Column:
        return F.concat(done["limbs"], F.array(done["carry"] % _LIMB, _div(done["carry"], _LIMB)))

    return F.aggregate(limbs, start, step, finish)


def _exact_integral_text(x: Column) -> Column:
    """Exact decimal text of an integral double of any size from 2**53 up.

    The double is an integer below 2**62 times a power of two; the powers are
    multiplied in, 2**29 at a time.
    """
    ax = F.abs(x)
    power = F.greatest(F.lit(0), F.floor(F.log2(ax)).cast("int") - 60)
    # Two exact divisions, as one power of two may be too large for a double.
    half = F.floor(power / 2).cast("int")
    whole = (ax / F.pow(F.lit(2.0), half) / F.pow(F.lit(2.0), power - half)).cast("bigint")
    limbs = F.array(whole % _LIMB, _div(whole, _LIMB) % _LIMB, _div(whole, _LIMB * _LIMB))
    steps = F.transform(
        F.sequence(F.lit(0), F.floor(power / 29).cast("int")),
        lambda k: F.pow(F.lit(2.0), F.least(F.lit(29), power - k * 29)).cast("long"),
    )
    limbs = F.aggregate(steps, limbs, _times)
    digits = F.array_join(F.reverse(F.transform(limbs, lambda n: F.lpad(n.cast("string"), 8, "0"))), "")
    return F.concat(F.when(x < 0, "-").otherwise(""), F.regexp_replace(digits, "^0+(?=[0-9])", ""))


def fixed_point(x: Column | str, decimals: int) -> Column:
    """Text of a double with exactly ``decimals`` decimals, correctly rounded
    from its binary value and without grouping, like Python's ``%.Nf``."""
    x = col_of(x).cast("double")
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    small = F.call_function("format_number", x, F.lit(pattern))
    big = F.concat(_exact_integral_text(x), F.lit("." + "0" * decimals if decimals else ""))
    finite = F.abs(x) <= F.lit(1.7976931348623157e308)
    return F.when(x.isNull(), None).when(finite & (F.abs(x) >= F.lit(float(2**53))), big).otherwise(small)


def iso_timestamp(ts: Column | str) -> Column:
    """ISO-8601 text of a UTC timestamp as Python's ``isoformat()`` prints it:
    seconds, then six fraction digits only when they are not all zero, then
    ``+00:00``."""
    ts = col_of(ts)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.when(
        ts.isNotNull(),
        F.concat(
            utc_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
            F.coalesce(frac, F.lit("")),
            F.lit("+00:00"),
        ),
    )
