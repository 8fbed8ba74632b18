"""String expressions shared by cleaning and request validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: the C0 controls
# TAB..CR and FS..US, SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD..HAIR
# SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM
# MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.  Written with \x{..} escapes, which
# both Java regular expressions and RE2 accept.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITESPACE = "".join(
    map(chr, [*range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Thousands separators, currency signs,
# 'NaN' and 'Infinity' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITESPACE))


def parse_decimal(c: Column | str) -> Column:
    """Parse text as a double when, stripped, it is a plain decimal number.

    Anything else ('', 'unknown', 'NaN', '2,300', '$1.2B') becomes null.  Numeric
    input is cast through its string form, so the rule is the same for any
    column type.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = strip_ws(c.cast("string"))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_flag(c: Column | str, default: int = 1) -> Column:
    """Map flag text to 0/1: 'true'/'1' give 1, 'false'/'0' give 0 (case-insensitive,
    stripped); anything else, null included, gives ``default``."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.lower(strip_ws(c.cast("string")))
    return (
        F.when(s.isin("true", "1"), F.lit(1))
        .when(s.isin("false", "0"), F.lit(0))
        .otherwise(F.lit(default))
        .cast("int")
    )
