"""Extract monetary amounts from text and represent them as exact decimals."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from msgledger.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# Rupee amount patterns; group 1 captures the number. "basic" allows one separator and has no word
# boundary. "grouped" matches all digit groups and ignores currency codes inside words. It uses a
# possessive quantifier because thousands of groups would otherwise overflow the JVM stack.
AMOUNT_GRAMMARS = {
    "basic": r"(?i)(?:rs\.?|inr)\s*(\d+(?:[.,]\d+)?)",
    "grouped": r"(?i)\b(?:inr|rs)\.?\s*([0-9]+(?:,[0-9]+)*+(?:\.[0-9]+)?)",
}
_UNICODE_CLASSES = "(?U)"


def round_to_cents(number: ColumnOrName) -> Column:
    """Round half up to two decimal places. Null, non-finite and overflowing values become 0."""
    return coalesce(as_column(number).try_cast(AMOUNT_TYPE), lit(0).cast(AMOUNT_TYPE))


def extract_amount(content: ColumnOrName = "content", grammar: str = "basic") -> Column:
    """Extract the first rupee amount from the text, or 0 if it is missing or overflows."""
    if grammar not in AMOUNT_GRAMMARS:
        raise ValueError(f"unknown amount grammar {grammar!r}")
    raw_amount = regexp_extract(content, _UNICODE_CLASSES + AMOUNT_GRAMMARS[grammar], 1)
    supplementary_digits, ascii_digits = _supplementary_digit_mapping()
    normalized_amount = translate(raw_amount, supplementary_digits + ",", ascii_digits)
    # The leading zero turns "no match" into 0 without the cost of a failed cast.
    return round_to_cents(concat(lit("0"), normalized_amount))


def total(amount: ColumnOrName = "amount") -> Column:
    """Aggregate amounts into an exact sum, returning 0 when there are none."""
    return coalesce(F.sum(as_column(amount).cast(TOTAL_TYPE)), lit(0).cast(TOTAL_TYPE))


def format_amount(amount: ColumnOrName = "amount", prefix: str = "Amount: $") -> Column:
    """Format an amount with the given prefix, two decimal places and no digit grouping."""
    return concat(lit(prefix), as_column(amount).cast(TOTAL_TYPE).cast("string"))


@cache
def _supplementary_digit_mapping() -> tuple[str, str]:
    """Return the non-BMP Unicode digits, which decimal casts reject, and their ASCII forms."""
    digits = [char for char in map(chr, range(0x10000, 0x20000)) if char.isdecimal()]
    return "".join(digits), "".join(str(unicodedata.decimal(char)) for char in digits)
