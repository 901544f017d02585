"""Clean and tokenize free text."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"

# Matches whitespace runs other than a single space, which needs no replacement.
_IRREGULAR_SPACE = r"[\t\n\x0B\f\r]\s*| \s+"
_WARRANTY = r"\A([0-9]{1,3}) (month|year)s?\z"


def strip_space(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace. Non-breaking spaces are preserved."""
    # `btrim` scans the entire string, however long, so call it only when there is something to trim.
    is_padded = reduce(or_, map(text.endswith, ASCII_SPACE), text < "!")
    return F.when(is_padded, F.btrim(text, F.lit(ASCII_SPACE))).otherwise(text)


def collapse_space(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_SPACE, " "))


def join_items(items: Column) -> Column:
    """Join the non-null items of an array with '; '. Returns '' for a null or empty array."""
    return F.concat_ws("; ", items)


def words(text: Column) -> Column:
    """Split `text` into lowercase words (maximal runs of Unicode letters), in order."""
    # Lowercase after splitting, because lowercasing can add combining marks that would split a word.
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0), F.lower)


def warranty_months(warranty: Column) -> Column:
    """Convert a warranty such as '24 months' or '2 Years' to months, or null if it cannot be parsed."""
    text = F.lower(F.trim(warranty))
    months_per_unit = F.when(text.contains("year"), 12).otherwise(1)
    return F.when(
        text.rlike(_WARRANTY),
        F.regexp_extract(text, _WARRANTY, 1).try_cast("int") * months_per_unit,
    )
