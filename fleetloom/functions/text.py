"""General-purpose string column expressions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    trim,
    upper,
    when,
)

# Enable Unicode character classes and treat only a line feed as a line terminator.
REGEX_FLAGS = "(?Ud)"

WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))

SECRET_MASK = "*****"


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``pattern`` matches anywhere in ``text``."""
    return text.rlike(REGEX_FLAGS + pattern)


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match: null if no match, '' for an empty group."""
    return get(regexp_extract_all(text, lit(REGEX_FLAGS + pattern), group), 0)


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def null_if_in(text: Column, *placeholders: str) -> Column:
    """Replace a source's missing-value ``placeholders`` with null."""
    return when(~text.isin(*placeholders), text)


def label_by_keyword(
    text: Column, labels: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label, in mapping order, with a keyword in ``text``, or ``default``."""
    label_exprs = [
        when(reduce(or_, map(text.contains, keywords)), label)
        for label, keywords in labels.items()
    ]
    return coalesce(*label_exprs, lit(default))


def camel_to_words(text: Column) -> Column:
    """Split camel case into words, e.g. 'ApprovedPending' becomes 'Approved Pending'."""
    return strip(regexp_replace(text, "[A-Z]", " $0"))


def capitalize(text: Column) -> Column:
    """Uppercase the first character of ``text`` and leave the rest unchanged."""
    return concat(upper(substring(text, 1, 1)), substr(text, lit(2)))


def mask_secret(text: Column) -> Column:
    """Replace a secret with a fixed mask, or return null if it is null or empty."""
    return when(text != "", SECRET_MASK)


def mask_json_passwords(body: Column) -> Column:
    """Mask the value of every "password" key, even in truncated JSON."""
    return regexp_replace(
        body, r'("password"\s*:\s*")(?:[^"\\]++|\\.)++', "$1" + SECRET_MASK
    )


def normalize_match_key(text: Column) -> Column:
    """Normalize a serial number or hostname for use as a join key; null if blank or 'NULL'."""
    return null_if_in(upper(trim(text)), "", "NULL")
