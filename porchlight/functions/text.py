"""Column functions for cleaning and parsing strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    get,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

from porchlight.functions.arrays import bind
from porchlight.site import BLANK_PLACEHOLDER

NBSP = "\xa0"

# Unicode's White_Space characters. Spark's trim() removes only U+0020, and Java's \s does not match NBSP.
WHITE_SPACE = " \t\n\x0b\x0c\r\x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Sentinels that loads have historically written for missing values.
MISSING_TEXTS = ("", BLANK_PLACEHOLDER, "nan")


def substitute(text: Column, old: str, new: str = "") -> Column:
    """Replace every occurrence of the literal ``old`` with ``new``."""
    return replace(text, lit(old), lit(new))


def first_match(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match of ``pattern``. Unlike ``regexp_extract``, return null if nothing matches."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze_ws(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def words(text: Column) -> Column:
    """Split text on whitespace into an array of words."""
    return regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0)


def last_token(text: Column) -> Column:
    """Return the last word, or null if there is none."""
    return try_element_at(words(text), lit(-1))


def money_clean(text: Column) -> Column:
    """Remove dollar signs and commas."""
    return substitute(substitute(text, "$"), ",")


def strip_quotes(text: Column) -> Column:
    """Remove single and double quotes, which the listing table never stores."""
    return substitute(substitute(text, '"'), "'")


def title_case(text: Column) -> Column:
    """Convert text to title case. Any non-letter, including an apostrophe, counts as a word boundary."""
    segments = split(text, r"(?<!\p{L})(?=\p{L})")
    return array_join(
        transform(
            segments, lambda s: concat(upper(left(s, lit(1))), lower(substr(s, lit(2))))
        ),
        "",
    )


def int_parse(text: Column) -> Column:
    """Parse trimmed text as BIGINT. Return null unless it is an optional sign followed by 1 to 18 ASCII digits."""
    return first_match(
        text, r"\A\p{IsWhite_Space}*+([+-]?[0-9]{1,18})\p{IsWhite_Space}*+\z"
    ).cast("bigint")


def amount_parse(text: Column) -> Column:
    """Parse trimmed text as DECIMAL(14,2). Return null unless it is 1 to 12 digits with up to two decimal places."""
    pattern = (
        r"\A\p{IsWhite_Space}*+([0-9]{1,12}(?:\.[0-9]{1,2})?)\p{IsWhite_Space}*+\z"
    )
    return first_match(text, pattern).cast("decimal(14,2)")


def empty_sentinel(text: Column) -> Column:
    """Replace each NBSP, which the site uses for blank cells, with ``BLANK_PLACEHOLDER``."""
    return substitute(text, NBSP, BLANK_PLACEHOLDER)


def present_text(text: Column) -> Column:
    """Trim text and convert missing-value sentinels to null."""
    # Check for the blank placeholder first: it is half of all stored values, and comparing is far cheaper than trimming.
    return when(
        text != BLANK_PLACEHOLDER,
        bind(
            strip_ws(text), lambda trimmed: when(~trimmed.isin(*MISSING_TEXTS), trimmed)
        ),
    )


def value_shape(text: Column) -> Column:
    """Lowercase text and replace each number with ``9``, so that values with the same format compare equal."""
    return regexp_replace(lower(text), "[0-9][0-9,]*", "9")


def slugify(text: Column) -> Column:
    """Convert text to a snake_case column name, e.g. ``Sub-Style:`` becomes ``sub_style``."""
    return array_join(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0), "_")
