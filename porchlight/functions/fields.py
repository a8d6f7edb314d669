"""Expressions for extracting report fields by label, header or cell index, and for building photo URLs."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_position,
    array_size,
    call_function,
    concat,
    contains,
    get,
    greatest,
    least,
    length,
    lit,
    map_concat,
    map_from_entries,
    map_keys,
    octet_length,
    position,
    replace,
    reverse,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from porchlight.functions.arrays import bind
from porchlight.functions.text import NBSP, int_parse, last_token, strip_ws, substitute

_NUMBERS_PER_BLOCK = 4096


def extract_labeled_field(text: Column, label: Column) -> Column:
    """Return the trimmed line after the first line ending in ``label:``, or null if there is no match."""
    marker = concat(label, lit(":\n"))
    rest = substr(text, position(marker, text) + length(marker))
    return when(contains(text, marker), strip_ws(substring_index(rest, "\n", 1)))


def split_row_cells(table_text: Column) -> Column:
    """Split a single-row table's text into cells. The site puts each cell on its own tab-indented line."""
    lines = F.filter(split(table_text, "\n\t"), lambda line: line != "\n")
    return transform(lines, lambda line: substitute(line, "\n\n"))


def zip_to_map(labels: Column, values: Column) -> Column:
    """Zip labels and values into a map, truncating to the shorter array. Duplicate labels keep their last value."""
    zipped = zip_with(
        labels,
        values,
        lambda label, value: struct(label.alias("label"), value.alias("value")),
    )
    non_null_pairs = F.filter(
        zipped, lambda pair: pair["label"].isNotNull() & pair["value"].isNotNull()
    )

    def deduplicate_by_label(pairs: Column) -> Column:
        return F.filter(
            pairs,
            lambda pair, index: array_position(pairs["label"], pair["label"])
            == index + 1,
        )

    return map_from_entries(
        reverse(bind(reverse(non_null_pairs), deduplicate_by_label))
    )


def common_keys(left: Column, right: Column) -> Column:
    """Return the keys present in both maps."""
    return array_intersect(map_keys(left), map_keys(right))


def merge_disjoint_maps(left: Column, right: Column) -> Column:
    """Merge two maps. Returns null on a key collision, since neither value can be trusted."""
    return when(array_size(common_keys(left, right)) == 0, map_concat(left, right))


def cell_at(
    tables: Column, table_index: Column | int, cell_index: Column | int
) -> Column:
    """Return the leading text of the cell at the given table and cell indexes, or null if there is none."""
    return get(get(tables, table_index)["first_texts"], cell_index)


def contains_all_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the text contains every keyword as a case-insensitive substring."""
    return reduce(
        operator.and_, (text.rlike(f"(?i){re.escape(keyword)}") for keyword in keywords)
    )


def layout_offset(has_tour: Column, url: Column, print_url: str) -> Column:
    """Return the table index offset caused by a tour link. The print view omits the extra table."""
    return (has_tour & ~url.eqNullSafe(print_url)).cast("int")


def photo_count(counter_text: Column) -> Column:
    """Parse the total from a photo counter such as ``1 of 7``, ignoring the HD badge; null if not an integer."""
    return int_parse(last_token(substitute(counter_text, f"{NBSP}HD")))


def photo_series(
    listing_id: Column, count: Column, fallback: Column, template: str
) -> Column:
    """Encode a listing's photo URLs as a compact struct: ``prefix + n + suffix`` for each n from 1 to ``count``.

    ``template`` contains the placeholders ``{id}`` and ``{number}``. If the id or count is missing, ``count`` is null
    and the only URL is ``fallback``, if present.
    """
    prefix, suffix = (
        replace(lit(part), lit("{id}"), listing_id)
        for part in template.split("{number}")
    )
    count = when(listing_id.isNotNull(), count)
    return struct(
        prefix.alias("prefix"),
        suffix.alias("suffix"),
        count.alias("count"),
        fallback.alias("fallback"),
    )


def has_photo_list(series: Column) -> Column:
    """Check whether a series represents a (possibly empty) list of URLs."""
    return series["count"].isNotNull() | series["fallback"].isNotNull()


def estimate_photo_url_bytes(series: Column, separator: str) -> Column:
    """Return an upper bound on the byte length of the joined numbered URLs, as a double to avoid overflow."""
    longest_entry = concat(
        series["prefix"],
        series["count"].cast("string"),
        series["suffix"],
        lit(separator),
    )
    return greatest(
        series["count"].cast("double") * octet_length(longest_entry), lit(0.0)
    )


def photo_url(series: Column, number: Column) -> Column:
    """Return the URL for the given photo number, or the fallback URL if the series has no count."""
    numbered_url = concat(series["prefix"], number.cast("string"), series["suffix"])
    return when(series["count"].isNull(), series["fallback"]).otherwise(numbered_url)


def join_photo_urls(series: Column, separator: str) -> Column:
    """Join all URLs in a series into one string. Returns null if the series has no URL list.

    The string is built in blocks of photo numbers. This avoids per-URL allocations and buffer resizing, so a long list
    uses about twice the memory of the resulting string.
    """
    count = series["count"]
    delimiter = concat(series["suffix"], lit(separator), series["prefix"])

    def join_block(start: Column) -> Column:
        numbers = sequence(start, least(start + (_NUMBERS_PER_BLOCK - 1), count)).cast(
            "array<string>"
        )
        return concat(
            series["prefix"],
            call_function("array_join", numbers, delimiter),
            series["suffix"],
        )

    urls = array_join(
        transform(sequence(lit(1), count, lit(_NUMBERS_PER_BLOCK)), join_block),
        separator,
    )
    return when(count.isNull(), series["fallback"]).when(count < 1, "").otherwise(urls)
