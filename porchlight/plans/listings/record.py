"""Column expressions that extract a listing's 70 fields from a parsed entry.

Fields are held in string arrays in table order, with null for an unreadable field. That keeps a record a single
expression, which can be applied to all entries of a page in place, so validating a page needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    concat,
    get,
    isnull,
    lit,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from porchlight.functions import fields
from porchlight.functions.arrays import bind, typed_literal, count_where
from porchlight.functions.text import (
    empty_sentinel,
    int_parse,
    money_clean,
    strip_ws,
    substitute,
    title_case,
)
from porchlight.site import (
    BLANK_PLACEHOLDER,
    FIELD_NAMES,
    URL_SEPARATOR,
    CellField,
    HeaderRow,
    LabelledField,
    ReportLayout,
)

# A task needs several times a value's size in memory to build, shuffle and store it.
PHOTO_LIST_SETTING = "spark.porchlight.photoListBytes"
_DEFAULT_PHOTO_LIST_BYTES = 128 << 20
_MAX_ROW_BYTES = 2**31 - 1


def has_tour(entry: Column, layout: ReportLayout) -> Column:
    """Return whether the entry's text mentions a virtual tour."""
    return fields.contains_all_keywords(entry["text"], layout.tour_words)


def guessed_offset(entry: Column, url: Column, layout: ReportLayout) -> Column:
    """Estimate the entry's table offset from its tour keywords and page URL."""
    return fields.layout_offset(has_tour(entry, layout), url, layout.print_url)


def found_offset(entry: Column, layout: ReportLayout) -> Column:
    """Return the actual offset of the first header row, or null if no table starts with its first label."""
    anchor = layout.header_rows[0]
    position = array_position(
        transform(entry["tables"]["lead_text"], strip_ws), anchor.labels[0]
    )
    return bind(
        position, lambda pos: when(pos > 0, (pos - 1 - anchor.table).cast("int"))
    )


def get_table_parts(entry: Column, table_idx: Column) -> Column:
    """Split the text of one of the entry's tables into cells; null if the table is missing."""
    return fields.split_row_cells(get(entry["tables"], table_idx)["text"])


def header_map(entry: Column, offset: Column, row: HeaderRow) -> Column:
    """Map each label of a header row to its value; null if the label or value table is missing."""
    values = transform(get_table_parts(entry, offset + (row.table + 1)), empty_sentinel)
    labels = get_table_parts(entry, offset + row.table)
    if aliases := _alias_to_label(row.fields):
        alias_map = typed_literal(aliases, "map<string,string>")
        labels = transform(
            labels, lambda label: coalesce(try_element_at(alias_map, label), label)
        )
    return fields.zip_to_map(labels, values)


def header_values(entry: Column, offset: Column, layout: ReportLayout) -> Column:
    """Extract the header fields by label, so that a missing label does not shift the other fields."""

    def extract_row(row_map: Column, other_map: Column, row: HeaderRow) -> Column:
        def extract_field(field: Column) -> Column:
            value = try_element_at(row_map, field["label"])
            other_value = try_element_at(other_map, field["label"])
            cleaned = when(field["money"], money_clean(value)).otherwise(value)
            return when(
                row_map.isNotNull() & (value.isNull() | other_value.isNull()),
                coalesce(cleaned, lit(BLANK_PLACEHOLDER)),
            )

        return transform(_labelled_spec(row.fields), extract_field)

    first_row, second_row = layout.header_rows
    return bind(
        array(
            header_map(entry, offset, first_row), header_map(entry, offset, second_row)
        ),
        lambda maps: concat(
            extract_row(maps[0], maps[1], first_row),
            extract_row(maps[1], maps[0], second_row),
        ),
    )


def cell_values(entry: Column, offset: Column, layout: ReportLayout) -> Column:
    """Extract the positional fields by table and cell index."""

    def extract_field(field: Column) -> Column:
        text = money_clean(
            fields.cell_at(entry["tables"], offset + field["table"], field["cell"])
        )
        normalized = when(field["keeps_nbsp"], text).otherwise(empty_sentinel(text))
        value = when(field["trimmed"], strip_ws(normalized)).otherwise(normalized)
        return coalesce(value, when(field["optional"], BLANK_PLACEHOLDER))

    return transform(cell_spec(layout.cell_fields), extract_field)


def box_lines(entry: Column) -> Column:
    """Return the text of the entry's labelled box, with each label and each value on its own line."""
    return substitute(strip_ws(entry["box_text"]), "\t")


def box_values(entry: Column, layout: ReportLayout) -> Column:
    """Extract the fields of the labelled box, with numbers as plain decimal strings."""

    def clean_value(text: Column, field: Column) -> Column:
        cleaned = when(field["money"], money_clean(text)).otherwise(text)
        return (
            when(field["integer"], int_parse(cleaned).cast("string"))
            .when(field["name"] == "county", title_case(cleaned))
            .otherwise(cleaned)
        )

    spec = _labelled_spec(layout.box_fields)
    lines = box_lines(entry)
    for alias, label in _alias_to_label(layout.box_fields).items():
        lines = substitute(lines, f"{alias}:\n", f"{label}:\n")
    raw_values = bind(
        lines,
        lambda box: transform(
            spec, lambda field: fields.extract_labeled_field(box, field["label"])
        ),
    )
    return zip_with(raw_values, spec, clean_value)


def photo_series(entry: Column, layout: ReportLayout) -> Column:
    """Return a compact representation of the entry's photo URLs."""
    count = fields.photo_count(entry["count_text"])
    return fields.photo_series(
        entry["listing_id"], count, entry["first_img"], layout.photo_url
    )


def read_record(entry: Column, offset: Column, layout: ReportLayout) -> Column:
    """Build a struct of the entry's ``listing_idx``, the ``values`` of all 70 fields, and its ``photos``.

    The last value only indicates whether ``image_urls`` is readable. One mistyped photo count can expand to billions
    of URLs, so expansion is deferred to ``expand_image_urls``, for the records that are returned or written.
    """
    table_values = bind(
        offset,
        lambda shift: concat(
            header_values(entry, shift, layout), cell_values(entry, shift, layout)
        ),
    )

    def build_record(photos: Column) -> Column:
        values = concat(
            table_values,
            box_values(entry, layout),
            array(when(fields.has_photo_list(photos), "")),
        )
        return struct(
            entry["listing_idx"].alias("listing_idx"),
            values.alias("values"),
            photos.alias("photos"),
        )

    return bind(photo_series(entry, layout), build_record)


def is_oversized(photos: Column, spark: SparkSession) -> Column:
    """Return whether the joined URLs would exceed ``spark.porchlight.photoListBytes``, without building them."""
    max_bytes = int(spark.conf.get(PHOTO_LIST_SETTING, str(_DEFAULT_PHOTO_LIST_BYTES)))
    return fields.estimate_photo_url_bytes(photos, URL_SEPARATOR) > min(
        max_bytes, _MAX_ROW_BYTES
    )


def expand_image_urls(values: Column, photos: Column, spark: SparkSession) -> Column:
    """Fill in ``image_urls`` in a record's values. An oversized list becomes null and is never truncated."""
    image_urls = when(
        ~is_oversized(photos, spark), fields.join_photo_urls(photos, URL_SEPARATOR)
    )
    return concat(F.slice(values, 1, len(FIELD_NAMES) - 1), array(image_urls))


def count_unreadable(values: Column) -> Column:
    """Count a record's unreadable (null) fields."""
    return count_where(values, isnull)


def unreadable_field_names(values: Column) -> Column:
    """List the unreadable fields in table order. ``values`` stays outside the lambda, so it is evaluated once."""
    names = typed_literal(list(FIELD_NAMES), "array<string>")
    return array_compact(
        zip_with(values, names, lambda value, name: when(value.isNull(), name))
    )


def cell_spec(spec: Sequence[CellField]) -> Column:
    """Convert cell field definitions to a literal array of structs."""
    struct_fields = "name: string, table: int, cell: int, trimmed: boolean, keeps_nbsp: boolean, optional: boolean"
    return typed_literal(
        [asdict(field) for field in spec], f"array<struct<{struct_fields}>>"
    )


def _alias_to_label(spec: Sequence[LabelledField]) -> dict[str, str]:
    return {alias: field.label for field in spec for alias in field.aliases}


def _labelled_spec(spec: Sequence[LabelledField]) -> Column:
    struct_fields = "name: string, label: string, money: boolean, integer: boolean"
    return typed_literal(
        [asdict(field) for field in spec], f"array<struct<{struct_fields}>>"
    )
