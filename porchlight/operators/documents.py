"""Parse HTML and MIME columns into nested columns for downstream Spark expressions to interpret."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from porchlight.functions.mail import simple_body
from porchlight.operators.arrow import convert_column
from porchlight.operators.columns import with_computed
from porchlight.operators.markup import Elements, Markup
from porchlight.operators.mime import read_body
from porchlight.site import LAYOUT, ReportLayout

# Fields that can be extracted from each table of a listing, with their Spark types.
TABLE_PARTS = {
    "text": "string",
    "lead_text": "string",
    "first_texts": "array<string>",
    "cell_texts": "array<string>",
}
FIELD_PARTS = ("text", "first_texts")

_PARSED_BODY_TYPE = pa.struct([("multipart", pa.bool_()), ("body", pa.string())])


def parse_reports(
    pages: DataFrame, table_parts: Sequence[str], layout: ReportLayout = LAYOUT
) -> DataFrame:
    """Replace ``html`` with the page's ``title``, its ``entries`` sorted by number, and all its ``span_numbers``.

    An entry is the first span with the id ``L<number>``, for numbers below the layout's limit. Its ``tables``,
    including nested ones, are in document order and contain only the fields in ``table_parts``: ``text`` (the whole
    table), ``lead_text`` (its first cell), ``first_texts`` (each cell's first child, if it is a text node) or
    ``cell_texts`` (each cell's full text).
    """
    table_type = ", ".join(f"{part}: {TABLE_PARTS[part]}" for part in table_parts)
    entry_type = (
        "listing_idx: int, text: string, box_text: string, listing_id: string, count_text: string, first_img: string"
    ) + (f", tables: array<struct<{table_type}>>" if table_parts else "")
    max_entries = layout.max_entries
    box_width = layout.box_width

    def parse_batch(html: pa.Array) -> list[pa.Array]:
        markup = Markup(html)
        spans, numbers = _numbered_spans(markup)
        entries = spans.pick(numbers < max_entries)
        fields = {
            "listing_idx": pa.array(numbers[numbers < max_entries]),
            **_extract_entry_texts(markup, entries, box_width),
        }
        if table_parts:
            fields["tables"] = _tables(markup, entries, table_parts)
        return [
            _extract_title(markup),
            _group_by_document(markup, spans.opens, pa.array(numbers)),
            _group_by_document(markup, entries.opens, _to_struct_array(fields)),
        ]

    added_schema = (
        f"title string, span_numbers array<int>, entries array<struct<{entry_type}>>"
    )
    return convert_column(pages, "html", parse_batch, added_schema)


def parse_titles(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the text of the page's first ``title``."""
    return convert_column(
        pages, "html", lambda html: [_extract_title(Markup(html))], "title string"
    )


def parse_links(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the page's ``title`` and ``links``: all anchors, plus any other element with a class."""

    def parse_batch(html: pa.Array) -> list[pa.Array]:
        markup = Markup(html)
        anchors = markup.elements("a")
        tag_indices = np.union1d(anchors.opens, markup.tags_with("class"))
        is_anchor = np.isin(tag_indices, anchors.opens)
        links = {
            "is_anchor": pa.array(is_anchor),
            "href": markup.attribute(tag_indices, "href"),
            "classes": markup.attribute(tag_indices, "class"),
            "text": markup.text(anchors).take(
                pa.array(np.cumsum(is_anchor) - 1, mask=~is_anchor)
            ),
        }
        return [
            _extract_title(markup),
            _group_by_document(markup, tag_indices, _to_struct_array(links)),
        ]

    added_schema = "title string, links array<struct<is_anchor: boolean, href: string, classes: string, text: string>>"
    return convert_column(pages, "html", parse_batch, added_schema)


def parse_bodies(messages: DataFrame) -> DataFrame:
    """Replace the RFC 822 bytes in ``content`` with ``multipart`` and the decoded ``body``."""
    return convert_column(
        _decode_in_jvm(messages),
        "content",
        _decode_bodies,
        "multipart boolean, body string",
    )


def parse_body_links(messages: DataFrame) -> DataFrame:
    """Replace the RFC 822 bytes in ``content`` with the anchors of the decoded body, as ``links``."""

    def parse_batch(contents: pa.Array) -> list[pa.Array]:
        markup = Markup(_decode_bodies(contents)[1])
        anchors = markup.elements("a")
        links = {
            "href": markup.attribute(anchors.opens, "href"),
            "text": markup.text(anchors),
        }
        return [_group_by_document(markup, anchors.opens, _to_struct_array(links))]

    added_schema = "links array<struct<href: string, text: string>>"
    return convert_column(
        _decode_in_jvm(messages), "content", parse_batch, added_schema
    )


def _numbered_spans(markup: Markup) -> tuple[Elements, np.ndarray]:
    """Return the first ``L<number>`` span per (page, number), sorted by that key, along with the numbers."""
    spans = markup.elements("span")
    ids = markup.attribute(spans.opens, "id")
    is_numbered = _to_numpy_mask(
        pc.match_substring_regex(ids, r"\AL(0|[1-9][0-9]{0,8})\z")
    )
    spans = spans.pick(is_numbered)
    numbers = (
        pc.utf8_slice_codeunits(ids.filter(is_numbered), 1).cast(pa.int32()).to_numpy()
    )
    _, first_indices = np.unique(
        markup.document_of(spans.opens) << 32 | numbers, return_index=True
    )
    return spans.pick(first_indices), numbers[first_indices]


def _extract_entry_texts(
    markup: Markup, entries: Elements, box_width: str
) -> dict[str, pa.Array]:
    cells = markup.elements("td")
    divs = markup.elements("div")
    boxes = cells.pick(
        _to_numpy_mask(pc.equal(markup.attribute(cells.opens, "width"), box_width))
    )
    photo_tables = markup.elements("table").nth_inside(entries, 1)
    listing_ids = markup.attribute(divs.nth_inside(photo_tables).opens, "id")

    # Each entry's photo counter is its first div whose id is "CountDiv" followed by the listing's id.
    entry_divs, offsets = divs.inside(entries)
    entry_indices = np.repeat(np.arange(len(listing_ids)), np.diff(offsets))
    counter_ids = pc.binary_join_element_wise("CountDiv", listing_ids, "").take(
        entry_indices
    )
    is_counter = _to_numpy_mask(
        pc.equal(markup.attribute(entry_divs.opens, "id"), counter_ids)
    )
    first_counter = pc.index_in(
        np.arange(len(listing_ids)), pa.array(entry_indices[is_counter])
    )
    return {
        "text": markup.text(entries),
        "box_text": markup.text(boxes.nth_inside(entries)),
        "listing_id": listing_ids,
        "count_text": markup.text(entry_divs.pick(is_counter)).take(first_counter),
        "first_img": markup.attribute(
            markup.elements("img").nth_inside(entries).opens, "src"
        ),
    }


def _tables(markup: Markup, entries: Elements, parts: Sequence[str]) -> pa.Array:
    tables, table_offsets = markup.elements("table").inside(entries)
    all_cells = markup.elements("td")
    cells, cell_offsets = all_cells.inside(tables)
    extractors = {
        "text": lambda: markup.text(tables),
        "lead_text": lambda: markup.text(all_cells.nth_inside(tables)),
        "first_texts": lambda: pa.ListArray.from_arrays(
            cell_offsets, markup.first_text(cells)
        ),
        "cell_texts": lambda: pa.ListArray.from_arrays(
            cell_offsets, markup.text(cells)
        ),
    }
    return pa.ListArray.from_arrays(
        table_offsets, _to_struct_array({part: extractors[part]() for part in parts})
    )


def _extract_title(markup: Markup) -> pa.Array:
    return markup.text(markup.elements("title").nth_inside(markup.documents))


def _decode_in_jvm(messages: DataFrame) -> DataFrame:
    """Replace ``content`` with a struct holding either the JVM-decoded body or raw bytes for the Python fallback."""
    body, content = F.col("_body"), F.col("content")
    payload = struct(
        body.alias("body"), when(body.isNull(), content).alias("undecoded")
    )
    return (
        with_computed(messages, "_body", simple_body(content))
        .withColumn("content", payload)
        .drop("_body")
    )


def _decode_bodies(contents: pa.Array) -> list[pa.Array]:
    bodies, undecoded = contents.flatten()
    fallback_cols = pa.array(
        map(read_body, undecoded.drop_null().to_pylist()), _PARSED_BODY_TYPE
    ).flatten()
    jvm_cols = (pc.if_else(bodies.is_valid(), False, None), bodies)
    return [
        pc.replace_with_mask(col, undecoded.is_valid(), fallback)
        for col, fallback in zip(jvm_cols, fallback_cols)
    ]


def _group_by_document(
    markup: Markup, tag_indices: np.ndarray, values: pa.Array
) -> pa.Array:
    """Split ``values`` into one list per document. They must align with ``tag_indices`` and be sorted by document."""
    offsets = np.searchsorted(
        markup.document_of(tag_indices), np.arange(len(markup.documents.opens) + 1)
    )
    return pa.ListArray.from_arrays(offsets, values)


def _to_struct_array(fields: dict[str, pa.Array]) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.fill_null(False).to_numpy(zero_copy_only=False)
