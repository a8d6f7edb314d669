"""Expressions for decoding raw email messages and parsing their headers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    base64,
    coalesce,
    concat,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    timestamp_seconds,
    translate,
    try_element_at,
    try_make_timestamp,
    try_url_decode,
    try_validate_utf8,
    unbase64,
    unix_seconds,
    when,
)

from porchlight.functions.arrays import bind, typed_literal
from porchlight.functions.text import first_match, strip_ws, substitute

# RFC 5322 month names, and UTC offsets in hours for its named time zones.
_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_ZONE_OFFSET_HOURS = {
    "edt": -4,
    "est": -5,
    "cdt": -5,
    "cst": -6,
    "mdt": -6,
    "mst": -7,
    "pdt": -7,
    "pst": -8,
}

_COMMENT = r"\((?:[^()\\]|\\.|\((?:[^()\\]|\\.)*+\))*+\)"
_DATE_TIME = (
    r"\A\s*(?:(?:mon|tue|wed|thu|fri|sat|sun)\s*,\s*)?"
    rf"(\d{{1,2}})\s+({'|'.join(_MONTHS)})\s+(\d{{2,4}})\s+"
    r"(\d\d)\s*:\s*(\d\d)(?:\s*:\s*(\d\d))?\s+"
    rf"([+-]\d\d[0-5]\d|{'|'.join(_ZONE_OFFSET_HOURS)}|utc?|gmt|[a-ik-z])\s*\z"
)
_WELL_FORMED_HEADERS = r"\A(?:[!-9;-~]++:(?:[\t -~]++|\r?\n[ \t])*+\r?\n)*+\r?\n"
_SIMPLE_CONTENT_TYPE = r'\Atext/[a-z]+(?:; *charset=("?)utf-8\1)?\z'


def is_base64url(raw: Column) -> Column:
    """Check whether the text is non-empty base64url, either fully padded or unpadded. Returns false for null."""
    remainder = octet_length(raw) % 4
    has_valid_length = when(raw.endswith("="), remainder == 0).otherwise(remainder != 1)
    return raw.isNotNull() & has_valid_length & raw.rlike(r"\A[\w-]++={0,2}\z")


def b64url_decode(raw: Column) -> Column:
    """Decode a base64url string to bytes. Returns null for invalid input."""
    return when(
        is_base64url(raw), unbase64(substitute(substitute(raw, "-", "+"), "_", "/"))
    )


def b64url_encode(content: Column) -> Column:
    """Encode bytes as a single-line base64url string."""
    return translate(base64(content), "+/\r\n", "-_")


def raw_error_reason(raw: Column) -> Column:
    """Return why a raw message cannot be decoded (``null_raw`` or ``bad_encoding``), or null if it is valid."""
    return when(raw.isNull(), "null_raw").when(~is_base64url(raw), "bad_encoding")


def header_block(content: Column) -> Column:
    """Return the lines before a message's first blank line, each preceded by a line feed."""
    lines = concat(lit("\n"), content.cast("string"))
    return substring_index(substring_index(lines, "\n\r\n", 1), "\n\n", 1)


def header(headers: Column, name: str) -> Column:
    """Return the first header matching ``name`` (case-insensitive), unfolded and trimmed, or null if absent."""
    folded_value = first_match(
        headers, rf"(?i)\n{re.escape(name)}:([^\n]*+(?:\n[ \t][^\n]*+)*+)"
    )
    return strip_ws(substitute(substitute(folded_value, "\r"), "\n"))


def simple_body(content: Column) -> Column:
    """Decode the body of a well-formed, single-part UTF-8 message (plain or quoted-printable); null otherwise."""
    text = content.cast("string")

    def extract_body(raw_headers: Column) -> Column:
        headers = concat(lit("\n"), lower(raw_headers))
        payload = try_validate_utf8(
            substr(content, octet_length(raw_headers) + 1).cast("string")
        )
        is_simple_type = coalesce(
            header(headers, "content-type"), lit("text/plain")
        ).rlike(_SIMPLE_CONTENT_TYPE)

        def decode_payload(encoding: Column) -> Column:
            is_unencoded = encoding.isNull() | encoding.isin("7bit", "8bit", "binary")
            return when(is_unencoded, payload).when(
                encoding == "quoted-printable", bind(payload, _decode_quoted_printable)
            )

        return when(
            is_simple_type,
            bind(header(headers, "content-transfer-encoding"), decode_payload),
        )

    return bind(
        nullif(regexp_extract(text, _WELL_FORMED_HEADERS, 0), lit("")), extract_body
    )


def mail_address(sender: Column) -> Column:
    """Extract the address from a From header's last pair of angle brackets, falling back to the whole header."""
    return coalesce(
        try_element_at(regexp_extract_all(sender, lit("<([^<>]*)>"), 1), lit(-1)),
        sender,
    )


def mail_instant(date_text: Column) -> Column:
    """Parse an RFC 5322 date, including obsolete formats, into a timestamp. Returns null for invalid input."""

    def parse_timestamp(text: Column) -> Column:
        day, month, year, hour, minute, second, zone = (
            regexp_extract(text, _DATE_TIME, n) for n in range(1, 8)
        )
        century = (
            when(length(year) == 4, 0)
            .when((length(year) == 2) & (year < "50"), 2000)
            .otherwise(1900)
        )
        local_timestamp = try_make_timestamp(
            year.cast("int") + century,
            array_position(typed_literal(_MONTHS, "array<string>"), month).cast("int"),
            day.cast("int"),
            hour.cast("int"),
            minute.cast("int"),
            lpad(second, 2, "0").cast("int"),
            lit("UTC"),
        )
        utc_timestamp = timestamp_seconds(
            unix_seconds(local_timestamp) - bind(zone, _utc_offset_seconds)
        )
        return when(text.rlike(_DATE_TIME), utc_timestamp)

    return bind(lower(regexp_replace(date_text, _COMMENT, " ")), parse_timestamp)


def _decode_quoted_printable(payload: Column) -> Column:
    """Decode quoted-printable text with the URL decoder, since the escapes differ only in their prefix character.

    Returns null if an escape is malformed or the bytes are not valid UTF-8.
    """
    unwrapped = regexp_replace(payload, r"=\r?\n", "")
    url_encoded = substitute(
        substitute(substitute(unwrapped, "%", "%25"), "+", "%2B"), "=", "%"
    )
    decoded = bind(
        try_url_decode(url_encoded), lambda body: when(~body.contains("\ufffd"), body)
    )
    return when(~payload.rlike(r"=(?![0-9A-Fa-f]{2}|\r?\n)"), decoded)


def _utc_offset_seconds(zone: Column) -> Column:
    hhmm = zone.cast("int")
    named_zone_hours = coalesce(
        try_element_at(typed_literal(_ZONE_OFFSET_HOURS, "map<string,int>"), zone),
        lit(0),
    )
    return when(
        length(zone) == 5, (hhmm / 100).cast("int") * 3600 + hhmm % 100 * 60
    ).otherwise(named_zone_hours * 3600)
