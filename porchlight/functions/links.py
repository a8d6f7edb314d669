"""Expressions for selecting links and parsing URLs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_size,
    coalesce,
    concat,
    greatest,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
)

from porchlight.functions.arrays import bind, first_where
from porchlight.functions.text import first_match, strip_ws

# RFC 3986, appendix B, with each part keeping its delimiter so that an absent part is ''.
_URL_PARTS = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def link_by_text(links: Column, text: str) -> Column:
    """Return the first anchor whose trimmed text equals ``text``."""
    return first_where(
        links, lambda link: link["is_anchor"] & (strip_ws(link["text"]) == text)
    )


def link_by_class(links: Column, css_class: str) -> Column:
    """Return the first element with a class name that exactly matches ``css_class``."""
    return first_where(
        links,
        lambda link: array_contains(split(link["classes"], r"[ \t\n\f\r]+"), css_class),
    )


def link_by_text_or_class(links: Column, text: str, css_class: str) -> Column:
    """Return the first anchor with the given text, falling back to the first element with the given class."""
    return coalesce(link_by_text(links, text), link_by_class(links, css_class))


def link_token(href: Column, parameter: str = "token") -> Column:
    """Extract the first non-empty value of a query parameter without decoding it. The URL fragment is ignored."""
    query = first_match(href, r"\A[^?#]*+\?([^#]*)")
    return first_match(query, rf"(?:\A|&){re.escape(parameter)}=([^&]+)")


def first_token(links: Column, parameter: str = "token") -> Column:
    """Return the token from the first link that has one."""
    return first_where(
        transform(links, lambda link: link_token(link["href"], parameter)), isnotnull
    )


def login_url(token: Column, base_url: str) -> Column:
    """Build the login URL for ``token``. Returns null if the token is null."""
    return concat(lit(f"{base_url}?token="), token)


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` to an absolute URL per RFC 3986 section 5.2. Returns null if ``href`` is null."""
    base_scheme, base_host, base_path, base_query = (
        regexp_extract(base, _URL_PARTS, n) for n in range(1, 5)
    )
    scheme, host, path, query, fragment = (
        regexp_extract(href, _URL_PARTS, n) for n in range(1, 6)
    )

    has_origin = (scheme != "") | (host != "")
    is_same_document = ~has_origin & (path == "")
    base_dir = when((base_host != "") & (base_path == ""), "/").otherwise(
        regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    full_path = when(has_origin | path.startswith("/"), path).otherwise(
        concat(base_dir, path)
    )
    return concat(
        when(scheme != "", scheme).otherwise(base_scheme),
        when(has_origin, host).otherwise(base_host),
        when(is_same_document, base_path).otherwise(
            bind(full_path, _remove_dot_segments)
        ),
        when(is_same_document & (query == ""), base_query).otherwise(query),
        fragment,
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(array_size(acc) - 1, lit(0)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    # A trailing dot segment refers to a directory, so append a slash.
    normalized_path = regexp_replace(path, r"((?:\A|/)\.\.?)\z", "$1/")
    segments = split(regexp_replace(normalized_path, r"\A/", ""), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    return concat(regexp_extract(path, r"\A/", 0), array_join(resolved_segments, "/"))
