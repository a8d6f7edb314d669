"""Match opening and closing tags in a batch of HTML documents, which Spark's regular expressions cannot do.

The parser is vectorized and runs inside Arrow tasks. Tags are indexed in document order across the batch, and an
element is represented by the indices of its opening and closing tags. Malformed nesting is not repaired: an unclosed
element extends to the end of its document.
"""

from __future__ import annotations

import html
import html.entities
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Matches a comment or tag (without its "<") and the text up to the next one. Scripts, styles and titles are text-only.
_TOKEN = re.compile(
    r"""(?P<tag>!--(?:-?>|.*?(?:--!?>|\Z))
            | (?:(?P<text_only>script|style|title|textarea)(?=[\s/>])|/?[a-z])
              (?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+(?P<closed>>)?
            | [!?/][^>]*+>?)
        (?P<text>(?(text_only).*?(?=</(?P=text_only)[\s/>]|\Z)|(?:[^<]++|<(?![a-z!?/]))*+))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAME = re.compile(r"[^\s/>]*")
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#[xX]?[0-9a-fA-F]+;?|[a-zA-Z0-9]+[;=]?)")


class Elements(NamedTuple):
    """HTML elements stored as opening and closing tag indices; (0, 0) marks a missing element."""

    opens: np.ndarray
    closes: np.ndarray

    def pick(self, indexer: np.ndarray) -> Elements:
        return Elements(self.opens[indexer], self.closes[indexer])

    def inside(self, parents: Elements) -> tuple[Elements, np.ndarray]:
        """Return the elements nested in each parent, flattened, and the start offset of each parent's list."""
        indices, offsets = _flatten_ranges(
            self.opens.searchsorted(parents.opens + 1),
            self.opens.searchsorted(parents.closes),
        )
        return self.pick(indices), offsets

    def nth_inside(self, parents: Elements, n: int = 0) -> Elements:
        """Return the ``n``-th (zero-based) of these elements nested in each parent."""
        opens = np.append(self.opens, 0)
        closes = np.append(self.closes, 0)
        indices = np.minimum(
            self.opens.searchsorted(parents.opens + 1) + n, len(self.opens)
        )
        found = opens[indices] < parents.closes
        return Elements(opens[indices] * found, closes[indices] * found)


class Markup:
    """A batch of HTML documents, tokenized into tags and the text following each tag."""

    def __init__(self, documents: pa.Array):
        self._tags, self._tag_codes, self._texts, self._text_codes, offsets = _tokenize(
            documents
        )
        self._closing = np.array([tag.startswith("/") for tag in self._tags])
        self._names = np.array(
            [_NAME.match(tag.removeprefix("/"))[0].lower() for tag in self._tags],
            object,
        )
        self._elements: dict[str, Elements] = {}
        self.documents = Elements(offsets[:-1], offsets[1:])

    def elements(self, name: str) -> Elements:
        """Return all elements with the given tag name, in document order."""
        if name not in self._elements:
            self._elements[name] = self._pair_tags(name)
        return self._elements[name]

    def tags_with(self, attribute: str) -> np.ndarray:
        """Return the indices of all opening tags that have the attribute."""
        has_attribute = np.array(
            [
                tag[:1].isalpha() and _get_attribute(tag, attribute) is not None
                for tag in self._tags
            ]
        )
        return np.flatnonzero(has_attribute.take(self._tag_codes))

    def document_of(self, tag_indices: np.ndarray) -> np.ndarray:
        """Return the index of each tag's document within the batch."""
        return self.documents.closes.searchsorted(tag_indices)

    def text(self, elements: Elements) -> pa.Array:
        """Return the text content of each element, including its descendants."""
        tag_indices, offsets = _flatten_ranges(elements.opens, elements.closes)
        text_nodes = self._texts.take(self._text_codes.take(tag_indices))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, text_nodes, mask=pa.array(elements.closes == 0)
            ),
            "",
        )

    def first_text(self, elements: Elements) -> pa.Array:
        """Return each element's first child if it is a text node, otherwise null."""
        texts = pc.if_else(pc.equal(self._texts, ""), None, self._texts)
        return texts.take(self._text_codes.take(elements.opens))

    def attribute(self, tag_indices: np.ndarray, name: str) -> pa.Array:
        """Return the decoded attribute value for each opening tag, or null if it is absent."""
        codes = pa.array(self._tag_codes.take(tag_indices)).dictionary_encode()
        values = [
            _get_attribute(self._tags[code], name)
            for code in codes.dictionary.to_pylist()
        ]
        return pa.array(values, pa.string()).take(codes.indices)

    def _pair_tags(self, name: str) -> Elements:
        """Match each opening tag to the next tag with the same name and nesting depth."""
        tag_indices = np.flatnonzero((self._names == name).take(self._tag_codes))
        is_closing = self._closing.take(self._tag_codes.take(tag_indices))
        depth = np.cumsum(1 - 2 * is_closing) + is_closing
        depth_order = np.argsort(depth, kind="stable")
        current_idx = depth_order[:-1]
        next_idx = depth_order[1:]
        batch_end = self.documents.closes[-1]
        matches = np.full(len(tag_indices), batch_end)
        matches[current_idx] = np.where(
            depth[current_idx] == depth[next_idx], tag_indices[next_idx], batch_end
        )
        opens = tag_indices[~is_closing]
        closes = np.minimum(
            matches[~is_closing], self.documents.closes[self.document_of(opens)]
        )
        if name == "a":
            # Anchors cannot nest, and emails often leave them unclosed.
            closes = np.minimum(closes, np.append(opens, batch_end)[1:])
        return Elements(opens, closes)


class _Tokens(NamedTuple):
    """Tag n is ``tags[tag_codes[n]]``, followed by ``texts[text_codes[n]]``; ``edges`` holds the document offsets."""

    tags: list[str]
    tag_codes: np.ndarray
    texts: pa.Array
    text_codes: np.ndarray
    edges: np.ndarray


def _tokenize(documents: pa.Array) -> _Tokens:
    """Split documents into fragments on ``<``, then split each fragment into tag and text on its first ``>``.

    Templated pages repeat nearly all of their fragments, so these are dictionary-encoded and Python processes only
    the distinct values. A synthetic root tag is prepended to each document.
    """
    sources = pc.binary_join_element_wise(
        "document>", documents.cast(pa.string()).fill_null(""), ""
    )
    fragments = pc.split_pattern(sources, "<")
    encoded = fragments.values.dictionary_encode()
    offsets = fragments.offsets.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.intp)

    tag_text_pairs = pc.split_pattern(encoded.dictionary, ">", max_splits=1)
    tags = pc.list_element(tag_text_pairs, 0).dictionary_encode()
    texts = pc.list_slice(tag_text_pairs, 1, 2, return_fixed_size_list=True).values
    tag_codes = tags.indices.to_numpy().astype(np.intp)
    tokens = _Tokens(
        tags.dictionary.to_pylist(),
        tag_codes.take(codes),
        _decode_entities(texts),
        codes,
        offsets,
    )

    is_complete = np.array([_is_complete_tag(tag) for tag in tokens.tags]).take(
        tag_codes
    ) & np.asarray(texts.is_valid())
    return _retokenize_ambiguous(
        tokens, fragments.values, np.flatnonzero(~is_complete.take(codes))
    )


def _retokenize_ambiguous(
    tokens: _Tokens, fragments: pa.Array, ambiguous_indices: np.ndarray
) -> _Tokens:
    """Retokenize in context the few fragments whose angle brackets may not delimit a tag (comments, scripts, etc.)."""
    tags, tag_codes, texts, text_codes, offsets = tokens
    keep = np.ones(len(fragments), bool)
    extra_texts = []
    for idx in ambiguous_indices.tolist():
        if not keep[idx]:
            continue
        if not _TOKEN.match(fragments[idx].as_py()):
            # A literal "<" is part of the preceding tag's text.
            idx -= 1
        token = _read_token(
            fragments[idx : offsets[offsets.searchsorted(idx, side="right")]]
        )
        keep[idx + 1 : idx + 1 + token[0].count("<")] = False
        tag_codes[idx], text_codes[idx] = len(tags), len(texts) + len(extra_texts)
        tags.append(token["tag"] if token["closed"] else "")
        is_raw_text = (token["text_only"] or "").lower() in ("script", "style")
        extra_texts.append(
            token["text"] if is_raw_text else html.unescape(token["text"])
        )

    texts = pa.concat_arrays([texts, pa.array(extra_texts, pa.string())])
    return _Tokens(
        tags,
        tag_codes[keep],
        texts,
        text_codes[keep],
        offsets - np.flatnonzero(~keep).searchsorted(offsets),
    )


def _decode_entities(texts: pa.Array) -> pa.Array:
    has_ampersand = pc.match_substring(texts, "&").fill_null(False)
    decoded = pa.array(
        [html.unescape(text) for text in texts.filter(has_ampersand).to_pylist()],
        pa.string(),
    )
    return pc.replace_with_mask(texts, has_ampersand, decoded).fill_null("")


def _flatten_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate half-open integer ranges, returning the values and each range's start offset."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    return (
        np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1]),
        offsets,
    )


def _is_complete_tag(tag: str) -> bool:
    """Return whether the text between a ``<`` and the next ``>`` is a complete ordinary tag."""
    token = _TOKEN.match(f"{tag}>")
    return bool(token and token["closed"] and not token["text_only"])


def _read_token(fragments: pa.Array) -> re.Match:
    """Match the token at the start of ``fragments``, extending the lookahead only as needed."""
    lookahead = 8
    while True:
        source = "<".join(fragments[:lookahead].to_pylist())
        token = _TOKEN.match(source)
        if token.end() < len(source) or lookahead >= len(fragments):
            return token
        lookahead *= 8


def _get_attribute(tag: str, name: str) -> str | None:
    for key, *value_groups in _ATTRIBUTE.findall(tag)[1:]:
        if key.lower() == name:
            return _ENTITY.sub(_decode_in_attribute, "".join(value_groups))
    return None


def _decode_in_attribute(entity: re.Match) -> str:
    """Decode an entity in an attribute value. Names must match exactly, so ``&copy=1`` in a URL is preserved."""
    raw, name = entity[0], entity[1]
    return (
        html.unescape(raw)
        if name.startswith("#")
        else html.entities.html5.get(name, raw)
    )
