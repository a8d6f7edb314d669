"""Test tag matching against the standard library's HTML parser."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from porchlight.operators.markup import Markup
from tests.support.plain_html import parse

NAMES = ["span", "table", "td", "div", "tdx"]
LEAVES = [
    *[
        "text",
        " ",
        "\n\t",
        "é",
        "&amp;",
        "&nbsp;",
        "&#x41;",
        "&amp;lt;",
        "a > b",
        "1 < 2 ",
        '"',
        "it's",
        "<br>",
    ],
    *[
        "<!-- <td> > -->",
        "<!-- it's -->",
        "<script>if (a<b) '<td>&amp;<!--'</script>",
        "<style></style>",
    ],
]
ATTRIBUTES = [
    *["", ' id="a"', " ID=b", " id='c>d'", " id", "\nid=h id=i"],
    *[' title="<td> id=e" id = "&lt;f"', ' data-id="g"'],
]


def element(name, attributes, children, shout):
    tag = name.upper() if shout else name
    return f"<{tag}{attributes}>{''.join(children)}</{name}>"


FRAGMENTS = st.recursive(
    st.sampled_from(LEAVES),
    lambda inner: st.builds(
        element,
        st.sampled_from(NAMES),
        st.sampled_from(ATTRIBUTES),
        st.lists(inner),
        st.booleans(),
    ),
    max_leaves=25,
)
BATCHES = st.lists(
    st.none() | st.lists(FRAGMENTS, max_size=4).map("".join), min_size=1, max_size=4
)


@given(BATCHES)
@settings(max_examples=300, deadline=None, database=None)
def test_elements_match_reference_parser(documents):
    markup = Markup(pa.array(documents, pa.string()))
    for name in NAMES:
        elements = markup.elements(name)
        expected = [
            (n, node)
            for n, document in enumerate(documents)
            for node in parse(document).all(name)
        ]
        assert markup.document_of(elements.opens).tolist() == [n for n, _ in expected]
        assert markup.text(elements).to_pylist() == [node.text for _, node in expected]
        assert markup.first_text(elements).to_pylist() == [
            node.first_text for _, node in expected
        ]
        assert markup.attribute(elements.opens, "id").to_pylist() == [
            node.attributes.get("id") for _, node in expected
        ]


MALFORMED_FRAGMENTS = [
    "<",
    ">",
    "</",
    "<td",
    "<td>",
    "</td>",
    "<!--",
    "-->",
    "<script>",
    "</script",
    '="',
    "='",
    "&",
    "x",
    " ",
]


@given(st.lists(st.sampled_from(MALFORMED_FRAGMENTS)).map("".join))
@settings(max_examples=500, deadline=None, database=None)
def test_malformed_document_does_not_affect_rest_of_batch(malformed_html):
    markup = Markup(pa.array(["<td>first</td>", malformed_html, "<td>last</td>"]))
    cells = markup.elements("td").nth_inside(markup.documents)
    assert markup.text(cells).to_pylist()[::2] == ["first", "last"]


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<a>one<a>two</a>three", ["one", "two"]),
        ("</a><a>open to the end", ["open to the end"]),
        ("<a href='", []),
    ],
)
def test_unclosed_anchors(html, texts):
    markup = Markup(pa.array([html]))
    assert markup.text(markup.elements("a")).to_pylist() == texts


def test_query_parameters_are_not_decoded_as_entities():
    markup = Markup(pa.array(['<a href="?a=1&copy=2&amp;region=3&notify&#38;b">']))
    assert markup.attribute(markup.elements("a").opens, "href").to_pylist() == [
        "?a=1&copy=2&region=3&notify&b"
    ]
