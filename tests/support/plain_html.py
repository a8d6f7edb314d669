"""A minimal HTML element tree built with the standard library's parser."""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_ELEMENTS = {"br", "hr", "img", "input", "link", "meta"}


@dataclass
class Element:
    name: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    @property
    def first_text(self) -> str | None:
        return (
            self.children[0]
            if self.children and isinstance(self.children[0], str)
            else None
        )

    def all(self, name: str | None = None, **attributes: str) -> list[Element]:
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                if (
                    name in (None, child.name)
                    and attributes.items() <= child.attributes.items()
                ):
                    matches.append(child)
                matches += child.all(name, **attributes)
        return matches

    def first(self, name: str, **attributes: str) -> Element | None:
        return next(iter(self.all(name, **attributes)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("#document")]

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.handle_endtag("a")
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open[-1].children.append(element)
        if tag not in VOID_ELEMENTS:
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.name == tag for element in self.open):
            while self.open.pop().name != tag:
                pass

    def handle_data(self, data):
        siblings = self.open[-1].children
        siblings.append(
            siblings.pop() + data
            if siblings and isinstance(siblings[-1], str)
            else data
        )

    def handle_comment(self, data):
        self.open[-1].children.append(Element("#comment"))


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def get_title(document: Element) -> str | None:
    title = document.first("title")
    return title and " ".join(title.text.split())
