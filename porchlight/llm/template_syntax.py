"""AST and parser for chat templates, a small subset of Jinja.

``{{ value }}`` prints, ``{# ... #}`` is a comment, and a ``-`` inside a tag delimiter strips the adjacent whitespace.
The statements are ``if``/``elif``/``else``, ``for name in list``, ``set name = value`` and ``generation``, which
marks the text to train on. Expressions support literals, lists, names, ``a.b``, ``a[b]``, ``a | filter(arguments)``,
``% + - ~``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if test else b``.
"""

from __future__ import annotations

import ast
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not support."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or a filter with its operands."""

    function: str
    operands: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """``then if test else otherwise``. A None branch evaluates to the test's value, as in ``and`` and ``or``."""

    test: Expression
    then: Expression | None
    otherwise: Expression | None


@dataclass(frozen=True)
class Print:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Body
    otherwise: Body


@dataclass(frozen=True)
class For:
    name: str
    items: Expression
    body: Body


@dataclass(frozen=True)
class Generation:
    body: Body


Expression = Constant | Name | Apply | Conditional
Statement = Print | Assign | If | For | Generation
Body = tuple[Statement, ...]

_STRING = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
_TAG_CONTENT = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(
    rf"(\{{\{{{_TAG_CONTENT}\}}\}}|\{{%{_TAG_CONTENT}%\}}|\{{#.*?#\}})", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S")
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("~",),
    ("+", "-"),
    ("%",),
)


def parse(source: str) -> Body:
    """Parse template source into an AST."""
    return _Parser(source).body_until()


def _tokens(source: str) -> Iterator[str | Print]:
    """Yield each tag's tokens, including its delimiters, and the literal text between tags as ``Print`` nodes."""
    parts = ["", *_TAG.split(source), ""]
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if unclosed_tag := re.search(r"\{[{%#]", text):
            raise TemplateError(
                f"a tag is not closed: {text[unclosed_tag.start():][:40]!r}"
            )
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        text = text.rstrip() if tag[2:3] == "-" else text
        if text:
            yield Print(Constant(text))
        if tag and not tag.startswith("{#"):
            yield from (
                tag[:2],
                *_TOKEN.findall(tag[2:-2].removeprefix("-").removesuffix("-")),
                tag[-2:],
            )


class _Parser:
    def __init__(self, source: str):
        self._tokens = deque(_tokens(source))

    def body_until(self, *end_tokens: str) -> Body:
        """Parse statements until a tag starts with one of ``end_tokens``, or to the end of input if none are given.

        The matching end token is not consumed.
        """
        body = []
        while self._tokens:
            token = self._tokens.popleft()
            if token == "{{":
                body.append(Print(self._expression_before("}}")))
            elif token != "{%":
                body.append(token)
            elif self._tokens[0] in end_tokens:
                return tuple(body)
            else:
                body.append(self._statement())
                self._expect("%}")
        if end_tokens:
            raise TemplateError(f"{end_tokens[-1]} is missing")
        return tuple(body)

    def _statement(self) -> Statement:
        match self._expect("if", "for", "set", "generation"):
            case "if":
                return self._branches()
            case "for":
                name = self._name()
                self._expect("in")
                return For(name, self._expression_before("%}"), self._block("endfor"))
            case "set":
                name = self._name()
                self._expect("=")
                return Assign(name, self._expression())
            case _:
                self._expect("%}")
                return Generation(self._block("endgeneration"))

    def _branches(self) -> If:
        test = self._expression_before("%}")
        then = self.body_until("elif", "else", "endif")
        match self._tokens.popleft():
            case "elif":
                return If(test, then, (self._branches(),))
            case "else":
                self._expect("%}")
                return If(test, then, self._block("endif"))
            case _:
                return If(test, then, ())

    def _block(self, end_token: str) -> Body:
        body = self.body_until(end_token)
        self._expect(end_token)
        return body

    def _expression_before(self, end_token: str) -> Expression:
        value = self._expression()
        self._expect(end_token)
        return value

    def _expression(self) -> Expression:
        value = self._disjunction()
        if not self._accept("if"):
            return value
        test = self._disjunction()
        return Conditional(
            test, value, self._expression() if self._accept("else") else Constant(None)
        )

    def _disjunction(self) -> Expression:
        value = self._conjunction()
        return (
            Conditional(value, None, self._disjunction())
            if self._accept("or")
            else value
        )

    def _conjunction(self) -> Expression:
        value = self._negation()
        return (
            Conditional(value, self._conjunction(), None)
            if self._accept("and")
            else value
        )

    def _negation(self) -> Expression:
        return (
            Apply("not", (self._negation(),))
            if self._accept("not")
            else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._suffixed()
        value = self._binary(level + 1)
        while operator := self._accept(*_PRECEDENCE_LEVELS[level]):
            value = Apply(operator, (value, self._binary(level + 1)))
        return value

    def _suffixed(self) -> Expression:
        value = self._atom()
        while suffix := self._accept(".", "[", "|"):
            if suffix == "|":
                value = Apply(
                    f"|{self._name()}",
                    (value, *(self._items(")") if self._accept("(") else ())),
                )
            else:
                value = Apply(
                    "[]",
                    (
                        value,
                        (
                            Constant(self._name())
                            if suffix == "."
                            else self._expression_before("]")
                        ),
                    ),
                )
        return value

    def _atom(self) -> Expression:
        if self._accept("("):
            return self._expression_before(")")
        if self._accept("["):
            return Apply("list", self._items("]"))
        if self._accept("-"):
            return Apply("-", (Constant(0), self._suffixed()))
        if self._tokens[0].isdecimal():
            return Constant(int(self._tokens.popleft()))
        if re.fullmatch(_STRING, self._tokens[0]):
            return Constant(ast.literal_eval(self._tokens.popleft()))
        name = self._name()
        return Constant(_LITERALS[name]) if name in _LITERALS else Name(name)

    def _items(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self._accept(end_token):
            if items:
                self._expect(",")
            items.append(self._expression())
        return tuple(items)

    def _name(self) -> str:
        if not self._tokens[0].isidentifier():
            raise TemplateError(f"expected a name, found {self._tokens[0]}")
        return self._tokens.popleft()

    def _accept(self, *expected: str) -> str | None:
        return self._tokens.popleft() if self._tokens[0] in expected else None

    def _expect(self, *expected: str) -> str:
        if self._tokens[0] not in expected:
            raise TemplateError(
                f"expected {' or '.join(expected)}, found {self._tokens[0]}"
            )
        return self._tokens.popleft()
