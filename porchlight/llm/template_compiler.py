"""Compile chat templates by folding constants and converting the remaining AST into Python closures.

Templates are sandboxed. They can index the dictionaries and lists they are given, loop over lists, and use the
functions listed here. They cannot access attributes or call anything else, and no Python source is generated or run.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, is_dataclass

from porchlight.llm.template_syntax import (
    Apply,
    Assign,
    Body,
    Conditional,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Name,
    Print,
    Statement,
    TemplateError,
    parse,
)


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    """Return ``container[key]`` for a dictionary, list or string, or None if there is no such item."""
    if isinstance(container, dict):
        return container.get(key)
    if (
        isinstance(container, list | str)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    ):
        return container[key]
    return None


_OPERATORS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: divmod(left, right)[1],
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda item, container: item in (container or ()),
    "not": operator.not_,
    "[]": _get_item,
    "list": lambda *items: list(items),
}
_FILTERS = {
    "default": lambda value, fallback: fallback if value is None else value,
    "length": lambda value: len(value or ()),
    "lower": lambda value: _to_text(value).lower(),
    "upper": lambda value: _to_text(value).upper(),
    "title": lambda value: _to_text(value).title(),
    "trim": lambda value: _to_text(value).strip(),
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
}


@dataclass
class _Output:
    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


class Template:
    """A compiled template. ``constants`` are bound at compile time, and custom ``filters`` must be pure functions."""

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        self._constants = dict(constants or {})
        self._functions = _OPERATORS | {
            f"|{name}": func for name, func in {**_FILTERS, **(filters or {})}.items()
        }
        self.tree = self._fold_body(parse(source))
        self._run = self._compile_body(self.tree)

    def render(self, **variables: object) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the (start, stop) code point offsets of each generation block.

        Undefined variables render as empty strings.
        """
        output = _Output()
        self._run(variables, output)
        return "".join(output.parts), output.spans

    def _fold_body(self, body: Body) -> Body:
        folded = []
        for statement in (
            part for original in body for part in self._fold_statement(original)
        ):
            match folded[-1:], statement:
                case [Print(Constant(first))], Print(Constant(second)):
                    folded[-1] = Print(Constant(_to_text(first) + _to_text(second)))
                case _:
                    folded.append(statement)
        return tuple(folded)

    def _fold_statement(self, statement: Statement) -> Iterator[Statement]:
        match statement:
            case Assign(name, _) | For(name, _, _) if name in self._constants:
                raise TemplateError(f"{name} is a constant")
            case Print(Apply("~", operands)):
                yield from self._fold_body(tuple(map(Print, operands)))
            case Print(value):
                yield Print(self._fold(value))
            case Assign(name, value):
                yield Assign(name, self._fold(value))
            case For(name, items, body):
                yield For(name, self._fold(items), self._fold_body(body))
            case Generation(body):
                yield Generation(self._fold_body(body))
            case If(test, then, otherwise):
                test = self._fold(test)
                if isinstance(test, Constant):
                    yield from self._fold_body(then if test.value else otherwise)
                else:
                    yield If(test, self._fold_body(then), self._fold_body(otherwise))

    def _fold(self, expression: Expression | None) -> Expression | None:
        match expression:
            case Name(name) if name in self._constants:
                return Constant(self._constants[name])
            case Apply(function, _) if function not in self._functions:
                raise TemplateError(f"there is no filter {function[1:]}")
            case Apply(function, operands):
                operands = tuple(map(self._fold, operands))
                if all(isinstance(operand, Constant) for operand in operands):
                    return Constant(
                        self._functions[function](
                            *(operand.value for operand in operands)
                        )
                    )
                return Apply(function, operands)
            case Conditional(test, then, otherwise):
                test = self._fold(test)
                if isinstance(test, Constant):
                    return self._fold(then if test.value else otherwise) or test
                return Conditional(test, self._fold(then), self._fold(otherwise))
        return expression

    def _compile_body(self, body: Body) -> Callable[[dict, _Output], None]:
        steps = [self._compile_statement(statement) for statement in body]

        def run_steps(scope: dict, output: _Output) -> None:
            for step in steps:
                step(scope, output)

        return run_steps

    def _compile_statement(
        self, statement: Statement
    ) -> Callable[[dict, _Output], None]:
        match statement:
            case Print(value):
                return _compile_print(self._compile(value))
            case Assign(name, value):
                evaluate = self._compile(value)
                return lambda scope, _: scope.update({name: evaluate(scope)})
            case If(test, then, otherwise):
                predicate, run_then, run_otherwise = self._compile(test), *map(
                    self._compile_body, (then, otherwise)
                )
                return lambda scope, output: (
                    run_then if predicate(scope) else run_otherwise
                )(scope, output)
            case For(name, items, body):
                return _compile_loop(
                    name, self._compile(items), self._compile_body(body)
                )
            case Generation(body):
                return _compile_generation(self._compile_body(body))

    def _compile(self, expression: Expression) -> Callable[[dict], object]:
        match expression:
            case Constant(value):
                return lambda _: value
            case Name(name):
                return lambda scope: scope.get(name)
            case Apply(function, operands):
                func = self._functions[function]
                evaluators = list(map(self._compile, operands))
                return lambda scope: func(*[evaluate(scope) for evaluate in evaluators])
            case Conditional(test, then, otherwise):
                return _compile_conditional(
                    *(part and self._compile(part) for part in (test, then, otherwise))
                )


class PartTemplate(Template):
    """A template that renders a long list, named by ``subject``, in parts that concatenate to the full text.

    The first part emits everything before the loop over the list, and the last part emits everything after it. Apart
    from that loop, the template may only access the list's length and its items 0 and -1. Any other use would need the
    whole list and is rejected. ``wanted`` records which of ``length``, ``first`` and ``last`` the template uses.
    """

    def __init__(
        self,
        source: str,
        subject: str,
        constants: Mapping[str, object],
        filters: Mapping[str, Callable],
    ):
        self._subject, self.wanted = Name(subject), set()
        super().__init__(source, constants, filters)
        nodes = list(_walk(self.tree))
        loop_indices = [
            i
            for i, node in enumerate(self.tree)
            if isinstance(node, For) and node.items == self._subject
        ]
        is_reassigned = any(
            isinstance(node, Assign | For) and node.name == subject for node in nodes
        )
        if is_reassigned or len(loop_indices) != 1 or nodes.count(self._subject) != 1:
            raise TemplateError(
                f"to be rendered in parts, a template needs one outermost loop over {subject}, "
                f"and may otherwise use only {subject} | length, {subject}[0] and {subject}[-1]"
            )
        before, (loop, *after) = (
            self.tree[: loop_indices[0]],
            self.tree[loop_indices[0] :],
        )
        self._item_name = loop.name
        self._before, self._each, self._after = map(
            self._compile_body, (before, loop.body, after)
        )

    def render_part(
        self, items: list, start: int, length: int, **boundary_items: object
    ) -> tuple[str, list[tuple[int, int]]]:
        """Like ``render``, but for the slice ``items`` that begins at index ``start`` of the list.

        ``length`` is the length of the full list, and ``boundary_items`` holds its ``first`` and ``last`` items.
        """
        output = _Output()
        scope = {
            f"{property_name} of list": value
            for property_name, value in {"length": length, **boundary_items}.items()
        }
        self._before(scope, _Output() if start else output)
        for index, item in enumerate(items, start):
            self._each(
                {
                    **scope,
                    self._item_name: item,
                    "loop": _loop_variables(index, length),
                },
                output,
            )
        if start + len(items) == length:
            self._after(scope, output)
        return "".join(output.parts), output.spans

    def _fold(self, expression: Expression | None) -> Expression | None:
        match folded := super()._fold(expression):
            case Apply("|length", (self._subject,)):
                property_name = "length"
            case Apply("[]", (self._subject, Constant(0 | -1 as index))):
                property_name = "last" if index else "first"
            case _:
                return folded
        self.wanted.add(property_name)
        # Template identifiers cannot contain spaces, so this name cannot collide with one.
        return Name(f"{property_name} of list")


def _walk(node: object) -> Iterator[object]:
    """Yield a node and all of its descendants in pre-order."""
    yield node
    for child in (
        vars(node).values()
        if is_dataclass(node)
        else node if isinstance(node, tuple) else ()
    ):
        yield from _walk(child)


def _loop_variables(index: int, length: int) -> dict[str, object]:
    return {
        "index0": index,
        "index": index + 1,
        "first": index == 0,
        "last": index == length - 1,
    }


def _compile_print(evaluate: Callable) -> Callable[[dict, _Output], None]:
    def print_value(scope: dict, output: _Output) -> None:
        text = _to_text(evaluate(scope))
        output.parts.append(text)
        output.length += len(text)

    return print_value


def _compile_conditional(
    test: Callable, then: Callable | None, otherwise: Callable | None
) -> Callable[[dict], object]:
    def evaluate_conditional(scope: dict) -> object:
        value = test(scope)
        branch = then if value else otherwise
        return branch(scope) if branch else value

    return evaluate_conditional


def _compile_loop(
    name: str, evaluate: Callable, run_body: Callable
) -> Callable[[dict, _Output], None]:
    """Compile a for loop. Each iteration gets its own scope, so assigned values cannot grow across iterations."""

    def run_loop(scope: dict, output: _Output) -> None:
        items = evaluate(scope) or ()
        for index, item in enumerate(items):
            run_body(
                {**scope, name: item, "loop": _loop_variables(index, len(items))},
                output,
            )

    return run_loop


def _compile_generation(run_body: Callable) -> Callable[[dict, _Output], None]:
    """Compile a generation block. It records its output span, replacing any nested spans."""

    def run_generation(scope: dict, output: _Output) -> None:
        start, n_spans = output.length, len(output.spans)
        run_body(scope, output)
        output.spans[n_spans:] = [(start, output.length)]

    return run_generation
