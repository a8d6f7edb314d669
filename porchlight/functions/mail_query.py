"""Parse mailbox search queries into Spark filter conditions on messages.

==================  ===============================================================================
``label:X``         ``label_ids`` contains an exact match for X
``from:X``          ``sender`` contains X, ignoring ASCII case
``after:2024/5/1``  ``received_at`` is on or after that UTC date; ``before:`` matches earlier dates
==================  ===============================================================================

Use double quotes for values that contain spaces or parentheses. Operators, from highest to lowest precedence, are ``-``
(NOT), ``OR`` and whitespace (implicit AND). Parentheses override precedence. A term on a null field evaluates to false,
so its negation is true.
"""

from __future__ import annotations

import operator
import re
import string
from collections import deque
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, lit, translate

from porchlight.functions.dates import utc_midnight

_TOKEN = re.compile(r'[()]|-\s?|(?:[^\s()"]|"[^"]*"?)+')
_TERM = re.compile(r'(\w+):(?:"([^"]*)"|([^"]+))')


class MailQueryError(ValueError):
    """Raised when a query cannot be parsed. The message gives the cause and position of the error."""


def parse_mail_query(query: str) -> Column:
    """Parse a query into a boolean column that is never null. An empty query matches every message.

    Only ``from:`` needs a decoded message, so Spark applies the other terms first and pushes date filters to the scan.
    """
    parser = _QueryParser(query)
    try:
        condition = lit(True) if parser.at_end() else parser.all_of()
    except RecursionError:
        raise parser.error("the parentheses are nested too deeply") from None
    if not parser.at_end():
        raise parser.error("this parenthesis closes nothing")
    return condition


class _QueryParser:
    """Recursive descent parser with one method per precedence level."""

    def __init__(self, query: str):
        self._query = query
        self._tokens = deque(
            [
                *((token[0], token.start()) for token in _TOKEN.finditer(query)),
                ("", len(query)),
            ]
        )

    def at_end(self) -> bool:
        return not self._next()

    def error(self, reason: str) -> MailQueryError:
        position = "the end" if self.at_end() else f"character {self._tokens[0][1] + 1}"
        return MailQueryError(f"{reason}, at {position} of {self._query!r}")

    def all_of(self) -> Column:
        conditions = [self._any_of()]
        while self._next() not in ("", ")"):
            conditions.append(self._any_of())
        return _combine_conditions(operator.and_, conditions)

    def _any_of(self) -> Column:
        conditions = [self._signed()]
        while self._take("OR"):
            conditions.append(self._signed())
        return _combine_conditions(operator.or_, conditions)

    def _signed(self) -> Column:
        negated = False
        while self._take("-"):
            negated = not negated
        condition = self._group() if self._take("(") else self._term()
        return ~condition if negated else condition

    def _group(self) -> Column:
        condition = self.all_of()
        if not self._take(")"):
            raise self.error("a closing parenthesis is missing")
        return condition

    def _term(self) -> Column:
        text = self._next()
        if text.strip() in ("", ")", "OR", "-"):
            raise self.error("a term is missing")
        if text.count('"') % 2:
            raise self.error("a closing quote is missing")
        if text.partition(":")[0] not in _TERM_PREDICATES:
            raise self.error(
                f"unknown term {text!r}; use {', '.join(f'{name}:' for name in _TERM_PREDICATES)}"
            )
        if not (term := _TERM.fullmatch(text)):
            raise self.error(f"{text!r} needs one value after its colon")
        try:
            condition = _TERM_PREDICATES[term[1]](term[term.lastindex])
        except ValueError:
            raise self.error(f"{text!r} needs a date as year/month/day") from None
        self._tokens.popleft()
        return condition

    def _next(self) -> str:
        return self._tokens[0][0]

    def _take(self, token: str) -> bool:
        return self._next() == token and bool(self._tokens.popleft())


def _combine_conditions(
    op: Callable[[Column, Column], Column], conditions: Sequence[Column]
) -> Column:
    """Combine conditions into a balanced tree, because a chain of a thousand terms would overflow Spark's stack."""
    mid = len(conditions) // 2
    return (
        op(
            _combine_conditions(op, conditions[:mid]),
            _combine_conditions(op, conditions[mid:]),
        )
        if mid
        else conditions[0]
    )


def _has_label(label: str) -> Column:
    return array_contains("label_ids", label).eqNullSafe(True)


def _matches_sender(text: str) -> Column:
    case_mapping = string.ascii_uppercase, string.ascii_lowercase
    sender, search_text = (
        translate(column, *case_mapping) for column in ("sender", lit(text))
    )
    return sender.contains(search_text).eqNullSafe(True)


def _matches_received_date(
    compare: Callable[[Column, Column], Column], date_str: str
) -> Column:
    midnight = utc_midnight(
        lit(datetime.strptime(date_str, "%Y/%m/%d").date().isoformat()).cast("date")
    )
    return col("received_at").isNotNull() & compare(col("received_at"), midnight)


_TERM_PREDICATES: dict[str, Callable[[str], Column]] = {
    "label": _has_label,
    "from": _matches_sender,
    "after": lambda date_str: _matches_received_date(operator.ge, date_str),
    "before": lambda date_str: _matches_received_date(operator.lt, date_str),
}
