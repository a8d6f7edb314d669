"""Tests for mailbox queries against a pure-Python reference evaluator. Senders and labels are synthetic."""

import re
from datetime import UTC, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from porchlight.functions.mail_query import MailQueryError, parse_mail_query
from porchlight.plans.mail import queries
from porchlight.plans.mail.search import export_query_matches, matching_messages
from porchlight.sources.tables import RAW_MESSAGES
from tests.support import plain_mail
from tests.support.builders import make_dataframe, make_mail_bytes, make_raw_message
from tests.support.compare import assert_rows, assert_tuples, get_executed_plan
from tests.support.plain_history import group_rows

MAY_1 = datetime(2024, 5, 1, tzinfo=UTC)
MAY_6 = datetime(2024, 5, 6, tzinfo=UTC)


def has_label(message, label):
    return label in (message["label_ids"] or [])


def is_from(message, text):
    return (
        message["sender"] is not None
        and text.encode().lower() in message["sender"].encode().lower()
    )


def test_saved_queries(spark, feed):
    predicates = [
        lambda m: True,
        lambda m: has_label(m, "UNREAD")
        and is_from(m, "agent@realty.example")
        and m["received_at"] >= MAY_1,
        lambda m: m["received_at"] < MAY_6
        and (has_label(m, "IMPORTANT") or not has_label(m, "INBOX")),
        lambda m: not (is_from(m, "listing desk") or has_label(m, "UNREAD")),
    ]
    expected = [
        {**message, "query_no": query_no, "seq": seq}
        for query_no, predicate in enumerate(predicates, 1)
        for matches in group_rows(
            filter(predicate, plain_mail.messages(feed).values()),
            lambda m: m["mailbox"],
        ).values()
        for seq, message in enumerate(
            sorted(matches, key=lambda m: (MAY_1 - m["received_at"], m["id"]))
        )
    ]
    assert_rows(queries.mailbox_query_search(spark, feed), expected)


MESSAGES = [
    {"label_ids": labels, "sender": sender, "received_at": received_at}
    for labels, sender, received_at in product(
        [None, [], ["A", None], ["a", "OR", "x (y)"]],
        [None, "", "Ann-É <a.b@c>", "ann-é <axb@c>"],
        [None, datetime(2024, 4, 30, 23, 59, 59, 999999, UTC), MAY_1],
    )
]
TERM_PREDICATES = {
    "label:A": lambda m: has_label(m, "A"),
    "label:OR": lambda m: has_label(m, "OR"),
    'label:"x (y)"': lambda m: has_label(m, "x (y)"),
    "from:A.B": lambda m: is_from(m, "a.b"),
    "from:ANN-É": lambda m: is_from(m, "ann-É"),
    'from:""': lambda m: is_from(m, ""),
    "after:2024/5/1": lambda m: m["received_at"] == MAY_1,
    "before:2024/05/01": lambda m: m["received_at"] not in (None, MAY_1),
}
QUERY_TREES = st.recursive(
    st.sampled_from(list(TERM_PREDICATES)),
    lambda tree: st.tuples(st.just("-"), tree)
    | st.tuples(st.sampled_from([" ", " OR "]), tree, tree),
    max_leaves=6,
)


def written(tree, parent_precedence=0):
    """Render a query tree as text, adding parentheses only where operator precedence requires them."""
    if tree in TERM_PREDICATES:
        return tree
    operator, *operands = tree
    precedence = [" ", " OR ", "-"].index(operator)
    text = "-" * (operator == "-") + operator.join(
        written(operand, precedence) for operand in operands
    )
    return f"({text})" if precedence < parent_precedence else text


def evaluate_query_tree(tree, message):
    if tree in TERM_PREDICATES:
        return TERM_PREDICATES[tree](message)
    operator, *operands = tree
    results = [evaluate_query_tree(operand, message) for operand in operands]
    return {"-": not results[0], " ": all(results), " OR ": any(results)}[operator]


@settings(deadline=None, max_examples=5, database=None)
@given(st.lists(QUERY_TREES, min_size=25, max_size=25))
def test_generated_queries_match_reference_evaluator(spark, trees):
    messages = spark.createDataFrame(
        MESSAGES, "label_ids array<string>, sender string, received_at timestamp"
    )
    actual = (
        messages.coalesce(1)
        .select([parse_mail_query(written(tree)).alias("match") for tree in trees])
        .collect()
    )
    assert [list(row) for row in actual] == [
        [evaluate_query_tree(tree, message) for tree in trees] for message in MESSAGES
    ]


@pytest.mark.parametrize(
    "query, fault",
    [
        ("subject:homes", "unknown term 'subject:homes'.*character 1 "),
        ("label:A or label:B", "unknown term 'or'.*character 9 "),
        ("label:", "needs one value"),
        ('from:a"b"', "needs one value"),
        ('from:"listing desk', "closing quote"),
        ("after:2023/02/29", "needs a date"),
        ("(label:A", "closing parenthesis is missing, at the end"),
        ("label:A)", "closes nothing"),
        *(
            (query, "a term is missing")
            for query in ("()", "OR label:A", "label:A OR", "- label:A", "label:A -")
        ),
        pytest.param("(" * 5000, "nested too deeply", id="deep"),
    ],
)
def test_malformed_query_raises_descriptive_error(spark, query, fault):
    with pytest.raises(MailQueryError, match=fault):
        parse_mail_query(query)


def test_date_filters_are_pushed_down_and_label_filters_precede_decoding(
    spark, odd_feed
):
    query = "from:desk after:2024/05/01 -label:SPAM"
    plan = get_executed_plan(
        matching_messages(spark.read.parquet(RAW_MESSAGES.path(odd_feed)), [query])
    )
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(received_at", plan)
    assert "array_contains" in plan.rpartition("unbase64")[2]
    assert "Arrow" not in plan


def test_counts_include_mailboxes_without_a_match(spark, tmp_path):
    messages = [
        make_raw_message("1", make_mail_bytes("Hello")),
        make_raw_message("1", b"", mailbox="bob", label_ids=None),
    ] * 2
    long_query = " OR ".join(f"label:{label}" for label in [*range(600), "UNREAD"])
    export_query_matches(
        make_dataframe(spark, RAW_MESSAGES, messages),
        [long_query, " \t"],
        f"{tmp_path}/all",
    )
    counts = spark.read.parquet(f"{tmp_path}/all/counts")
    assert_tuples(counts, (1, "ann", 1), (1, "bob", 0), (2, "ann", 1), (2, "bob", 1))
    bob_matches = export_query_matches(
        make_dataframe(spark, RAW_MESSAGES, messages),
        ["-from:agent"],
        f"{tmp_path}/one",
        "bob",
    )
    assert_tuples(bob_matches.drop("received_at"), (1, "bob", "1", 0, None))
