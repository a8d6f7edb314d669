"""Tests for the source divergence audit against DuckDB and pure-Python references. All text is synthetic."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from porchlight.llm import queries
from porchlight.llm.divergence import (
    SmoothingConfig,
    audit_sources,
    encode_block,
    split_terms,
)
from porchlight.plans.statements import duckdb_sql
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support.compare import assert_rows, assert_tuples, run_duckdb_query

SCHEMA = "lang string, source string, text string"


def plain_terms(text):
    return [
        term.encode().lower().decode()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_audit(rows, min_documents, top_terms):
    docs = [
        (lang or "", source or "", plain_terms(text)) for lang, source, text in rows
    ]
    for lang in {lang for lang, _, _ in docs}:
        lang_docs = [
            (source, terms) for doc_lang, source, terms in docs if doc_lang == lang
        ]
        vocab = [
            term
            for term, n in Counter(
                t for _, terms in lang_docs for t in set(terms)
            ).items()
            if n >= min_documents
        ]
        counts = {
            name: Counter(
                t for source, terms in lang_docs if source == name for t in terms
            )
            for name, _ in lang_docs
        }

        def smoothed_shares(term_counts):
            total = sum(term_counts[term] + 5 for term in vocab)
            return {
                term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocab
            }

        overall, by_source = smoothed_shares(sum(counts.values(), Counter())), {
            name: smoothed_shares(n) for name, n in counts.items()
        }
        for source, p in by_source.items():
            pairs = [
                (-sum(abs(p[t] - q[t]) for t in vocab), other)
                for other, q in by_source.items()
                if other != source
            ]
            terms = [
                (overall[t] - p[t], t)
                for t in vocab
                if counts[source][t] and p[t] > overall[t]
            ]
            for part, ranked in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ):
                yield from (
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(ranked, 1)
                )


def test_query_matches_duckdb(spark, sample_feed):
    result = queries.source_divergences(spark, sample_feed)
    assert result.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_rows(
        result, run_duckdb_query(duckdb_sql(queries.source_divergences), sample_feed)
    )


def test_edge_cases_match_reference_with_small_blocks(spark):
    rows = [
        *[
            ("en", f"site{n % 5}" if n % 3 else "hot", generate_text(n, 40))
            for n in range(60)
        ],
        *[
            (lang, source, text)
            for text in EDGE_CASE_TEXTS
            for lang, source in [("en", None), (None, ""), ("", "é"), ("", "𐀀")]
        ],
        *[
            ("en", "long", generate_text(1, 100_000)),
            ("en", "wordless", "12"),
            ("en", "twin", None),
        ]
        * 2,
        *[
            ("rare", "a", "once"),
            ("rare", "b", "only"),
            ("alone", "a", "word"),
            ("alone", "a", "word"),
        ],
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS term", "0 AS share")
    )
    result = audit_sources(
        docs, SmoothingConfig(min_documents=2), top_terms=7, block_cells=2000
    )
    assert_tuples(result, *reference_audit(rows, 2, 7))


def test_handles_input_without_rows_or_terms(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    result = audit_sources(
        spark.createDataFrame([("en", "a", None), ("en", "b", "")], SCHEMA)
    )
    assert_tuples(
        result, ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)
    )


def test_shares_are_exact_when_products_exceed_64_bits(spark):
    n, total = 3 * 10**17 - 6, 9 * 10**17 - 5
    counts = spark.createDataFrame(
        [(n, total, 1)], "n bigint, total bigint, n_terms bigint"
    )
    assert counts.select(SmoothingConfig().share("n", "total")).first()[
        0
    ] == 1 + 10**9 * (n + 5) // (total + 5)


def test_encode_block_reorders_terms_for_run_length_encoding():
    cells = [{"source": "a", "term": str(n), "share": 7} for n in range(0, 600, 2)]
    cells += [{"source": "b", "term": str(n), "share": 2 + n % 3} for n in range(600)]
    groups = [
        {"lang": "en", "source": source, "block": 0, "unseen_share": 1}
        for source in "abc"
    ]
    a, b, c = encode_block(
        pa.Table.from_pylist(cells), pa.Table.from_pylist(groups)
    ).to_pylist()
    assert (a["ends"], a["shares"]) == ([300, 600], [1, 7])
    assert (b["ends"], b["shares"]) == ([100, 200, 300, 400, 500, 600], [2, 3, 4] * 2)
    assert (c["ends"], c["shares"]) == ([600], [1])


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ@[`{ 1\x00\x7f\x80\xa0Éİ🙂"), min_size=1))
def test_split_terms_matches_regex_tokenizer(texts):
    words = split_terms(pa.array(texts))
    tokens = words.distinct.take(words.codes).to_pylist()
    assert [
        tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ] == [*map(plain_terms, texts)]
