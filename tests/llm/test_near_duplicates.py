"""Tests for near-duplicate text classes against a brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex

from porchlight.llm import near_duplicates, queries
from porchlight.llm.near_duplicates import (
    MatchingConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from porchlight.llm.weighted_sampling import ConsistentWeightedSampler
from porchlight.llm.words import lower_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    values,
    with_conflicting_columns,
)
from tests.support.compare import read_table_rows


def reference_duplicate_classes(texts: list[str | None]) -> list[int]:
    """Return the minimum row index in each text's near-duplicate class."""
    texts = [text or "" for text in texts]
    shingles = {}
    for text in texts:
        words = (
            regex.sub(r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \g<0> ", text)
            .lower()
            .split()
        )
        shingles[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
    inverted_index = defaultdict(list)
    for text, counts in shingles.items():
        for shingle in counts:
            inverted_index[shingle].append(text)

    def tf_idf(shingle, count):
        idf = math.log(
            (1 + len(shingles)) / len(inverted_index[shingle]), 1 + len(shingles)
        )
        return (1 + math.log(count)) * (0.8 + 0.2 * idf)

    vectors = {
        text: Counter({key: tf_idf(key, n) for key, n in counts.items()})
        for text, counts in shingles.items()
    }
    classes = {text: texts.index(text) for text in shingles}
    for left, right in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        if (vectors[left] & vectors[right]).total() >= 0.8 * (
            vectors[left] | vectors[right]
        ).total():
            merged = (classes[left], classes[right])
            classes = {
                text: min(merged) if class_id in merged else class_id
                for text, class_id in classes.items()
            }
    return [classes[text] for text in texts]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_texts() -> list[str | None]:
    """Build a corpus with exact duplicates, edited variants, a chain of cumulative edits and pairs sharing boilerplate."""
    original = generate_text(1, 150)
    boilerplate = generate_text(2, 120)
    chain = [generate_text(3, 100)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 1))
    boilerplate_texts = [
        f"{boilerplate} {generate_text(100 + n, 6 + n)}" for n in range(20)
    ]
    texts = [
        *[original] * 60,
        *(apply_random_edits(original, n, 1 + n % 4) for n in range(40)),
        *chain,
        *boilerplate_texts,
        *(f"{text} more" for text in boilerplate_texts),
        *(generate_text(200 + n, 60) for n in range(300)),
        *["Two words", "two  WORDS", "two words more", "very " * 30, "very " * 32],
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_sample_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    sampler = ConsistentWeightedSampler(4000)
    elements = rng.integers(1 << 64, size=300, dtype=np.uint64)
    left, right = rng.uniform(0.5, 20, (2, 300))
    left[:40] = right[-40:] = 0
    matches = sampler.sample(elements[40:], left[40:]) == sampler.sample(
        elements[-41::-1], right[-41::-1]
    )
    assert matches.mean() == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.025
    )


def test_trims_trailing_space_regardless_of_adjacent_buffer_bytes(monkeypatch):
    monkeypatch.setattr(pc, "utf8_lower", lambda texts: texts)
    slice_before_invalid_byte = pa.array([b"one two ", b"\xff"]).view(pa.string())[:1]
    assert lower_words(slice_before_invalid_byte).distinct.to_pylist() == ["one", "two"]


def test_classes_match_brute_force_reference(spark):
    texts = make_near_duplicate_texts()
    assert values(
        near_duplicate_classes(documents(spark, texts)), "class_id"
    ) == reference_duplicate_classes(texts)


@pytest.mark.usefixtures("without_broadcasts")
def test_classes_match_reference_with_skewed_buckets_and_small_tiles(spark):
    texts = make_near_duplicate_texts()
    config = MatchingConfig(
        bands=10, samples_per_band=1, block_bytes=25_000, tile_texts=4
    )
    assert values(
        near_duplicate_classes(documents(spark, texts), config), "class_id"
    ) == reference_duplicate_classes(texts)


def test_single_edit_variants_form_one_class(spark):
    texts = [apply_random_edits(generate_text(1, 120), n, 1) for n in range(1000)] + [
        generate_text(n, 120) for n in range(2, 3002)
    ]
    assert values(near_duplicate_classes(documents(spark, texts)), "class_id") == [
        0
    ] * 1000 + list(range(1000, 4000))


def test_unsegmented_scripts_use_character_shingles(spark):
    chinese, other_chinese, thai = (
        "".join(map(chr, random.Random(seed).choices(code_points, k=2000)))
        for seed, code_points in enumerate(
            [range(0x4E00, 0x5200), range(0x4E00, 0x5200), range(0xE01, 0xE2F)]
        )
    )
    texts = [chinese, chinese[:-1] + "字", other_chinese, thai, thai[:900] + thai[903:]]
    assert values(near_duplicate_classes(documents(spark, texts)), "class_id") == [
        0,
        0,
        2,
        3,
        3,
    ]


def test_comparison_count_scales_linearly_with_shared_boilerplate(spark, monkeypatch):
    comparison_counts = Counter()
    for name in ("_compare_with_pivots", "_compare_in_tiles"):

        def count_comparisons(pairs, sketches, compare=getattr(near_duplicates, name)):
            comparison_counts[n_pairs] += pairs.count()
            return compare(pairs, sketches)

        monkeypatch.setattr(near_duplicates, name, count_comparisons)

    for n_pairs in (200, 400):
        originals = [
            f"{generate_text(1, 200)} {generate_text(10 + n, 40 + n % 20 if n else 15)}"
            for n in range(n_pairs)
        ]
        docs = documents(spark, [*originals, *(f"{text} again" for text in originals)])
        assert values(near_duplicate_classes(docs), "class_id") == [*range(n_pairs)] * 2
    assert comparison_counts[400] <= min(
        2.5 * comparison_counts[200], 800 * MatchingConfig().bands
    )


def test_deduplication_keeps_one_unmodified_row_per_class_with_null_ids_and_long_texts(
    spark,
):
    prefix = generate_text(5, 120_000)
    suffix = generate_text(6, 60_000)
    long_texts = [
        f"{prefix} {suffix}",
        f"{prefix} {suffix} The end.",
        f"{prefix} {generate_text(7, 60_000)}",
    ]
    texts = ["same", "same", "same", "other", "nameless", "nameless", *long_texts]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, 4, 4, 4, None, None, 9, 8, 7])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (4, "same"),
        (4, "other"),
        (None, "nameless"),
        (8, long_texts[1]),
        (7, long_texts[2]),
    ]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    assert values(near_duplicate_classes(documents(spark, texts)), "class_id") == [
        0
    ] * len(texts)


def test_query_matches_reference_on_sample_feed(spark, sample_feed):
    docs = sorted(
        read_table_rows(sample_feed, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        docs[index]["doc_id"]
        for index in reference_duplicate_classes([row["text"] for row in docs])
    ]
    assert values(queries.duplicate_classes(spark, sample_feed), "class_id") == expected
