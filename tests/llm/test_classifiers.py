"""Tests for the language, quality and toxicity models: formulas, edge cases and holdout accuracy. Insults are synthetic."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from porchlight.llm import corpus, language, queries, tasks, toxicity
from porchlight.llm.language import fit_languages
from porchlight.llm.quality import STATISTIC_NAMES, document_statistics, fit_quality
from porchlight.llm.slot_sums import sum_over_shards
from porchlight.llm.toxicity import Ftrl, fit_toxicity
from porchlight.llm.words import lower_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    values,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows, read_table_rows


def holdout_confusion_counts(
    result, data_dir, table, label_col, prediction_col
) -> Counter:
    """Validate the result and count each (label, prediction) pair in the holdout set."""
    rows = {row["doc_id"]: row for row in collect_rows(result)}
    assert sorted(rows) == sorted(
        row["doc_id"] for row in read_table_rows(data_dir, "documents")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    holdout_rows = [
        row
        for row in read_table_rows(data_dir, table)
        if rows[row["doc_id"]]["held_out"]
    ]
    return Counter(
        (row[label_col], rows[row["doc_id"]][prediction_col]) for row in holdout_rows
    )


def test_word_counts_are_exact_across_slices_and_partial_aggregates(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_SLICE_BYTES", 500)
    monkeypatch.setattr(tasks, "_SLICES_PER_TOTAL", 3)
    rows = [
        ("ab"[n % 2], text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS[:6], *(generate_text(n, n) for n in range(90))]
        )
    ]
    counts = tasks.count_words(
        spark.createDataFrame(rows, "tag string, text string").coalesce(2), lower_words
    )
    expected = Counter(
        (tag, word) for tag, text in rows for word in (text or "").lower().split()
    )
    assert {(tag, word): n for tag, word, n in counts.collect()} == expected


def test_training_examples_exclude_holdout_labels(spark):
    docs = documents(
        spark, [str(n) for n in range(20)] + ["nameless"], [*range(20), None]
    )
    labels = spark.createDataFrame(
        [(n, n % 2 or None) for n in range(20)] * 2, "doc_id bigint, toxic int"
    )
    examples = corpus.training_examples(
        with_conflicting_columns(docs), "text", labels, "toxic"
    ).collect()
    assert sorted(examples) == sorted(
        (str(n), 1) for n in range(1, 20, 2) if zlib.crc32(b"%d" % n) % 5
    )


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [
        ("aa", "ab ab ab cd"),
        ("bb", "ab, XY!"),
        ("bb", "ab, XY!"),
        (None, "zz"),
        ("cc", None),
        ("dd", "123"),
    ]
    return fit_languages(
        with_conflicting_columns(
            spark.createDataFrame(rows, "lang string, text string")
        ),
        3,
        0.01,
    )


def test_language_prediction_backs_off_from_words_to_longest_known_ngrams(
    spark, two_languages
):
    unseen_prob = 0.001
    expected = {
        "AB": ("aa", 0.75 / (0.75 + 0.5)),
        "ab xy": ("bb", 0.25 / (0.25 + 0.75 * unseen_prob)),
        # Only the trigram " cd" is in the vocabulary; its relative frequency in "aa" is 1/8.
        "cdx": ("aa", 0.125 / (0.125 + unseen_prob)),
        # No trigram is in the vocabulary. The bigram "xy" has relative frequency 2/12.
        "qxyq": ("bb", (1 / 6) / (1 / 6 + unseen_prob)),
        "qyq": ("bb", 0.25 / (0.25 + unseen_prob)),
        "zz 漢字": ("aa", 0.5),
    }
    predictions = values(
        documents(spark, list(expected)), two_languages.predict("text")
    )
    assert predictions == [
        (lang, pytest.approx(score)) for lang, score in expected.values()
    ]


def test_language_prediction_returns_und_without_letters_and_does_not_truncate(
    spark, two_languages
):
    texts = [*EDGE_CASE_TEXTS[:5], "\u0301", "cd " * 400_000 + "xy " * 400_000]
    predictions = values(
        with_conflicting_columns(documents(spark, texts)), two_languages.predict("text")
    )
    assert predictions == [*[("und", 0.0)] * 6, ("bb", 1.0)]
    assert values(documents(spark, []), two_languages.predict("text")) == []


def test_ngram_counts_are_exact_across_long_word_windows(spark):
    letters = "".join(
        filter(str.isalpha, generate_text(1, 200, "th é ß 漢 \U00020000 an"))
    )
    words = [
        ("aa", letters[:length], length)
        for length in (1, 2, 30, 61, 62, 63, 64, 65, 66, 127, 128, 129, 400)
    ]
    expected = Counter({(0, word): n for _, word, n in words})
    for _, word, n in words:
        for order, padded in enumerate([word, *[f" {word} "] * 3], 1):
            for start in range(len(padded) - order + 1):
                expected[order, padded[start : start + order]] += n
    counts = language._count_features(
        spark.createDataFrame(words, "tag string, word string, n bigint"), 4
    )
    assert {
        (order, feature): n for _, order, feature, n in counts.collect()
    } == expected


def test_language_training_does_not_truncate_long_words(spark):
    rows = [("aa", "a" * 1_000_000 + "xy" * 50), ("bb", "漢字" * 200_000)]
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert values(
        documents(spark, ["yxyx", "字漢字"]), model.predict("text")["language"]
    ) == ["aa", "bb"]
    assert values(documents(spark, ["yxyx"]), model.predict("text")["score"])[0] > 0.9


def test_rejects_out_of_vocabulary_text_regardless_of_score(spark, two_languages):
    # "bb" has full word coverage, so 50% is required. P(no known word in n) is exp(-n / 2), below 1e-4 for n >= 19.
    expected = {
        "qyq " * 18: True,
        "qyq " * 19: False,
        "xy qyq " * 5000: True,
        "xy qyq qyq qyq " * 5000: False,
    }
    docs = with_conflicting_columns(documents(spark, list(expected)))
    assert values(docs, two_languages.predict("text")) == [("bb", 1.0)] * 4
    assert values(docs, two_languages.accepts("text", 0.5)) == list(expected.values())
    assert (
        values(
            documents(spark, [*EDGE_CASE_TEXTS[:5], "漢字"]),
            two_languages.accepts("text", 0.5),
        )
        == [False] * 6
    )
    assert values(documents(spark, []), two_languages.accepts("text", 0.5)) == []


def test_rejects_unseen_language_and_accepts_trained_languages(
    spark, large_sample_feed
):
    docs = corpus.DOCUMENTS.load(spark, large_sample_feed)
    model = fit_languages(docs.filter(~corpus.is_held_out()).filter("lang <> 'de'"))
    results = (
        docs.filter(corpus.is_held_out())
        .select("lang", model.accepts("text", 0.5))
        .collect()
    )
    assert np.mean([accepted for lang, accepted in results if lang != "de"]) >= 0.99
    assert np.mean([accepted for lang, accepted in results if lang == "de"]) <= 0.25


def test_language_is_undetermined_without_training_data(spark):
    model = fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert (
        values(documents(spark, ["word", None]), model.accepts("text", 0))
        == [False] * 2
    )
    assert (
        values(documents(spark, ["word", None]), model.predict("text"))
        == [("und", 0.0)] * 2
    )


def test_language_holdout_accuracy(spark, sample_feed):
    confusion = holdout_confusion_counts(
        queries.languages(spark, sample_feed),
        sample_feed,
        "documents",
        "lang",
        "lang_pred",
    )
    assert (
        sum(n for (label, prediction), n in confusion.items() if label == prediction)
        >= 0.99 * confusion.total()
    )


def test_document_statistics_match_hand_computed_values(spark):
    def arcsine_ratio(count, total):
        return math.asin(math.sqrt(count / total))

    docs = documents(spark, [None, "", "Go go go go,\n42 ## go go go"])
    null_stats, empty_stats, text_stats = values(docs, document_statistics("text"))
    assert null_stats == empty_stats == [0] * len(STATISTIC_NAMES)
    assert dict(zip(STATISTIC_NAMES, text_stats)) == pytest.approx(
        {
            "length": math.log(10),
            "word_length": math.log(1 + 19 / 9),
            "capitals": arcsine_ratio(1, 14),
            "digits": arcsine_ratio(2, 19),
            "symbols": arcsine_ratio(2, 19),
            "stops": arcsine_ratio(1, 19),
            "line_ends": arcsine_ratio(1, 10),
            "short_words": arcsine_ratio(9, 9),
            "letterless_words": arcsine_ratio(2, 9),
            "distinct_words": arcsine_ratio(4, 9),
            "doubled_words": arcsine_ratio(4, 9),
            "repeated_trigrams": arcsine_ratio(1, 9),
        }
    )


def test_quality_scores_match_regularized_qda_formula(spark):
    rng = np.random.default_rng(0)
    n_features = len(STATISTIC_NAMES)
    classes = [
        rng.normal(0.3, 1.5, (40, n_features)),
        rng.normal(0, 1, (70, n_features)),
    ]
    classes[1][1] = classes[1][0]
    rows = [
        (point.tolist(), label)
        for label, points in enumerate(classes)
        for point in points
    ]
    rows += [([9.0] * n_features, None), ([9.0] * n_features, 2)]
    examples = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], ["doc_id", "statistics", "label"]
    )
    scores = values(
        examples, fit_quality(examples, pooling=0.3, ridge=0.1).score("statistics")
    )

    pooled = sum(len(points) * np.cov(points.T, bias=True) for points in classes) / 110
    densities = []
    for points in classes:
        covariance = 0.9 * (
            0.7 * np.cov(points.T, bias=True) + 0.3 * pooled
        ) + 0.1 * np.diag(np.diag(pooled))
        centered = np.array([point for point, _ in rows]) - points.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            (len(points) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert scores == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize(
    "labels, expected",
    [([], 1 / 2), ([1, 1, None], 3 / 4), ([0], 1 / 3), ([0, 1], 1 / 2)],
)
def test_quality_score_equals_class_prior_with_uninformative_features(
    spark, labels, expected
):
    examples = spark.createDataFrame(
        [("Same text.", label) for label in labels], "text string, label int"
    )
    model = fit_quality(examples.withColumn("statistics", document_statistics("text")))
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    assert values(docs, model.score_text("text")) == pytest.approx(
        [expected] * len(EDGE_CASE_TEXTS)
    )


def test_document_statistics_do_not_truncate_long_text(spark):
    [statistics] = values(
        documents(spark, ["word " * 300_000 + "#### " * 300_000]),
        document_statistics("text"),
    )
    assert statistics[STATISTIC_NAMES.index("symbols")] == pytest.approx(math.pi / 4)


def test_quality_holdout_recall_per_class(spark, sample_feed):
    confusion = holdout_confusion_counts(
        queries.quality_scores(spark, sample_feed),
        sample_feed,
        "labels",
        "quality",
        "predicted",
    )
    assert confusion[1, 1] >= 0.97 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 0] >= 0.9 * (confusion[0, 0] + confusion[0, 1])


def test_ftrl_update_matches_hand_computed_values():
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0.6, l2=0.1)
    state = np.zeros((2, 3), np.float32)
    optimizer.learn(state, np.array([0, 2]), np.array([1.0, 4.0]), 1)
    assert state.tolist() == [[-0.5, 0, -2], [0.5, 0, 2]]
    weight = 1.4 / 6.1
    assert optimizer.weights(*state) == pytest.approx([0, 0, weight])

    optimizer.learn(state, np.array([2]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-weight))
    sqrt_n = math.hypot(2, gradient)
    assert state[:, 2] == pytest.approx(
        [-2 + gradient - (sqrt_n - 2) / 0.5 * weight, sqrt_n]
    )


def test_extracts_words_stems_bigrams_and_skip_grams_per_text():
    row_indices, _, _ = toxicity._extract_features(
        pa.array(["a b c d", None, "A, a", "turnip turnips"])
    )
    assert np.bincount(row_indices).tolist() == [
        1 + 4 + 3 + 2 + 1,
        1,
        1 + 1 + 1,
        1 + 2 + 1 + 1,
    ]


def test_toxicity_learns_skip_gram_regardless_of_row_order(spark):
    def make_text(seed, label):
        first, second = ("you", "turnip") if label else ("turnip", "you")
        return f"{generate_text(seed, 8)} {first} filler{seed} {second} {generate_text(-seed, 8)}"

    rows = [(make_text(n, n % 2), n % 2) for n in range(300)] + [
        (None, 0),
        ("turnip", None),
        ("turnip", 7),
    ]
    examples = spark.createDataFrame(rows, "text string, label int")
    model = fit_toxicity(with_conflicting_columns(examples), epochs=1)
    assert len(model.slots) < 500
    assert fit_toxicity(
        examples.union(examples).repartition(5), epochs=1
    ).weights == pytest.approx(model.weights)

    toxic_suffix_text = "calm " * 300_000 + "you old turnip " * 1000
    docs = documents(
        spark,
        [
            make_text(900, 1),
            make_text(901, 0),
            toxic_suffix_text,
            toxic_suffix_text[:-15_000],
            *EDGE_CASE_TEXTS,
        ],
    )
    scores = values(with_conflicting_columns(docs), model.score("text"))
    assert scores[0] > 0.8 and scores[1] < 0.2
    assert scores[2] > scores[3]
    assert scores[4] == scores[5] and all(0 < score < 1 for score in scores)


def test_toxicity_score_is_one_half_without_training_data(spark):
    model = fit_toxicity(spark.createDataFrame([], "text string, label int"))
    assert values(documents(spark, ["word", None]), model.score("text")) == [0.5, 0.5]


def test_toxicity_holdout_recall_and_false_positive_rate(spark, large_sample_feed):
    scores = queries.toxicity_scores(spark, large_sample_feed)
    confusion = holdout_confusion_counts(
        scores, large_sample_feed, "labels", "toxic", "predicted"
    )
    assert confusion[1, 1] >= 0.8 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.01 * confusion[0, 0]


def test_multilevel_tree_aggregation_sums_all_shards(spark):
    def make_matrix(shard_id: int) -> np.ndarray:
        return np.random.default_rng(shard_id).integers(-9, 9, (3, 101)) * (
            np.arange(101) % 7 == shard_id % 7
        )

    shards = spark.createDataFrame([(n,) for n in (0, 1, 2, 4)], "shard int")
    total = sum_over_shards(
        shards,
        5,
        lambda shard: make_matrix(shard["shard"][0].as_py()),
        (3, 101),
        fan_in=3,
    )
    assert total.tolist() == sum(map(make_matrix, (0, 1, 2, 4))).tolist()


def test_toxicity_sparsity_and_accuracy_are_stable_across_shard_counts(
    spark, large_sample_feed
):
    docs, labels = (
        table.load(spark, large_sample_feed)
        for table in (corpus.DOCUMENTS, corpus.LABELS)
    )
    examples = corpus.training_examples(docs, "text", labels, "toxic")
    n_bytes = examples.distinct().selectExpr("sum(octet_length(text))").first()[0]
    model_4_shards, model_32_shards = (
        fit_toxicity(examples, shard_bytes=math.ceil(n_bytes / n_shards))
        for n_shards in (4, 32)
    )
    assert len(model_32_shards.slots) == pytest.approx(
        len(model_4_shards.slots), rel=0.35
    )

    holdout_df = docs.filter(corpus.is_held_out()).join(labels, "doc_id")
    y_true, *scores = np.array(
        holdout_df.select(
            "toxic", model_4_shards.score("text"), model_32_shards.score("text")
        ).collect()
    ).T
    accuracies = [np.mean((score >= 0.5) == y_true) for score in scores]
    assert min(accuracies) >= 0.975 and accuracies[1] == pytest.approx(
        accuracies[0], abs=0.006
    )
