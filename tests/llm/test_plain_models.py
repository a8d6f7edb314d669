"""End-to-end tests of the three classifiers against independent Python reference implementations.

All texts, including the toxic and low-quality examples, are synthetic.
"""

import math
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from statistics import fmean

import numpy as np
import pytest

from porchlight.llm.language import fit_languages
from porchlight.llm.quality import document_statistics, fit_quality
from porchlight.llm.toxicity import Ftrl, fit_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, values


def lower(text: str | None) -> str:
    """Lowercase each character, ignoring the special casing rules for final sigma and dotted I."""
    return "".join(character.lower()[0] for character in text or "")


def runs(text: str | None, categories: str) -> list[str]:
    """Return the lowercased runs of characters whose Unicode category starts with one of ``categories``."""
    groups = groupby(
        lower(text), lambda character: unicodedata.category(character)[0] in categories
    )
    return ["".join(run) for is_match, run in groups if is_match]


def char_ngrams(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_predict_language(examples, text, min_share) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for lang, example in examples:
        for order in range(5):
            counts[lang, order].update(
                ngram
                for word in runs(example, "LM")
                for ngram in char_ngrams(word, order)
            )
    freqs = defaultdict(dict)
    for (lang, order), ngram_counts in counts.items():
        total = ngram_counts.total()
        for ngram, n in ngram_counts.items():
            if lang and n / total >= min_share:
                freqs[order, ngram][lang] = n / total

    log_scores = {
        lang: 0.0
        for lang in sorted(
            {lang for lang_freqs in freqs.values() for lang in lang_freqs}
        )
    }
    for word in runs(text, "LM"):
        backoff_levels = (
            [freqs[n, ngram] for ngram in char_ngrams(word, n) if (n, ngram) in freqs]
            for n in (0, 4, 3, 2, 1)
        )
        if matches := next(filter(None, backoff_levels), None):
            for lang in log_scores:
                log_scores[lang] += fmean(
                    math.log(lang_freqs.get(lang, min_share / 10))
                    for lang_freqs in matches
                )
    best_lang = max(log_scores, key=log_scores.get)
    posterior = 1 / sum(
        math.exp(log_score - log_scores[best_lang]) for log_score in log_scores.values()
    )
    return (best_lang, posterior) if runs(text, "L") else ("und", 0)


@pytest.mark.parametrize("min_share", [5e-6, 0.004])
def test_language_model_matches_reference(spark, min_share):
    syllables = {
        "en": "th er on an re he",
        "es": "ción ñ os an re qu",
        "de": "sch ü er ß en an",
    }
    examples = [
        (lang, generate_text(n, 90, parts))
        for n in range(4)
        for lang, parts in syllables.items()
    ]
    examples += [
        examples[0],
        (None, "unlabelled words"),
        *(("en", text) for text in EDGE_CASE_TEXTS),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ЖЖ",
        *(
            generate_text(50 + n, n, parts)
            for n in (1, 2, 3, 9)
            for parts in syllables.values()
        ),
    ]
    model = fit_languages(
        spark.createDataFrame(examples, "lang string, text string"), min_share=min_share
    )
    expected = [reference_predict_language(examples, text, min_share) for text in texts]
    assert values(documents(spark, texts), model.predict("text")) == [
        (lang, pytest.approx(p)) for lang, p in expected
    ]


def reference_text_statistics(text: str | None) -> list[float]:
    words = lower(text).split()
    non_whitespace = [character for character in text or "" if not character.isspace()]
    letters = [
        character
        for character in non_whitespace
        if unicodedata.category(character)[0] in "LM"
    ]
    non_letters = [
        character
        for character in non_whitespace
        if unicodedata.category(character)[0] not in "LM"
    ]
    n_digits = sum(map(str.isnumeric, non_letters))
    n_punctuation = sum(character in ".,;:。、，" for character in non_letters)
    n_lines = (text or "").count("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    ratios = [
        (sum(map(str.isupper, letters)), len(letters)),
        *(
            (n, len(non_whitespace))
            for n in (
                n_digits,
                len(non_letters) - n_digits - n_punctuation,
                n_punctuation,
            )
        ),
        (n_lines, n_lines + len(words)),
        (sum(len(word) <= 3 for word in words), len(words)),
        (sum(not runs(word, "L") for word in words), len(words)),
        (len(set(words)), len(words)),
        (sum(first == second for first, second in pairwise(words)), len(words)),
        (len(trigrams) - len(set(trigrams)), len(words)),
    ]
    length_features = [
        math.log1p(len(words)),
        math.log1p(len(non_whitespace) / max(len(words), 1)),
    ]
    return length_features + [
        math.asin(math.sqrt(count / max(total, 1))) for count, total in ratios
    ]


def reference_quality_log_odds(examples, texts) -> np.ndarray:
    """Return the log odds of label 1 for each text."""
    classes = [
        np.array(
            [
                reference_text_statistics(text)
                for text, label in examples
                if label == class_label
            ]
        )
        for class_label in (0, 1)
    ]
    pooled = sum(len(points) * np.cov(points.T, bias=True) for points in classes) / sum(
        map(len, classes)
    )
    log_scores = []
    for points in classes:
        covariance = 0.95 * (np.cov(points.T, bias=True) + pooled) / 2 + 0.05 * np.diag(
            np.diag(pooled).clip(0.01)
        )
        centered = np.array(
            [reference_text_statistics(text) for text in texts]
        ) - points.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        log_scores.append(
            math.log(len(points) + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    return log_scores[1] - log_scores[0]


def test_quality_model_matches_reference(spark):
    def make_text(seed: int) -> str:
        return (
            generate_text(seed, 10 + seed)
            .replace(" ", " #7 ", seed % 5)
            .replace("e", "E", seed % 3)
        )

    examples = [(make_text(n), int(n % 5 < 2)) for n in range(60)] + [
        (None, 0),
        ("", 0),
        ("", 0),
        ("unlabelled", None),
    ]
    texts = [*EDGE_CASE_TEXTS, *map(make_text, range(60, 80))]
    train_df = spark.createDataFrame(examples, "text string, label int")
    model = fit_quality(train_df.withColumn("statistics", document_statistics("text")))
    expected = np.exp(-np.logaddexp(0, -reference_quality_log_odds(examples, texts)))
    assert values(documents(spark, texts), model.score_text("text")) == pytest.approx(
        expected
    )
    assert ((expected > 0.01) & (expected < 0.99)).any()


def reference_features(text: str | None) -> dict:
    words = runs(text, "LMN")
    counts = Counter(words) + Counter(
        ("stem", word[:5]) for word in words if len(word) > 5
    )
    counts.update((gap, *pair) for gap in (1, 2, 3) for pair in zip(words, words[gap:]))
    length_norm = math.sqrt(max(len(words) / 256, 1))
    return {
        feature: (1 + math.log(n)) / length_norm for feature, n in counts.items()
    } | {None: 1}


def probability(weights: dict, features: dict) -> float:
    return 1 / (
        1
        + math.exp(
            -sum(weights.get(feature, 0) * value for feature, value in features.items())
        )
    )


def reference_toxicity_weights(shards, rounds, l1) -> dict:
    """Return the weights trained by FTRL-Proximal with alpha 1, beta 0.5 and an L2 penalty of 0.01."""
    examples = [example for shard in shards for example in shard]
    doc_freqs = Counter(
        (feature, label)
        for text, label in examples
        for feature in reference_features(text)
    )
    prior = (sum(label for _, label in examples) + 1) / (len(examples) + 2)
    scales = {
        key: math.log(
            (doc_freqs[key, 1] / prior + 10) / (doc_freqs[key, 0] / (1 - prior) + 10)
        )
        for key, _ in doc_freqs
    }
    scales[None] = 1

    def compute_weight(z, sqrt_n):
        return 0 if abs(z) <= l1 else (math.copysign(l1, z) - z) / (0.5 + sqrt_n + 0.01)

    def train_shard(shard) -> dict:
        local_state = {}
        for text, label in shard:
            features = {
                feature: value * scales[feature]
                for feature, value in reference_features(text).items()
            }
            weights = {
                feature: compute_weight(
                    *local_state.setdefault(feature, state[feature])
                )
                for feature in features
            }
            error = probability(weights, features) - label
            for feature, value in features.items():
                z, sqrt_n = local_state[feature]
                new_sqrt_n = math.hypot(sqrt_n, error * value)
                local_state[feature] = (
                    z + error * value - (new_sqrt_n - sqrt_n) * weights[feature],
                    new_sqrt_n,
                )
        return local_state

    state = dict.fromkeys(scales, (0, 0))
    for shard_ids in rounds:
        local_states = [train_shard(shards[shard_id]) for shard_id in shard_ids]
        for feature in set().union(*local_states):
            state[feature] = tuple(
                map(
                    fmean,
                    zip(
                        *(
                            local_state[feature]
                            for local_state in local_states
                            if feature in local_state
                        )
                    ),
                )
            )
    return {
        feature: compute_weight(*state[feature]) * scale
        for feature, scale in scales.items()
    }


def test_toxicity_model_matches_reference(spark):
    def make_text(seed: int) -> str:
        return " ".join(
            random.Random(seed).choices(
                ["you", "are", "a", "dear,", *["Turnip!", "turnips"] * (seed % 2)], k=7
            )
        )

    examples = (
        [(make_text(n), n % 2) for n in range(70)]
        + [(text, 0) for text in EDGE_CASE_TEXTS]
        + [("you turnip " * 400, 1)]
    )
    train_df = spark.createDataFrame(
        [*examples, examples[0], ("you", None)], "text string, label int"
    )
    hashed_rows = (
        train_df.dropna(subset="label")
        .fillna("")
        .distinct()
        .selectExpr("xxhash64(text, label)", "*")
        .collect()
    )
    shards = [
        [
            example
            for row_hash, *example in sorted(hashed_rows)
            if row_hash % 6 == shard_id
        ]
        for shard_id in range(6)
    ]
    weights = reference_toxicity_weights(
        shards, [range(4), range(4, 6), range(6)], l1=0.2
    )

    shard_bytes = math.ceil(sum(len(text.encode()) for _, text, _ in hashed_rows) / 6)
    model = fit_toxicity(train_df, Ftrl(l1=0.2), epochs=2, shard_bytes=shard_bytes)
    texts = [*EDGE_CASE_TEXTS, *map(make_text, range(70, 90)), "a dear " * 900]
    expected = [probability(weights, reference_features(text)) for text in texts]
    assert values(documents(spark, texts), model.score("text")) == pytest.approx(
        expected, abs=1e-4
    )
    assert len(model.slots) == sum(map(bool, weights.values()))
