"""Tests for quality metrics against reference counts, and for filtering synthetic clean and low-quality text."""

import math
from collections import Counter
from random import Random
from statistics import median_low

import numpy as np
import pytest

from candlemill.llm.quality import (
    PROSE_PUNCTUATION,
    QualityRules,
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_profiles,
)
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    as_if_large,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import reference_quality_metrics
from tests.support import assert_rows, column

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
GERMAN_COMMON_WORDS = "der die und das mit von zu den nicht ein".split()


def generate_distinct_words(count: int) -> str:
    return " ".join(f"w{i}" for i in range(count))


def class_counts(text: str) -> list[int]:
    predicates = (
        str.islower,
        str.isupper,
        str.isdigit,
        str.isspace,
        PROSE_PUNCTUATION.__contains__,
    )
    counts = [sum(map(predicate, text)) for predicate in predicates]
    return [*counts, len(text) - sum(counts)]


def word_counts(*texts: str) -> Counter:
    return Counter(
        word.lower().strip(PROSE_PUNCTUATION) for text in texts for word in text.split()
    )


def reference_distance(
    counts: list[float], reference: list[float], sample_size: float
) -> float:
    pairs = [
        (count / sum(counts), share / sum(reference))
        for count, share in zip(counts, reference)
    ]
    divergence = (
        sum(
            share * math.log2(2 * share / sum(pair))
            for pair in pairs
            for share in pair
            if share
        )
        / 2
    )
    return (
        max(divergence - (len(pairs) - 1) / (8 * math.log(2) * sample_size), 0) ** 0.5
    )


def reference_distances(
    texts: list[str], corpus: list[str]
) -> list[tuple[float, float]]:
    """Return each text's character and word distances from the language profile built from `corpus`."""
    per_mille = [
        [count * 1000 // len(text) for count in class_counts(text)] for text in corpus
    ]
    medians = [median_low(class_rates) + 0.5 for class_rates in zip(*per_mille)]
    corpus_counts = word_counts(*corpus)
    common = [
        word
        for word, count in corpus_counts.most_common(250)
        if word.isalpha() and count >= 0.004 * corpus_counts.total()
    ]

    def to_histogram(counts: Counter) -> list[int]:
        return [
            *(counts[word] for word in common),
            counts.total() - sum(counts[word] for word in common),
        ]

    def compute_distances(text: str, counts: Counter) -> tuple[float, float]:
        char_distance = reference_distance(
            class_counts(text), medians, counts.total() / 3
        )
        return char_distance, reference_distance(
            to_histogram(counts), to_histogram(corpus_counts), counts.total()
        )

    return [compute_distances(text, word_counts(text)) for text in texts]


@pytest.fixture(scope="module")
def clean() -> list[tuple]:
    rng = Random(1)
    languages = [
        ("en", COMMON_WORDS),
        ("de", GERMAN_COMMON_WORDS),
        (None, COMMON_WORDS),
    ] * 60
    return [
        (generate_text(rng, rng.randint(20, 400), common), language)
        for language, common in languages
    ]


def test_metrics_match_reference_counts(spark):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_distinct_words(19),
        generate_distinct_words(20),
        "a\na\r\n a\n\n \n \na\n#*$%&|<>@",
        "x " * 8,
        "x " * 9,
    ]
    texts += [
        f"{'x ' * 30}{generate_distinct_words(n_distinct)}" for n_distinct in (69, 70)
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "a ", "é\n", "\n"], k=rng.randint(0, 90)))
        for _ in range(200)
    ]
    scored_rows = evaluate_quality(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    ).collect()
    actual = [
        (row.doc_id, *(row[name] for name in METRIC_COLUMNS)) for row in scored_rows
    ]
    assert_rows(
        actual,
        [
            (doc_id, *reference_quality_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert not any(row.kept for row in scored_rows if row.base_failed)


def test_jensen_shannon_distance_spans_zero_to_one_and_corrects_for_sampling_bias():
    counts = np.array([[5, 5, 0], [0, 0, 9], [9, 0, 0]])
    shares = np.array([0.5, 0.5, 0])
    assert jensen_shannon_distance(counts, shares, np.inf) == pytest.approx(
        [0, 1, 0.5579], abs=1e-4
    )
    assert jensen_shannon_distance(counts, shares, 1)[2] == 0


def test_language_profiles_use_exact_counts_regardless_of_partitioning(spark, clean):
    docs = documents(
        spark,
        [
            (0, *row)
            for row in [
                *clean,
                ("spam " * 9000, "en"),
                (generate_text(Random(1), 99), "rare"),
            ]
        ],
    )
    with as_if_large(spark):
        profiles = build_language_profiles(docs.repartition(7))
    assert [profile.language for profile in profiles] == ["", "de", "en"]
    counts = Counter(
        word.lower().strip(".")
        for text, language in clean
        if language == "en"
        for word in text.split()
    )
    common = sorted(
        word for word, count in counts.items() if count >= 0.004 * counts.total()
    )
    assert profiles[2].words == common and set(COMMON_WORDS) <= set(common)
    assert profiles[2].word_shares[:-1].tolist() == [
        counts[word] / counts.total() for word in common
    ]


def test_non_broadcast_languages_use_their_own_profile(spark):
    # Synthetic languages. The minority language is uppercase, and its last document is gibberish.
    rng = Random(4)
    rows = [(generate_text(rng, 200), "en") for _ in range(40)] + [
        (generate_text(rng, 200, ["uno", "dos"]), "rare")
    ]
    rows += [
        (generate_text(rng, 200, common).upper(), "de")
        for common in [GERMAN_COMMON_WORDS] * 20 + [["123"]]
    ]
    docs = with_conflicting_columns(
        documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    with as_if_large(spark):
        scored_df = evaluate_quality(docs, QualityRules(min_major_share=0.5))
        actual = sorted(scored_df.collect(), key=lambda row: row.doc_id)
    assert [row.kept for row in actual] == [True] * (len(rows) - 1) + [False]
    assert [row.lang for row in actual if row.word_distance is None] == ["rare"]
    assert actual[-1].word_distance > QualityRules().max_word_distance
    assert scored_df.dtypes == evaluate_quality(docs, references=[]).dtypes


def test_drops_low_quality_and_keeps_clean_documents(spark, clean):
    rng = Random(3)
    text = generate_text(rng, 200)
    low_quality = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(str(rng.getrandbits(20)) for _ in range(99)),
    ]
    low_quality += [
        " ".join(
            word for word in text.split() if word.lower().strip(".") not in COMMON_WORDS
        ),
        "too short",
        None,
    ]
    edge_cases = [
        (text, "de"),
        (generate_text(rng, 200, ["uno", "dos"]), "rare"),
        (f"{generate_text(rng, 20)} +1 (555) 555-0100 4000000000000000", "en"),
    ]
    rows = [*clean, *edge_cases, *((text, "en") for text in low_quality)]
    docs = with_conflicting_columns(
        documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    valid_df = drop_low_quality(docs)
    assert valid_df.dtypes == docs.dtypes and column(valid_df, "doc_id") == list(
        range(len(clean) + len(edge_cases))
    )


def test_filtering_matches_reference_despite_noise_under_other_language_labels(
    spark, clean
):
    def generate_gibberish(n_words: int) -> str:
        return " ".join(
            "".join(rng.choices("ABCDEFGHIJKLMNOP", k=7)) for _ in range(n_words)
        )

    rng = Random(5)
    borderline = [
        generate_text(rng, 300, COMMON_WORDS * weight + ["uno"] * 40)
        for weight in range(8)
    ] + [generate_gibberish(80)]
    rows = [row for row in clean if len(row[0].split()) >= 50] + [
        (text, "en") for text in borderline
    ]
    noise_rows = [
        (generate_gibberish(2000), "one"),
        *[(generate_gibberish(2000) + " uno" * 7, "copies")] * 30,
    ]
    noise_rows += [(generate_gibberish(200), "many") for _ in range(30)]
    scored_df = evaluate_quality(
        documents(
            spark, [(doc_id, *row) for doc_id, row in enumerate(rows + noise_rows)]
        )
    )
    actual = sorted(
        scored_df.select(
            "doc_id", "character_distance", "word_distance", "kept"
        ).collect()
    )[: len(rows)]

    corpora = [
        [text for text, doc_language in rows if doc_language == language]
        for language in ("en", "de", None)
    ]
    min_distances = np.min(
        [reference_distances([text for text, _ in rows], corpus) for corpus in corpora],
        axis=0,
    )
    np.testing.assert_allclose([row[1:3] for row in actual], min_distances, atol=1e-6)
    assert [row.kept for row in actual] == (min_distances <= [0.15, 0.26]).all(
        axis=1
    ).tolist()
    assert not actual[-1].kept and actual[-2].kept
