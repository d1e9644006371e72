"""Test both string kernels against brute-force references and check held-out accuracy. All insults are synthetic."""

import math
from collections import Counter
from functools import cache
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm import span_kernel, string_kernel
from candlemill.llm.sentences import split_sentences
from candlemill.llm.span_kernel import SpanTrie
from candlemill.llm.string_kernel import (
    kernel_matrix,
    nystroem_projection,
    vectorize_subsequences,
)
from candlemill.llm.toxicity import (
    ToxicityModel,
    TrainingSettings,
    fit_svm,
    fit_model,
    predict_scores,
    score_toxicity,
    train_toxicity_model,
)
from candlemill.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_if_large,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import column

INSULTS = ("blorptic", "snarfwit", "grumbash", "dwerp")
LABEL_SCHEMA = "doc_id long, toxic int"


@cache
def plain_cosine(left: str, right: str) -> float:
    @cache
    def vectorize(word: str) -> Counter:
        padded, weights = f"\0{word}\0", Counter()
        for first, second, third in combinations(range(len(padded)), 3):
            if (gaps := third - first - 2) <= string_kernel.MAX_GAPS:
                weights[padded[first], padded[second], padded[third]] += (
                    string_kernel.DECAY**gaps
                )
        return weights

    def dot_product(word_a: str, word_b: str) -> float:
        return sum(
            weight * vectorize(word_b)[trigram]
            for trigram, weight in vectorize(word_a).items()
        )

    return dot_product(left, right) / (
        (dot_product(left, left) * dot_product(right, right)) ** 0.5 or 1
    )


def reference_min_gaps(sentence: str, span: str) -> float:
    """Return the fewest characters skipped to match the span in a normalized sentence, or infinity if no match."""
    padded = f" {sentence} "
    states = {(pos, 0) for pos, char in enumerate(padded) if char == span[0]}
    for prev_char, next_char in pairwise(span):
        skips = range(1 if " " in (prev_char, next_char) else span_kernel.MAX_SKIP + 1)
        candidates = (
            (pos + 1 + skip, gaps + skip) for pos, gaps in states for skip in skips
        )
        states = {
            (pos, gaps)
            for pos, gaps in candidates
            if padded[pos : pos + 1] == next_char
        }
    return min((gaps for _, gaps in states), default=math.inf)


def reference_margin(model: ToxicityModel, sentence: str) -> float:
    cosines = np.array(
        [
            [plain_cosine(word, landmark) for landmark in model.landmarks]
            for word in set(sentence.split())
        ]
    )
    word_features = np.hstack(
        [cosines**power for power in string_kernel.KERNEL_POWERS]
    ).sum(axis=0)
    span_features = [
        decay ** reference_min_gaps(sentence, span)
        for span, decay in zip(model.spans, model.span_decays)
    ]
    return (
        model.bias
        + word_features @ model.weights
        + np.dot(span_features, model.span_weights)
    )


def predict_toxic(model: ToxicityModel, texts) -> list[bool]:
    (scores,) = predict_scores(model, [pa.array(texts, pa.string())])
    return (scores >= 0.5).tolist()


def generate_example(rng: Random, is_toxic: bool) -> str:
    words = generate_text(rng, rng.randint(10, 150)).split()
    for _ in range(rng.randint(1, 3) if is_toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)
    return documents(
        spark,
        [(doc_id, generate_example(rng, doc_id % 8 == 0)) for doc_id in range(800)],
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (8, 0), (9, 0), (99_999, 1)]
    return create_local_df(
        spark,
        [*((doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)), *edge_case_labels],
        LABEL_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(docs, labels) -> ToxicityModel:
    return train_toxicity_model(docs, labels)


def predictions(spark, model: ToxicityModel, texts) -> list[int]:
    scored_rows = score_toxicity(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    return [row.predicted for row in sorted(scored_rows, key=lambda row: row.doc_id)]


def test_kernel_weights_all_gapped_trigrams():
    words = ["", "a", "banana", "bandana", "nabana", "ñandú😀", "aaaaaaaaaaaa"]
    cosines = np.array(
        [[plain_cosine(left, right) for right in words] for left in words]
    )
    actual = kernel_matrix(pa.array(words), vectorize_subsequences(pa.array(words)))
    np.testing.assert_allclose(
        actual,
        np.hstack([cosines**power for power in string_kernel.KERNEL_POWERS]),
        atol=2e-4,
    )
    embeddings = actual @ nystroem_projection(pa.array(words))
    np.testing.assert_allclose(
        embeddings @ embeddings.T, sum(np.hsplit(actual, 2)), atol=1e-3
    )


def test_split_sentences_returns_normalized_word_sets():
    sentence_ids, word_ids, vocabulary, text_ids, _ = split_sentences(
        pa.array(["Go, go a b! F.o.o\nb a r", None, "Été"])
    )
    actual = [
        {vocabulary[word_id].as_py() for word_id in word_ids[sentence_ids == i]}
        for i in range(len(text_ids))
    ]
    assert actual == [
        {"go", "a", "b"},
        {"foo"},
        {"bar"},
        {"été"},
    ] and text_ids.tolist() == [0, 0, 0, 2]


def test_span_matches_report_minimum_gaps(monkeypatch):
    monkeypatch.setattr(span_kernel, "_CHARACTERS_AT_ONCE", 97)
    rng = Random(4)
    spans = ["ab", "abé", " abé ", "aaaaaa", " a b ", "b éa", "éabba", "zz"]
    words = ["".join(rng.choices("aabéx", k=rng.randint(2, 5))) for _ in range(80)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(200)] + [
        "a b",
        "",
        "a" * 300,
    ]
    sentences = split_sentences(pa.array(texts))
    sentence_ids, span_ids, gaps = SpanTrie(spans).occurrences(sentences)
    actual = np.full((len(texts), len(spans)), math.inf)
    actual[sentences.text[sentence_ids], span_ids] = gaps
    assert actual.tolist() == [
        [reference_min_gaps(text, span) for span in spans] for text in texts
    ]


def test_svm_matches_exact_kernel_when_all_words_are_landmarks():
    rng = Random(5)
    words = [*INSULTS, "blorpic", "snarf", "dwelp", "bash", "wit", "the"]
    bag_of_words = np.array(
        [[rng.random() < 0.2 for _ in words] for _ in range(60)], float
    )
    signs = np.where(bag_of_words[:, : len(INSULTS)].any(axis=1), 1, -1)
    penalty = 2.0
    cosines = np.array(
        [[plain_cosine(left, right) for right in words] for left in words]
    )
    kernel = (
        bag_of_words
        @ sum(cosines**power for power in string_kernel.KERNEL_POWERS)
        @ bag_of_words.T
        + 1
    )
    dual = np.outer(signs, signs) * kernel + np.eye(len(signs)) / penalty
    alphas = np.zeros(len(signs))
    for i in list(range(len(signs))) * 1000:
        alphas[i] = max(0, alphas[i] + (1 - dual[i] @ alphas) / dual[i, i])
    word_features = kernel_matrix(
        pa.array(words), vectorize_subsequences(pa.array(words))
    ) @ nystroem_projection(pa.array(words))
    features = np.column_stack([bag_of_words @ word_features, np.ones(len(signs))])
    margins = features @ fit_svm([features * signs[:, None]], penalty)
    np.testing.assert_allclose(margins, kernel @ (alphas * signs), atol=5e-3)


def test_scores_match_reference_kernels(model):
    texts = [
        ["it is the dwerp", "of the day"],
        ["blor ptic", "so snarfxwit", "no"],
        ["bade figo", "the grum"],
    ]
    margins = [
        np.array([reference_margin(model, sentence) for sentence in text])
        for text in texts
    ]
    totals = np.array(
        [
            min(text_margins.max(), 0) + text_margins.clip(0).sum()
            for text_margins in margins
        ]
    )
    net_margins = totals - model.allowance * np.log([len(text) for text in texts])
    (scores,) = predict_scores(model, [pa.array([". ".join(text) for text in texts])])
    np.testing.assert_allclose(
        scores, 0.5 + 0.5 * net_margins / np.hypot(net_margins, 1), atol=1e-3
    )


def test_split_insult_seen_in_clean_training_texts_is_not_flagged():
    rng, is_toxic = Random(6), np.arange(400) % 8 == 0
    texts = [
        generate_example(rng, label) + " the grum bash" * (i % 9 == 1)
        for i, label in enumerate(is_toxic)
    ]
    model = fit_model(pa.array(texts), is_toxic)
    assert predict_toxic(
        model, ["It is the grum bash.", "It is the grumbash.", "A snarf wit."]
    ) == [False, True, True]


def test_detects_heavily_padded_and_concatenated_insults(model):
    obfuscated = [
        "blxorpxtic",
        "bxlxoxrxpxtxixc",
        "youaresoblorptictoday",
        "snx arf wxit",
        "thegrumm bashes",
    ]
    assert predict_toxic(
        model, [f"It is the {word} of the day." for word in obfuscated]
    ) == [True] * len(obfuscated)


@pytest.mark.parametrize("phrase", ["go and sit in the bin", "it is that for on"])
@pytest.mark.parametrize("with_insults", [False, True])
def test_learns_toxic_phrase_of_benign_words(phrase, with_insults):
    def make_text(index: int) -> str:
        words = generate_example(rng, with_insults and index % 8 == 4).split()
        for word in rng.sample(phrase.split(), 3):
            words.insert(rng.randrange(len(words)), word)
        return " ".join(words) + f". {phrase.capitalize()}!" * (index % 8 == 0)

    rng = Random(7)
    is_toxic = np.arange(400) % (4 if with_insults else 8) == 0
    model = fit_model(pa.array([make_text(i) for i in range(400)]), is_toxic)
    predicted = np.array(predict_toxic(model, [make_text(i) for i in range(400)]))
    assert predicted[is_toxic].all() and predicted[~is_toxic].mean() < 0.01
    assert predict_toxic(model, [" ".join(reversed(phrase.split()))]) == [False]


def test_held_out_accuracy_meets_threshold(docs, model):
    predicted = column(
        score_toxicity(docs.filter("doc_id >= 400"), model), "predicted", "doc_id"
    )
    assert np.mean(np.array(predicted) == (np.arange(400, 800) % 8 == 0)) >= 0.99


def test_detects_gapped_and_padded_insults(spark, model):
    obfuscated = [
        "b.l.o.r.p.t.i.c",
        "s n a r f w i t",
        "GRUM-BASH",
        "blorxptic",
        "snaarfwit",
        "grumbbash",
        "dweerp",
    ]
    assert predictions(
        spark, model, [f"It is the {word} of the day." for word in obfuscated]
    ) == [1] * len(obfuscated)


def test_detects_split_insults_only_within_a_sentence():
    rng, is_toxic = Random(1), np.arange(400) % 8 == 0
    model = fit_model(
        pa.array([generate_example(rng, label) for label in is_toxic]), is_toxic
    )
    # Synthetic insults, split for the test. The last one crosses a chunk boundary in a long sentence.
    split_insults = [
        "blor ptic",
        "Snarf wit",
        "gr um bash",
        "d werp",
        "grum - bash",
        "blorx ptic",
        f"{'on ' * 28}dw erp",
    ]
    cross_sentence_texts = [
        "It is the blor. Ptic is it.",
        "the snarf\nwit",
        "It is the grum",
        "bash of the day.",
    ]
    toxic_scores, clean_scores = predict_scores(
        model,
        [
            pa.array([f"It is the {word} of it." for word in split_insults]),
            pa.array(cross_sentence_texts),
        ],
    )
    assert (toxic_scores >= 0.5).sum() == len(
        split_insults
    ) and clean_scores.max() < 0.5


def test_learns_many_rare_insults():
    rng = Random(3)
    insults = ["".join(rng.choices("bcdfgjklmpqrsvwxz", k=8)) for _ in range(160)]
    toxic_texts = [
        f"{generate_text(rng, 12)} {insult}" for insult in insults for _ in range(9)
    ]
    clean_texts = [generate_text(rng, 40) for _ in range(1400)]
    model = fit_model(
        pa.array(toxic_texts + clean_texts),
        np.arange(len(toxic_texts + clean_texts)) < len(toxic_texts),
    )
    test_batches = [
        pa.array([f"It is the {word} of the day." for word in insults]),
        pa.array([generate_text(rng, 200)]),
    ]
    toxic_scores, clean_scores = predict_scores(model, test_batches)
    assert (toxic_scores >= 0.5).sum() == len(insults) and clean_scores.max() < 0.5


def test_flags_insult_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    long_text = generate_text(Random(2), 50_000)
    texts = [f"{long_text} dwerp", long_text, *EDGE_CASE_TEXTS]
    assert predictions(spark, model, texts) == [1] + [0] * (len(texts) - 1)


def test_duplicate_rows_get_identical_scores(spark, model):
    scored_df = score_toxicity(
        documents(spark, [(1, "It is the dwerp."), (None, None)] * 3), model
    )
    counts = Counter(
        (row.doc_id, row.predicted, row.score) for row in scored_df.collect()
    )
    assert {result[:2]: count for result, count in counts.items()} == {
        (1, 1): 3,
        (None, 0): 3,
    }


def test_training_is_invariant_to_partitioning_and_duplicates(
    spark, docs, labels, model
):
    with as_if_large(spark):
        assert (
            train_toxicity_model(docs.union(docs).repartition(5), labels.union(labels))
            == model
        )


@pytest.mark.parametrize("bound", [{"max_documents": 1}, {"max_characters": 1}])
def test_training_sample_respects_size_limits(docs, labels, model, bound):
    assert set(INSULTS) <= set(model.landmarks)
    assert not set(INSULTS) <= set(
        train_toxicity_model(docs, labels, TrainingSettings(**bound)).landmarks
    )


@pytest.mark.parametrize(("known", "verdict"), [([], 0), ([(1, 0)], 0), ([(0, 1)], 1)])
def test_prediction_is_constant_with_fewer_than_two_classes(
    spark, docs, known, verdict
):
    model = train_toxicity_model(docs, create_local_df(spark, known, LABEL_SCHEMA))
    assert predictions(spark, model, [None, "some dwerp"]) == [verdict] * 2
