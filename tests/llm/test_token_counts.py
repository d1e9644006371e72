"""Compare token counts with a greedy-matching reference and the tokenizers library."""

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.token_counts import build_automaton, count_tokens, count_word_pieces
from candlemill.llm.vocabularies import read_word_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_if_large,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.plain import reference_token_counts, word_pieces
from tests.support import assert_rows


def greedy_token_count(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    count, max_length = 0, max(
        map(len, initial_pieces | continuation_pieces), default=0
    )
    while word:
        length = max(
            (
                size
                for size in range(1, max_length + 1)
                if word[:size] in (continuation_pieces if count else initial_pieces)
            ),
            default=0,
        )
        if not length:
            return 0
        word, count = word[length:], count + 1
    return count


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.sets(st.text("abc", min_size=1, max_size=6), max_size=15),
    st.sets(st.text("ab#", min_size=1, max_size=4), max_size=15),
    st.lists(st.text("aabb#c", min_size=1, max_size=12), max_size=20),
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, words
):
    automaton = build_automaton(
        [*initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    )
    assert count_word_pieces(automaton, words) == [
        greedy_token_count(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_automaton_handles_multi_token_failure_pops_and_long_words():
    automaton = build_automaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz", "##a"])
    assert count_word_pieces(
        automaton, ["abcdz", "abcdx", "abcd", "##b", "a" * 500_000]
    ) == [4, 1, 0, 0, 500_000]


def test_token_counts_match_tokenizers_library(spark):
    # The library takes cubic time on long words and treats a leading ## in the text as the continuation prefix.
    edge_case_texts = [
        text and text[:300].replace("##", "#") for text in EDGE_CASE_TEXTS
    ]
    texts = [
        *edge_case_texts,
        "un\U000e0041known",
        *(generate_text(Random(seed), 60) for seed in range(200)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    with as_if_large(spark):
        actual = (
            count_tokens(docs_df, word_pieces())
            .select("text", "n_words", "n_tokens", "n_unknown")
            .collect()
        )
    assert_rows(actual, [(text, *reference_token_counts(text)) for text in texts])
    assert sum(row.n_unknown for row in actual) > 0


def test_untruncated_edge_cases_and_duplicate_rows_match_greedy_reference(spark):
    continuation_pieces = {
        piece.removeprefix("##")
        for piece in word_pieces()
        if piece.startswith("##") and piece != "##"
    }
    initial_pieces = set(word_pieces()) - {
        f"##{piece}" for piece in continuation_pieces
    }
    counts_by_word = {
        word: greedy_token_count(word, initial_pieces, continuation_pieces)
        for text in EDGE_CASE_TEXTS
        for word in set(split_words(text))
    }
    rows = [*enumerate(EDGE_CASE_TEXTS)] * 2
    counts_by_doc = [
        (doc_id, [counts_by_word[word] for word in split_words(text)])
        for doc_id, text in rows
    ]
    actual_df = count_tokens(documents(spark, rows), word_pieces()).select(
        "doc_id", "n_words", "n_tokens", "n_unknown"
    )
    assert_rows(
        actual_df,
        [
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
            for doc_id, counts in counts_by_doc
        ],
    )


def test_reads_plain_text_vocabulary_unchanged(tmp_path):
    (tmp_path / "vocab.txt").write_text("é\n##b\n", "utf-8")
    assert read_word_pieces(tmp_path / "vocab.txt") == ["é", "##b"]
