"""Quality filters that use counts to flag short or repetitive text and distances to flag text unlike any language.

A *reference profile* describes a language with two histograms: character classes and common words. Profiles are
built from all documents that pass the base rules. Each document is compared with its language's profile using
Jensen-Shannon distance, which ranges from 0 for identical histograms to 1 for disjoint ones.

Language labels may be wrong, so a *major* language's profile is used instead if it is closer. A language is major if
it makes up a significant share of the corpus and its common words make up a significant share of its text. This
prevents low-quality text with its own language label from serving as the reference for other low-quality text.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from candlemill.llm.arrays import (
    duplicate_run_mask,
    mix64,
    concat_ranges,
    run_start_mask,
    segment_sums,
    window_hashes,
)
from candlemill.llm.tables import document_text, stage, stage_result
from candlemill.llm.tasks import ColumnBatch, map_chunks, with_computed_columns
from candlemill.llm.texts import TextBuffer, to_code_points
from candlemill.operators.skew import salted_join
from candlemill.sources.scratch import scratch_scope

SYMBOLS = "#*$%&|<>"
PROSE_PUNCTUATION = ".,;:!?'\"()-–—‘’“”«»¿¡、。，"
CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "other")

# Maps Unicode general categories to character classes. Looked up by full name, falling back to the first letter.
_CATEGORY_CLASSES = {
    "Lu": "capital",
    "Lt": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
}
# Number of histogram bins used to compute the median share of each character class.
_SHARE_BINS = 1000
# Character classes occur in runs (e.g. phone numbers), so several words count as one independent sample.
_WORDS_PER_CHARACTER_SAMPLE = 3

_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, character_distance double, word_distance double, kept boolean"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for filtering documents and building language profiles."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_character_distance: float = 0.15
    max_word_distance: float = 0.26
    # Histograms are unreliable below these sample sizes, so the corresponding distance check is skipped.
    min_characters_to_compare: int = 100
    min_words_to_compare: int = 50
    # Minimum relative frequency within a language for a word to count as common.
    common_word_share: float = 0.004
    # Minimum number of words and distinct texts required to build a language profile.
    min_reference_words: int = 2_000
    min_reference_texts: int = 20
    # Below this combined share, a language's common words cannot distinguish prose from random words.
    min_common_share: float = 0.2
    # Minimum share of all words in profiled languages for a language to be major. Bounds the number of major languages.
    min_major_share: float = 0.005


class LanguageProfile(NamedTuple):
    """A language's median character class shares and common word shares, with a final bucket for all other words."""

    language: str
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray

    def has_common_words(self, rules: QualityRules) -> bool:
        """Return whether the common words are frequent enough for the word distance check."""
        return self.word_shares[:-1].sum() >= rules.min_common_share


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageProfile] | None = None,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to documents with ``text`` and ``lang`` columns.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count the words, their code points and the ``SYMBOLS``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts words covered by n-grams repeated within the text, including the first occurrence.
    - ``base_failed`` is true if there are too few words (as in null or empty text) or too many repeated words.
    - ``character_distance`` and ``word_distance`` measure the distance to the profile of the text's language, or to
      a closer major language, corrected for sampling noise at that text length. They are null and do not reject the
      document if the text is too short or no profile is available. ``word_distance`` is also null if the text's
      language has no profile or its profile lacks enough common words, as in scripts written without spaces.

    If ``references`` is omitted, profiles are built from ``docs``. Supplied profiles count as major regardless of
    size. A null language is treated as a separate language.
    """
    minor_df = None
    if references is None:
        major_rows, minor_df = _split_major_languages(
            _build_profile_table(docs, rules), rules
        )
        references = [
            _row_to_language_profile(row, rules) for row in major_rows.values()
        ]

    def evaluate_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (
            _compute_quality_columns(_Profiles(chunk, rules), references, rules)
            for chunk in chunks
        )

    if minor_df is None:
        return with_computed_columns(
            docs,
            {"text": document_text(), "language": _language_key()},
            evaluate_chunks,
            _RESULT_SCHEMA,
        )
    result_cols = StructType.fromDDL(_RESULT_SCHEMA).names
    texts_df = docs.drop(*result_cols).select(
        document_text(),
        _language_key().alias("language"),
        struct("*").alias("document"),
    )
    input_cols = {name: col(name) for name in ("text", "language", "own")}
    scored_df = with_computed_columns(
        _join_minor_language_profiles(texts_df, list(major_rows), minor_df),
        input_cols,
        evaluate_chunks,
        _RESULT_SCHEMA,
    )
    return scored_df.select("document.*", *result_cols)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with only their original columns."""
    scored_df = evaluate_quality(
        docs.select("text", "lang", struct("*").alias("document")), rules
    )
    return scored_df.filter("kept").select("document.*")


def build_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageProfile]:
    """Build the corpus's language profiles from exact counts over all documents that pass the base rules."""
    with scratch_scope():
        return [
            _row_to_language_profile(row, rules)
            for row in sorted(_build_profile_table(docs, rules).collect())
        ]


def jensen_shannon_distance(
    counts: np.ndarray, shares: np.ndarray, sample_size: np.ndarray | float
) -> np.ndarray:
    """Return the distance from each row of ``counts`` to ``shares``, corrected for sampling bias at ``sample_size``."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((observed + shares) / 2) - (_entropy(observed) + _entropy(shares)) / 2
    )
    sampling_bias = (len(shares) - 1) / (8 * np.log(2) * np.maximum(sample_size, 1))
    return np.sqrt(np.maximum(divergence - sampling_bias, 0))


class _Profiles:
    """Lazily computed text statistics for one chunk of documents."""

    def __init__(self, chunk: pa.RecordBatch, rules: QualityRules):
        self.languages = chunk["language"]
        self._chunk = chunk
        self._rules = rules
        self._column = chunk["text"]
        self._texts = TextBuffer(chunk["text"])
        starts, stops, self._word_offsets = self._texts.words()
        encoded_words = self._texts.strings(starts, stops).dictionary_encode()
        self._vocabulary = encoded_words.dictionary
        self._word_ids = encoded_words.indices.to_numpy()
        self.n_words = np.diff(self._word_offsets)

    def __len__(self) -> int:
        return len(self._column)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        ngram_size = self._rules.repeat_window
        ngram_counts = np.maximum(self.n_words - ngram_size + 1, 0)
        starts = concat_ranges(self._word_offsets[:-1], ngram_counts)
        ngram_hashes = window_hashes(mix64(self._word_ids), ngram_size)[
            starts
        ] ^ np.repeat(mix64(~np.arange(len(self))), ngram_counts)
        order = np.argsort(ngram_hashes)
        duplicate_starts = starts[
            order[duplicate_run_mask(run_start_mask(ngram_hashes[order]))]
        ]
        is_repeated = np.zeros(len(self._word_ids), bool)
        for shift in range(ngram_size):
            is_repeated[duplicate_starts + shift] = True
        return segment_sums(is_repeated, self._word_offsets)

    @cached_property
    def base_failed(self) -> np.ndarray:
        too_repetitive = (
            100 * self.n_repeat_words > self._rules.max_repeat_percent * self.n_words
        )
        return (self.n_words < self._rules.min_words) | too_repetitive

    @cached_property
    def class_counts(self) -> np.ndarray:
        code_points, lengths = to_code_points(self._column)
        class_lookup = np.bincount(code_points)
        distinct_code_points = np.flatnonzero(class_lookup)
        class_lookup[distinct_code_points] = [
            CHARACTER_CLASSES.index(_classify_character(chr(code_point)))
            for code_point in distinct_code_points
        ]
        return _histograms(class_lookup[code_points], lengths, len(CHARACTER_CLASSES))

    @cached_property
    def _folded(self) -> pa.DictionaryArray:
        """The normalized vocabulary: lowercased, with surrounding punctuation stripped."""
        return pc.utf8_trim(
            pc.utf8_lower(self._vocabulary), PROSE_PUNCTUATION
        ).dictionary_encode()

    def word_chars(self) -> np.ndarray:
        return segment_sums(
            pc.utf8_length(self._vocabulary).to_numpy()[self._word_ids],
            self._word_offsets,
        )

    def n_symbols(self) -> np.ndarray:
        is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
        return np.diff(
            np.searchsorted(
                np.flatnonzero(is_symbol[self._texts.data]), self._texts.offsets
            )
        )

    def n_dup_lines(self) -> np.ndarray:
        lines_per_doc = pc.split_pattern(self._column, "\n")
        lines = lines_per_doc.flatten().dictionary_encode()
        has_word = (
            pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
        )
        line_ids = lines.indices.to_numpy()
        keys = np.sort(
            (lines_per_doc.value_parent_indices().to_numpy() << 32 | line_ids)[
                has_word[line_ids]
            ]
        )
        return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(self))

    def word_counts(self, words: Sequence[str]) -> np.ndarray:
        """Count each of the normalized ``words`` per document, with a final column for all other words."""
        word_bins = pc.index_in(
            self._folded.dictionary, pa.array(words, pa.large_string())
        ).fill_null(len(words))
        return _histograms(
            word_bins.take(self._folded.indices).to_numpy()[self._word_ids],
            self.n_words,
            len(words) + 1,
        )

    def frequent_words(
        self, doc_mask: np.ndarray, min_share: float
    ) -> tuple[list[str], np.ndarray]:
        """Return normalized alphabetic words that reach ``min_share`` in the selected documents, and their counts."""
        word_ids = self._folded.indices.to_numpy()[
            self._word_ids[np.repeat(doc_mask, self.n_words)]
        ]
        counts = np.bincount(word_ids)
        frequent_ids = np.flatnonzero(counts >= min_share * len(word_ids))
        is_alphabetic = pc.match_substring_regex(
            self._folded.dictionary.take(frequent_ids), r"^[\pL\pM]+$"
        )
        frequent_ids = frequent_ids[is_alphabetic.to_numpy(zero_copy_only=False)]
        return (
            self._folded.dictionary.take(frequent_ids).to_pylist(),
            counts[frequent_ids],
        )

    def sound_documents(self) -> Iterator[tuple[str, np.ndarray]]:
        """Yield each language that has documents passing the base rules, with a mask selecting those documents."""
        languages = self.languages.to_numpy(zero_copy_only=False)
        for language in sorted(set(languages[~self.base_failed])):
            yield language, (languages == language) & ~self.base_failed

    def text_hashes(self, doc_mask: np.ndarray) -> np.ndarray:
        """Return the distinct text hashes of the selected documents in ascending order."""
        return np.unique(self._chunk["text_hash"].to_numpy()[doc_mask])

    def own_rows(self) -> Iterator[tuple[dict, np.ndarray]]:
        """Yield each distinct language row from the joined ``own`` column, with the indices of its documents."""
        if "own" in self._chunk.column_names:
            matched_indices = np.flatnonzero(self._chunk["own"].is_valid())
            language_ids = (
                self.languages.take(matched_indices)
                .dictionary_encode()
                .indices.to_numpy()
            )
            for indices in (
                matched_indices[language_ids == language_id]
                for language_id in np.unique(language_ids)
            ):
                yield self._chunk["own"][indices[0]].as_py(), indices

    def take(self, indices: np.ndarray) -> "_Profiles":
        return _Profiles(
            self._chunk.select(["text", "language"]).take(indices), self._rules
        )


def _build_profile_table(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Aggregate one row of counts per language with enough words, as input to ``_row_to_language_profile``.

    A first pass finds common word candidates to avoid shuffling the full vocabulary.
    """
    texts_df = docs.select(document_text(), _language_key().alias("language"))

    def build() -> DataFrame:
        candidates_df = stage(_find_common_word_candidates(texts_df, rules))
        major_rows, minor_df = _split_major_languages(candidates_df, rules)

        def count_features(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for stats in (_Profiles(chunk, rules) for chunk in chunks):
                rows = [*major_rows.values(), *(row for row, _ in stats.own_rows())]
                yield from _count_profile_features(
                    stats, {row["language"]: row["words"] for row in rows}
                )

        input_df = (
            texts_df
            if minor_df is None
            else _join_minor_language_profiles(texts_df, list(major_rows), minor_df)
        )
        counts_df = map_chunks(
            input_df,
            count_features,
            "language string, item long, step long, count long",
        )
        counts_df = stage(
            counts_df.groupBy("language", "item", "step").agg(
                F.sum("count").alias("count")
            )
        )
        class_window = Window.partitionBy("language", "item")
        reaches_median = F.sum("count").over(class_window.orderBy("step")) * 2 >= F.sum(
            "count"
        ).over(class_window)
        upper_half_df = (
            counts_df.filter("step IS NOT NULL")
            .withColumn("is_late", reaches_median)
            .filter("is_late")
        )
        medians_df = _collect_ordered_by_item(
            upper_half_df.groupBy("language", "item").agg(
                F.min("step").alias("medians")
            ),
            "medians",
        )
        word_counts_df = _collect_ordered_by_item(
            counts_df.filter("step IS NULL").withColumnRenamed("count", "uses"), "uses"
        )
        return candidates_df.join(medians_df, "language").join(
            word_counts_df, "language", "left"
        )

    return stage_result(build)


def _collect_ordered_by_item(df: DataFrame, col_name: str) -> DataFrame:
    """Collect a column's values into one list per language, ordered by ``item``."""
    return df.groupBy("language").agg(
        sort_array(collect_list(struct("item", col_name)))[col_name].alias(col_name)
    )


def _row_to_language_profile(row: Mapping, rules: QualityRules) -> LanguageProfile:
    class_shares = np.array(row["medians"]) + 0.5
    shares = {
        word: count / row["total"]
        for word, count in zip(row["words"], row["uses"] or [])
    }
    common_words = {
        word: share
        for word, share in shares.items()
        if share >= rules.common_word_share
    }
    word_shares = np.array(
        [*common_words.values(), max(0.0, 1 - sum(common_words.values()))]
    )
    return LanguageProfile(
        row["language"],
        class_shares / class_shares.sum(),
        list(common_words),
        word_shares,
    )


def _split_major_languages(
    df: DataFrame, rules: QualityRules
) -> tuple[dict[str, dict], DataFrame | None]:
    """Return rows meeting ``min_major_share`` keyed by language, and a DataFrame of the rest (``None`` if empty)."""
    num_languages, total_words = df.agg(
        F.count("*"), zeroifnull(F.sum("total"))
    ).first()
    rows = df.filter(col("total") >= rules.min_major_share * total_words).collect()
    major_rows = {row.language: row.asDict() for row in rows}
    return major_rows, (
        df.filter(~col("language").isin(list(major_rows)))
        if num_languages > len(major_rows)
        else None
    )


def _join_minor_language_profiles(
    texts_df: DataFrame, major_languages: list[str], minor_df: DataFrame
) -> DataFrame:
    """Join each text to its language's row in ``minor_df`` as ``own``. Texts in major languages skip the shuffle."""
    is_major = col("language").isin(major_languages)
    lookup_df = minor_df.select("language", struct("*").alias("own"))
    joined_df = salted_join(
        texts_df.filter(~is_major), lookup_df, ["language"], spread_by=["text"]
    )
    return texts_df.filter(is_major).unionByName(joined_df, allowMissingColumns=True)


def _find_common_word_candidates(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``total`` word count and a small superset of the common ``words`` for each language with enough text.

    Each chunk emits counts for words that reach half of ``common_word_share``. A word's omitted counts sum to less
    than that half, so a common word's emitted counts exceed the other half. At most 2 / share words can qualify.
    Each chunk also emits its distinct text hashes, capped at the number a profile requires.
    """
    half_share = rules.common_word_share / 2

    def emit_partial_counts(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for stats in (_Profiles(chunk, rules) for chunk in chunks):
            for language, doc_mask in stats.sound_documents():
                words, counts = stats.frequent_words(doc_mask, half_share)
                hashes = stats.text_hashes(doc_mask)[
                    : rules.min_reference_texts
                ].tolist()
                yield {
                    "language": [language] * (len(words) + 1 + len(hashes)),
                    "word": words + [None] * (1 + len(hashes)),
                    "text_hash": [None] * (len(words) + 1) + hashes,
                    "count": [
                        *counts,
                        stats.n_words[doc_mask].sum(),
                        *[0] * len(hashes),
                    ],
                }

    hashed_df = texts_df.withColumn("text_hash", xxhash64("text"))
    counts_df = map_chunks(
        hashed_df,
        emit_partial_counts,
        "language string, word string, text_hash long, count long",
    )
    counts_df = stage(
        counts_df.groupBy("language", "word", "text_hash").agg(
            F.sum("count").alias("count")
        )
    )
    totals_df = (
        counts_df.filter("word IS NULL")
        .groupBy("language")
        .agg(F.sum("count").alias("count"), F.count("text_hash").alias("texts"))
        .filter(
            (col("count") >= max(rules.min_reference_words, 1))
            & (col("texts") >= rules.min_reference_texts)
        )
    )
    candidates_df = counts_df.join(
        totals_df.selectExpr("language", "count AS total"), "language"
    )
    candidates_df = candidates_df.filter(col("count") >= col("total") * half_share)
    return candidates_df.groupBy("language", "total").agg(
        sort_array(collect_list("word")).alias("words")
    )


def _count_profile_features(
    stats: _Profiles, candidates: dict[str, list[str]]
) -> Iterator[ColumnBatch]:
    """Yield each language's document counts by class and share bin (``step``) and candidate word counts (null step)."""
    for language, doc_mask in stats.sound_documents():
        if language not in candidates:
            continue
        class_counts = stats.class_counts[doc_mask]
        share_bins = (
            class_counts
            * _SHARE_BINS
            // np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
        )
        flat_indices, doc_counts = np.unique(
            share_bins * len(CHARACTER_CLASSES) + np.arange(len(CHARACTER_CLASSES)),
            return_counts=True,
        )
        bin_ids, class_ids = np.divmod(flat_indices, len(CHARACTER_CLASSES))
        word_counts = stats.word_counts(candidates[language])[doc_mask, :-1].sum(axis=0)
        yield {
            "language": [language] * (len(flat_indices) + len(word_counts)),
            "item": np.concatenate([class_ids, np.arange(len(word_counts))]),
            "step": bin_ids.tolist() + [None] * len(word_counts),
            "count": np.concatenate([doc_counts, word_counts]),
        }


def _nearest_profile_distances(
    stats: _Profiles, references: Sequence[LanguageProfile]
) -> np.ndarray:
    """Return each document's minimum distance to any profile: characters in row 0, words in row 1."""
    char_distances, word_distances = np.full((2, len(stats)), np.nan)
    sample_sizes = stats.n_words / _WORDS_PER_CHARACTER_SAMPLE
    for _, class_shares, words, word_shares in references:
        word_counts = stats.word_counts(words)
        char_distances = np.fmin(
            char_distances,
            jensen_shannon_distance(stats.class_counts, class_shares, sample_sizes),
        )
        word_distances = np.fmin(
            word_distances,
            jensen_shannon_distance(word_counts, word_shares, stats.n_words),
        )
    return np.stack([char_distances, word_distances])


def _compute_quality_columns(
    stats: _Profiles, references: Sequence[LanguageProfile], rules: QualityRules
) -> ColumnBatch:
    major_profiles = {
        profile.language: profile
        for profile in references
        if profile.has_common_words(rules)
    }
    distances = _nearest_profile_distances(stats, list(major_profiles.values()))
    languages = stats.languages.to_numpy(zero_copy_only=False)
    has_word_profile = np.isin(languages, list(major_profiles))
    minor_groups = [
        (profile, np.flatnonzero(languages == profile.language))
        for profile in references
        if profile.language not in major_profiles
    ]
    for profile, indices in [
        *minor_groups,
        *(
            (_row_to_language_profile(row, rules), indices)
            for row, indices in stats.own_rows()
        ),
    ]:
        if len(indices):
            distances[:, indices] = np.fmin(
                distances[:, indices],
                _nearest_profile_distances(stats.take(indices), [profile]),
            )
            has_word_profile[indices] = profile.has_common_words(rules)
    char_distances, word_distances = distances
    char_distances[stats.class_counts.sum(axis=1) < rules.min_characters_to_compare] = (
        np.nan
    )
    word_distances[(stats.n_words < rules.min_words_to_compare) | ~has_word_profile] = (
        np.nan
    )
    exceeds_max_distance = (char_distances > rules.max_character_distance) | (
        word_distances > rules.max_word_distance
    )
    return {
        "n_words": stats.n_words,
        "word_chars": stats.word_chars(),
        "n_symbols": stats.n_symbols(),
        "n_dup_lines": stats.n_dup_lines(),
        "n_repeat_words": stats.n_repeat_words,
        "base_failed": stats.base_failed,
        "character_distance": np.ma.masked_invalid(char_distances),
        "word_distance": np.ma.masked_invalid(word_distances),
        "kept": ~(stats.base_failed | exceeds_max_distance),
    }


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character in PROSE_PUNCTUATION:
        return "punctuation"
    category = unicodedata.category(character)
    return _CATEGORY_CLASSES.get(category) or _CATEGORY_CLASSES.get(
        category[0], "other"
    )


def _histograms(bins: np.ndarray, lengths: np.ndarray, num_bins: int) -> np.ndarray:
    """Return one row of ``num_bins`` counts for each segment of ``bins``, with segment sizes given by ``lengths``."""
    flat_indices = np.repeat(np.arange(len(lengths)) * num_bins, lengths) + bins
    return np.bincount(flat_indices, minlength=len(lengths) * num_bins).reshape(
        -1, num_bins
    )


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)


def _language_key() -> Column:
    return coalesce(col("lang").cast("string"), lit(""))
