"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from candlemill.sources.literals import create_local_df
from tests.support import settings

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya zé ñu lö".split()
COMMON_WORDS = "the of and to in is it that for on".split()

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\n\t\r\x0b\x0c",
        "one",
        "\x00",
        "a b c\x85d\x1ce",
        "  two  spaces \n\n x ",
    ),
    *(
        "日本語のテキスト 😀👩‍👩‍👧 é",
        "it's we'll 'S 12345 ٣٤ <|endoftext|> ##x",
        "a" * 5000,
        "ab " * 30_000,
    ),
)

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """record document node root key draw bucket size load shard slot kept score n_words copies target rate
    shared firsts kept_bytes removed_spans token_ids decoded n_tokens language part event _salt a.b""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: Random, num_words: int, common_words: Sequence[str] = COMMON_WORDS
) -> str:
    """Generate sentences of synthetic words, with about a third drawn from ``common_words``."""

    def generate_word(position: int) -> str:
        is_common = rng.random() < 0.33
        word = (
            rng.choice(common_words)
            if is_common
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        return (
            word.capitalize()
            if position % 11 == 0
            else word + "." if position % 11 == 10 else word
        )

    return " ".join(map(generate_word, range(num_words)))


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with newly generated ones."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{rng.getrandbits(32)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""

    def build_row(
        doc_id: int | None,
        text: str | None,
        lang: str | None = "en",
        source: str | None = "web",
    ) -> tuple:
        return doc_id, text, lang, source, None if text is None else len(text)

    return create_local_df(
        spark, [build_row(*row) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a non-orderable map column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*",
        *(
            create_map(lit("own"), lit(name)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate a large dataset: no broadcast joins, multiple shuffle partitions and many Arrow batches per task."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with settings(spark, conf_overrides):
        yield
