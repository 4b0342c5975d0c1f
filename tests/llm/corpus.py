"""Small corpora in synthetic languages, and edge-case rows that every operator must handle."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "north": "th he in er an re on at ing tion".split(),
    "south": "ción es os ar do que mi ña ra co".split(),
    "east": "ст но то на ен ов ни ра во ко".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "one two",
    "one two",
    "12345 !!!",
    "a\x00b \x00",
    "É é 😀 漢字 é",
    "x" * 70_000,
    "\n" * 500,
]


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_near_duplicate(rng: Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of `text` with random words replaced, deleted or inserted."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"w{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def create_documents_df(spark, texts, langs=None):
    """Create a documents DataFrame with three partitions and sequential IDs starting at 0."""
    langs = langs or ["north"] * len(texts)
    rows = [
        (doc_id, text, lang, f"site{doc_id % 7}", len(text or ""))
        for doc_id, (text, lang) in enumerate(zip(texts, langs, strict=True))
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns that may collide with an operator's internal ones, and one whose name needs escaping."""
    return df.select("*", *(F.lit("mine").alias(name) for name in (*names, "a.b`c")))


def load_sample_texts(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def collect_sorted_by_id(df, key="doc_id"):
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key])
    )
