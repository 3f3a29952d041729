"""Small synthetic corpora and helpers for testing the text operators."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmail.sources.local import create_local_df

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Four words ONLY here",
    "four WORDS only here",
    " padded\N{NO-BREAK SPACE}word\x85with\x1codd  blanks  　x\n\n",
    "ÁRBOL árbol e\N{COMBINING ACUTE ACCENT} ΟΔΟΣ 日本語 🌻🌻 nul\0byte",
    "it's we'll THEY'RE 12345 x9 <|endoftext|> #$% a|b\r\nend ",
]

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "doc text_hash found computed calibration stratum key node label rank score row tokens "
    "n_words n_removed kept start length offset component_id shard"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def prose(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edited(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with random words deleted or replaced by one or two new words."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [f"x{rng.random()}"] * rng.randint(
            len(words) == 1, 2
        )
    return " ".join(words)


def generate_overlapping_docs(
    seed: int, n_docs: int, passage_words: int
) -> list[Document]:
    """Generate documents that mix shared passages with random text, plus edge cases."""
    rng = Random(seed)
    passages = [
        prose(rng, rng.randint(passage_words - 3, 3 * passage_words)) for _ in range(8)
    ]

    def generate_fragment() -> str:
        passage = rng.choice(passages).split(" ")
        start, end = sorted(rng.sample(range(len(passage) + 1), 2))
        filler = prose(
            rng, rng.randint(1, passage_words), vocabulary=rng.choice([2, 5000])
        )
        return rng.choice(
            [
                " ".join(passage),
                " ".join(passage[start:end]),
                passages[0],
                filler,
                filler,
            ]
        )

    def generate_text() -> str:
        return rng.choice(" \n").join(
            generate_fragment() for _ in range(rng.randint(1, 4))
        )

    texts = [generate_text() for _ in range(n_docs)]
    texts += [
        *rng.choices(texts, k=10),
        *EDGE_CASE_TEXTS,
        "ab " * 400,
        "ab " * 300,
        "é" * 700,
    ]
    rng.shuffle(texts)
    docs = list(enumerate(texts, start=-5))
    unshared_text = prose(rng, 3 * passage_words)
    return [
        *docs,
        *docs[:3],
        (docs[4][0], passages[1]),
        (None, passages[2]),
        *[(9000, unshared_text)] * 2,
    ]


def make_docs_df(spark: SparkSession, docs: list[Document]) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    docs_df = create_local_df(spark, docs, "doc_id long, text string").coalesce(3)
    return docs_df.withColumns(
        {"lang": F.lit("en")} | dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )
