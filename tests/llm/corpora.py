"""Synthetic test corpora and pure-Python reference versions of shared operator logic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Extra columns whose names collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS_SCHEMA = (
    "row string, document string, found int, size string, score string, copies string, "
    "node int, label string, sections int, repeat int, `odd.name` string"
)
SYLLABLES = {
    "aa": ["th", "ing", "er", "ea", "wh", "ly"],
    "bb": ["sch", "ung", "ü", "keit", "pf", "tz"],
    "cc": ["при", "ве", "ст", "ов", "ый", "да"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "\0 a\0",
    "İ ß 😀 漢字 x y",
    "x" * 70_000,
]


def prose(rng: random.Random, words: int, lang: str = "aa") -> str:
    """Generate random text with the given word count in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` tuples, adding conflicting columns."""
    columns = ["doc_id", "text", "lang", "source"]
    records = [
        dict(zip(columns, row)) | {"row": "mine", "odd.name": "too"} for row in rows
    ]
    return make_df(
        spark, records, f"{DOCUMENTS_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}"
    ).coalesce(num_partitions)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern, (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
