"""Helpers for building small test corpora."""

import random
import re

from kithwork.workspace import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Synthetic edge cases for text splitting, counting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Padded,\tand  SPACED.\r\n\n\n",
    "no\xa0break\N{EM SPACE}em\N{IDEOGRAPHIC SPACE}wide\x85next\x1cfield \xa0 \nend",
    "we'll I'M they've 're 'r '' don't",
    "a<|endoftext|>b <|startoftext|> <|endoftext <|ENDOFTEXT|>",
    "İstanbul ΟΔΟΣ Straße ÉCOLE 漢字かな 👩\N{ZERO WIDTH JOINER}👧 \x00 \U00011de0 1234 ½",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(seed, n_words):
    """Generate sentences and lines of random pseudo-words. Texts from different seeds rarely share a phrase."""
    rng = random.Random(seed)
    syllables = "an be ci do er fu ga hi in jo ka lo mu ne or pa re si tu va".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [40, 3, 1])[0] for word in words
    ).rstrip()


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from texts or tuples.

    Texts are assigned sequential IDs. Trailing columns omitted from a tuple are filled with defaults.
    """
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded_rows = [row + (None, None, "en", "web")[len(row) :] for row in rows]
    return create_small_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def collect_by_key(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
