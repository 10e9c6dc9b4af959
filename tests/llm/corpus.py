"""Small synthetic text corpora for tests."""

import random

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_RNG = random.Random(0)
_VOCABULARY = [
    "".join(_RNG.choices(_SYLLABLES, k=1 + rank.bit_length() // 4))
    for rank in range(4_000)
]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]

# Null and duplicate ids, duplicate rows, and texts that are null, blank, or full of unusual characters.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-2, "One"),
    (-1, "two  WORDS"),
    (-1, "two  WORDS"),
    (-1, "the same id with another text"),
    (None, "A text without an id"),
    (None, None),
    (
        2**62,
        "\ufeffÉcole İstanbul ΟΔΟΣ 東京タワー 🙂\xa0no\u2003break\x1c\x85\0 it's 12,5%\n\n\nend ",
    ),
]


def generate_text(num_words, seed):
    """Generate one line of random words with a Zipf-like frequency distribution."""
    return " ".join(random.Random(seed).choices(_VOCABULARY, _WEIGHTS, k=num_words))


def replace_words(text, *positions, mark="edit"):
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(docs_df):
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = "row key origin result count document fingerprint shard leaks pii kept ratio runs cut position a.b".split()
    names += "decoded toxicity slot reason text_hash training component_id".split()
    return docs_df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in names])
