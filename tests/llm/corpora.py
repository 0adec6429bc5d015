"""Small test corpora. All words, ids and malformed bytes are synthetic."""

import random
import re
import string

SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "node",
    "record",
    "lines",
    "salt",
    "n_salts",
    "found",
    "grades",
    "row",
    "count",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def generate_text(seed, n_words):
    """Generate text that mixes a few common stop words with many rare, random words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text, n_edits, seed):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-1, None, None),
    (-2, "", "a"),
    (-3, " \t\r\n\x0b\x0c", "a"),
    (-4, "One", None),
    (-5, "Ünïcode ßpace \x00 漢字 😀 x\x85y <|endoftext|> it's", "b"),
    (-6, "x" * 50_000, "b"),
    (-7, generate_text("long", 30_000), "a"),
    (-8, generate_text("repeated", 80), "a"),
    (-8, generate_text("repeated", 80), "a"),
    (-9, generate_text("one id", 70), "a"),
    (-9, generate_text("two texts", 70), None),
    (None, generate_text("no id", 60), "b"),
    (None, None, None),
]


def table(spark, rows, n_partitions=3):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, "a")[:3] for row in rows]
    extra_cols = (f"map('{name}', 1) as {name}" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(padded_rows, SCHEMA)
        .coalesce(n_partitions)
        .selectExpr("*", *extra_cols)
    )


def sort_rows(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
