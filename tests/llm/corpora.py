"""Small synthetic corpora for tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, plus one that needs escaping.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "rest",
    "row",
    "block",
    "to",
    "c0",
    "c1",
    "kept",
    "spans",
    "n_words",
    "hint",
    "count",
    "a.`b",
)
SYLLABLES = ("ka", "lo", "Mi", "ne", "ré", "su", "ßa", "ti", "語", "vo", "🙂")


def generate_text(seed: object, num_words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(str(seed))
    words = (
        _word(rng.randrange(vocabulary)) + rng.choice("       \n\t")
        for _ in range(num_words)
    )
    return "".join(words).rstrip()


def edited(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_corpus() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with unique texts, exact and near duplicates, shared passages and edge cases."""
    passage = generate_text("passage", 70)
    original = generate_text("original", 200)
    texts = [generate_text(i, 20 + 7 * i) for i in range(25)]
    texts += [
        original,
        original,
        original.upper(),
        *(edited(original, edits, edits) for edits in range(1, 9)),
    ]
    texts += [
        f"{generate_text(-i, 30 + i)} {passage} {generate_text(f'after{i}', i)}"
        for i in range(6)
    ]
    texts += [
        f"{passage}\n{passage}",
        passage.replace(" ", " \r\n "),
        passage[:120],
        "é" + passage[3:200],
    ]
    texts += [
        None,
        None,
        "",
        " \n\t ",
        "one",
        "one",
        "One two",
        "a\u00a0b \x00 c\x1fd",
        "x" * 700,
        "x" * 333,
    ]
    texts += [
        "ha " * 400,
        "ha ho " * 90,
        "same line\nsame line\n\n \n \nsame line\r\n",
        generate_text("long", 30_000),
    ]
    random.Random(0).shuffle(texts)
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    duplicate_row = (1000, generate_text("repeated", 80))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (1000, generate_text("same id", 60)),
        (None, original),
        (None, generate_text("no id", 60)),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, adding columns whose names collide with the operators' internal columns."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def bag(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _word(word_id: int) -> str:
    quotient, remainder = divmod(word_id, len(SYLLABLES))
    return (_word(quotient) if quotient else "") + SYLLABLES[remainder]
