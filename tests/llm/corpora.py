"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' temporary columns.
COLLIDING_COLUMNS = [
    "row",
    "key",
    "rank",
    "repeat",
    "salt",
    "id",
    "_rank",
    "text_hash",
    "scan",
    "copy",
    "odd.name",
]


def generate_text(
    rng: random.Random, num_words: int, vocab_size: int = 5000, prefix: str = "w"
) -> str:
    """Generate random words, with frequencies heavily skewed toward the start of the vocabulary."""
    return " ".join(
        f"{prefix}{int(vocab_size ** rng.random())}" for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, blank text, very long text, a duplicate row and a duplicate ID."""
    return [
        (9001, None, "a"),
        (9002, "", "a"),
        (9003, " \t\r\n", None),
        (9004, generate_text(random.Random(0), 60_000), "b"),
        (9005, "twice the very same row", "b"),
        (9005, "twice the very same row", "b"),
        (9006, "one id", "a"),
        (9006, "and another text under it", "b"),
        (None, "a row without an id", "a"),
        (None, None, None),
        (-7, "Ünï çode \x00 　 😀", "é"),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text, source) DataFrame with extra columns to test for name collisions."""
    df = spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA).coalesce(3)
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in COLLIDING_COLUMNS)
    )


def assert_extra_columns_unchanged(rows: Sequence) -> None:
    """Assert that the ``COLLIDING_COLUMNS`` of collected rows still have the values set by ``make_documents``."""
    assert all(row[name] == f"own {name}" for row in rows for name in COLLIDING_COLUMNS)


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component by merging sets."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
