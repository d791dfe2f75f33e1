"""Small synthetic corpora and helpers for tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from loanloom.frames import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\n",
    "x",
    "x",
    "12 34",
    "É é 😀 漢字\x00",
    "a\r\nb\x1c\x85c\n",
]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable | None = None
) -> DataFrame:
    texts = list(texts)
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_dataframe(
        spark,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's own columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*names, "count", "row", "key", "a.b", "_")}
    )


def random_words(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    edited_words = list(words)
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        edited_words[index] = f"edit{seed}x{index}"
    return edited_words


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    return {row[key]: row for row in df.collect()}


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_texts(data_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
