"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "\x00 nul \x00",
    "no break É é ß İ",
    "漢字だけの文章 😀 \U0010ffff",
    "x" * 70_000,
    "again " * 60_000,
]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema via Arrow."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def generate_words(
    count: int, rng: random.Random, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words of four to eight letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def generate_sentences(
    count: int,
    rng: random.Random,
    num_words: int = 10,
    alphabet: str = "abcdefghijklmnop",
) -> str:
    """Generate a text of `count` sentences, each with `num_words` random words."""
    return " ".join(
        " ".join(generate_words(num_words, rng, alphabet)) + "." for _ in range(count)
    )


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Lowercase ASCII letters only, then return all matches of `pattern`."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node ID."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components
