"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.frames import local_table
from kerbflow.sources.catalog import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING",
}

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vé", "dor", "ni", "pu", "語")
_COMMON_WORDS = ("the", "of", "and", "to", "in", "is")


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text in which about a third of the words are common English words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, changes: int) -> str:
    """Return ``text`` with ``changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), changes):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


# Null and empty texts, null and duplicate IDs, duplicate rows, and very long texts and words.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (904, "ONE"),
    (905, "É\u00a0é \x00 😀 ▁"),
    (None, generate_text(900, 40)),
    (None, generate_text(901, 40)),
    (None, None),
    (906, generate_text(901, 40)),
    (907, generate_text(902, 40)),
    (907, generate_text(902, 40)),
    (907, generate_text(903, 40)),
    (908, generate_text(904, 30_000)),
    (909, "z" * 70_000),
    (-5, generate_text(905, 40)),
    (2**62, generate_text(905, 40)),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame from ``(doc_id, text)`` pairs."""
    return local_table(spark, rows, "doc_id BIGINT, text STRING").repartition(
        num_partitions
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns or "*").collect()))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(statement).to_arrow_table()
