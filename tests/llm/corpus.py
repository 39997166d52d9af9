"""Helpers for building small test corpora. All languages, texts and addresses are synthetic."""

import random
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import find_connected_components

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "en": "th he in er an wh ou ea ly sh ing",
    "de": "sch ein ung ge ü ä ß keit ver pf tz",
    "fr": "é è eau oi que ç eux ai elle ier ré",
}
# Column names that the operators use internally.
CLASHING_NAMES = (
    "shard block vector rank score length offset piece lot part place key host path tokens "
    "text_hash copies rate language confidence fingerprint shingles content payload value found"
).split()

_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate random text in a synthetic language, with two to four syllables per word."""
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with randomly chosen words replaced by generated ones."""
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, plus one whose name needs quoting."""
    names = [name for name in (*CLASHING_NAMES, "odd.name") if name not in df.columns]
    return df.select("*", *(lit(name).alias(name) for name in names))


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for name, fields in _TABLE_SCHEMAS.items():
        rows = [dict(zip(fields, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    """Return the word shingles. A non-empty text shorter than `shingle_size` yields one."""
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def cluster_by_brute_force(
    docs: Iterable[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    """Compare all pairs and return each document's ID, shingle count, component ID and degree."""
    shingle_sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in docs}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if (overlap := len(left & right))
        and overlap >= Fraction(threshold) * (len(left) + len(right) - overlap)
    ]
    component_ids = {
        doc_id: min(component)
        for component in find_connected_components(edges)
        for doc_id in component
    }
    endpoints = [doc_id for edge in edges for doc_id in edge]
    return sorted(
        (n, len(shingles), component_ids.get(n, n), endpoints.count(n))
        for n, shingles in shingle_sets.items()
    )
