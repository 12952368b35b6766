"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

_SYLLABLES = ("ka", "lo", "mi", "ré", "tu", "ben", "sha", "ün", "dor", "pe", "xi", "va")
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Column names the operators use internally, plus two that require quoting.
CLASHING_COLUMNS = (
    *(
        "key",
        "_key",
        "_fields",
        "row",
        "data",
        "weight",
        "rank",
        "salt",
        "turn",
        "count",
    ),
    *("label", "root", "pretoken", "size", "end", "a.b", "with space"),
)


def random_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    separators = [" "] * 9 + [". ", ".\n"]
    return "".join(
        rng.choice(WORDS) + rng.choice(separators) for _ in range(num_words)
    ).strip()


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, random_prose(1)),
    (1, random_prose(1)),
    (1, random_prose(2)),
    (-7, random_prose(3)),
    (2**62, random_prose(3)),
    (None, random_prose(3)),
    (None, random_prose(4)),
    (None, None),
    (5, None),
    (5, ""),
    (6, " \t\r\n\x0b\x0c "),
    (7, "one"),
    (8, "Two  WORDS"),
    (9, "İSTANBUL ΟΔΟΣ é   中文 😀\x00 it's <|endoftext|> 12³"),
    (10, random_prose(5, 60_000)),
    (11, "x" * 30_000),
]


def make_documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(_to_arrow_table(rows)).repartition(3)


def with_clashing_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` and ``extra_columns``, each with its name as a literal value."""
    return docs.withColumns(
        {name: F.lit(name) for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def assert_passed_through(result: DataFrame) -> None:
    """Assert that the ``CLASHING_COLUMNS`` added by :func:`with_clashing_columns` are unchanged."""
    passthrough_df = result.select(*(f"`{name}`" for name in CLASHING_COLUMNS))
    assert set(map(tuple, passthrough_df.collect())) == {CLASHING_COLUMNS}


def write_corpus(
    corpus_dir: Path, rows: Iterable[Document], labels: Iterable[tuple] = ()
) -> str:
    """Write ``documents`` and ``labels`` (doc_id, quality, toxic) and return their directory."""
    docs = _to_arrow_table(rows)
    nulls = pa.nulls(len(docs), pa.string())
    lengths = pa.array(
        [text and len(text) or None for text in docs["text"].to_pylist()], pa.int64()
    )
    for name, column in {"lang": nulls, "source": nulls, "n_chars": lengths}.items():
        docs = docs.append_column(name, column)
    pq.write_table(docs, corpus_dir / "documents.parquet")
    schema = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
    records = [dict(zip(schema.names, label)) for label in labels]
    pq.write_table(pa.Table.from_pylist(records, schema), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def read_documents(corpus_dir: str) -> list[Document]:
    """Read a corpus as (doc_id, text) pairs, replacing null text with an empty string."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"] or "") for row in rows]


def _to_arrow_table(rows: Iterable[Document]) -> pa.Table:
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return pa.Table.from_pylist(
        records, pa.schema({"doc_id": "int64", "text": "string"})
    )
