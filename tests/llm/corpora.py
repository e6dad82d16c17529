"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracetide.llm.tables import CORPUS_SCHEMAS

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pe", "ra", "so", "ti"],
    "bb": ["sch", "ung", "ter", "bür", "zwe", "gen", "hof", "dam"],
    "cc": ["до", "ре", "ми", "фа", "соль", "ля", "си", "жу"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "key",
    "group",
    "label",
    "hash",
    "word",
    "n",
    "row",
    "count",
    "n_hit",
    "cell",
    "a.b",
)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS",
    "12 345 !!!",
    "Ünï\u00a0cödé İß ǅ 語\u3000 😀 e\u0301 \u2003 x\u0085\ny",
    "nul\x00byte \x1c it's\n\n <|endoftext|> 'll \r\nend. ",
    "x" * 30_000,
    generate_text(1, 60_000),
]
# The edge-case texts, plus a duplicate row, a duplicate ID with different text, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "One"),
    (4, "another text for this id"),
    (None, "no id at all"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    return spark.createDataFrame(
        _build_arrow_table("documents", map(document_row, rows))
    )


def document_row(row: Sequence) -> tuple:
    """Pad a row with nulls and append the text length to match the documents schema."""
    return (*row, *[None] * (4 - len(row)), None if row[1] is None else len(row[1]))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with the operators' internal columns."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def write_corpus(corpus_dir, **tables: Iterable[Sequence]) -> str:
    """Write the given tables to a corpus directory and return its path. Omitted tables are written empty."""
    for name in CORPUS_SCHEMAS:
        pq.write_table(
            _build_arrow_table(name, tables.get(name, [])),
            f"{corpus_dir}/{name}.parquet",
        )
    return str(corpus_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a corpus table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_split_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Lowercase A-Z and split the text into words, as a simple regex reference implementation."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def _build_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(CORPUS_SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
