"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
}
_SYLLABLES = "ka lo mi ne su ra té ün po di the of Ba Zu".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 80) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, and duplicate rows and ids."""
    return [
        (900, None, "en", "web"),
        (901, "", None, None),
        (902, " \t\n\x0b\x0c\r", "en", ""),
        (903, "one", "en", "web"),
        (904, "😀 é   İ ß\x00 ▁x 漢字 <|endoftext|>  two  spaces ", "zh", "Ünï"),
        (905, generate_text(905, 60_000), "en", "books"),
        (906, "x" * 70_000, "en", "books"),
        (907, generate_text(907), "en", "web"),
        (907, generate_text(907), "en", "web"),
        (908, generate_text(908), "de", "web"),
        (908, generate_text(909), "de", None),
        (None, generate_text(910), "en", "web"),
        (-(2**63), generate_text(911), "en", "web"),
    ]


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables (empty by default), with extra columns to test name collisions."""
    for name, fields in _SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, schema)
        if name == "documents":
            lengths = [
                None if row["text"] is None else len(row["text"]) for row in rows
            ]
            table = table.append_column("n_chars", pa.array(lengths, pa.int64()))
        for extra_col in (
            "salt",
            "row",
            "kept",
            "score",
            "size",
            "ids",
            "digest",
            "label",
        ):
            table = table.append_column(
                extra_col, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, df.collect()))
