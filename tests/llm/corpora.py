"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
import re

import pyarrow as pa

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "document",
    "kept",
    "score",
    "spans",
    "id_key",
    "text_key",
    "host",
    "n_words",
    "col",
    "group",
    "a.b",
)


def generate_words(seed: object, n_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return [
        "".join("klmnopqrst"[int(digit)] for digit in str(word_id)) + "u"
        for word_id in word_ids
    ]


def text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(generate_words(seed, n_words, vocabulary))


def split_words(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def ascii_lower(content: str | None) -> str:
    return (content or "").encode().lower().decode()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, unusual characters, very long texts, duplicate rows and duplicate ids."""
    duplicate_text = text("shared", 80)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "one\n"),
        (9006, "É é \x00 \x1c😀 ﻿  İ ß"),
        (9007, text("long", 40_000)),
        (9008, "x" * 200_000),
        (9009, "ha " * 5_000),
        (9010, duplicate_text),
        (9010, duplicate_text),
        (9010, text("same id", 70)),
        (9011, duplicate_text.replace(" ", "\n")),
        (None, duplicate_text),
        (None, text("no id", 60)),
        (None, None),
        (0, text("no id", 60)),
        (-(2**63), text("lowest", 60)),
        (2**63 - 1, text("lowest", 60)),
    ]


def make_documents(spark, rows, partitions: int = 3, **extra_columns):
    """Build a DataFrame from (doc_id, text) rows, adding ``extra_columns`` and all ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array([None] * len(rows), pa.string()),
        "n_chars": pa.array([len(row[1] or "") for row in rows], pa.int64()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)
