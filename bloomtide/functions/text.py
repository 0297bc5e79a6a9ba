"""Korean text helpers for the legacy CP949 encoding and for normalising text before comparison."""

from __future__ import annotations

import unicodedata
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bloomtide.session import scoped_settings

UTF8 = "UTF-8"
# The JVM's name for Windows code page 949. Its "cp949" and "EUC-KR" lack extended Hangul such as 똠.
CP949 = "x-windows-949"

# ASCII and precomposed Hangul syllables are CP949-encodable and already in NFC. They cover nearly all input.
_UNCOMMON_CHARACTER = r"[^\x00-\x7F가-힣]"


def enable_legacy_charsets(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow plans built inside this context to use CP949 and to replace malformed or unmappable characters."""
    return scoped_settings(
        spark,
        {
            "spark.sql.legacy.javaCharsets": "true",
            "spark.sql.legacy.codingErrorAction": "true",
        },
    )


def has_uncommon_characters(text: Column) -> Column:
    return text.rlike(_UNCOMMON_CHARACTER)


def only_cp949(text: Column) -> Column:
    """Remove characters that CP949 cannot encode. Must be used inside ``enable_legacy_charsets``.

    The encoder replaces these characters with ``?``, so the text is first split on existing question marks
    to preserve them. Private-use characters are also removed because their meaning is not portable.
    """

    def drop_unmappable(segment: Column) -> Column:
        return F.replace(F.decode(F.encode(segment, CP949), CP949), F.lit("?"))

    segments = F.split(F.regexp_replace(text, r"\p{Co}", ""), r"\?")
    cleaned = F.array_join(F.transform(segments, drop_unmappable), "?")
    return F.when(has_uncommon_characters(text), cleaned).otherwise(text)


def remove_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{IsWhite_Space}", "")


def _normalise_nfc_batch(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    normalised = [
        unicodedata.normalize("NFC", text) for text in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalised, texts.type).take(encoded.indices)


def normalise_nfc(text: Column) -> Column:
    """Normalise to Unicode NFC, once per distinct value in a batch. Uses a UDF as Spark has no built-in."""
    return F.arrow_udf(_normalise_nfc_batch, "string")(text)
