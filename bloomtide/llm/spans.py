"""Column expressions for spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element evaluation inside array functions."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the intervals of ``0..length`` not covered by ``spans``. The spans may overlap.

    Overlapping or adjacent spans are merged. N merged spans yield N + 1 gaps, so the first and last may be empty.
    """
    gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    gap_ends = F.concat(F.sort_array(spans["start"]), F.array(length))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(
        gaps,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == F.size(spans)),
    )


def redact(text: Column, spans: Column, marker: str) -> Column:
    """Replace each group of overlapping or adjacent ``spans`` with ``marker``. Offsets are in code points.

    The text is sliced as fixed-width UTF-32 to avoid scanning from the start for every slice.
    Each slice is temporarily prefixed with a space, since decoding would strip a leading byte-order mark.
    """

    def extract_gaps(utf32_bytes: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            gap_bytes = F.substring(
                utf32_bytes, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
            )
            return F.substr(
                F.decode(F.concat(F.encode(F.lit(" "), "UTF-32"), gap_bytes), "UTF-32"),
                F.lit(2),
            )

        return F.transform(gaps_between(spans, F.length(text)), decode_gap)

    return F.when(
        F.size(spans) > 0,
        F.array_join(bind_once(F.encode(text, "UTF-32"), extract_gaps), marker),
    ).otherwise(text)
