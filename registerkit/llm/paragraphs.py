"""Paragraph segmentation for text with or without hard-wrapped lines."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from registerkit.llm import arrays

# Lines longer than this many bytes are assumed not to be hard-wrapped.
MAX_WRAP_WIDTH = 120


class Paragraphs(NamedTuple):
    """Paragraphs, each with the index of its source text (``owner``) and its first line number."""

    texts: pa.Array
    owner: np.ndarray
    first_line: np.ndarray


def split_paragraphs(
    texts: pa.Array, max_wrap_width: int = MAX_WRAP_WIDTH
) -> Paragraphs:
    """Split texts into paragraphs, joining hard-wrapped lines.

    A line is joined to the next if it is at most ``max_wrap_width`` bytes, does not end a sentence,
    and both lines contain words. Blank lines and horizontal rules therefore separate paragraphs,
    even inside comments. Every line belongs to exactly one paragraph.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_counts = lines_by_text.value_lengths().to_numpy()
    line_numbers = arrays.concat_ranges(0, line_counts)

    def matches(strings: pa.Array, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)

    has_words = matches(lines, r"[0-9A-Za-z]|[^\x00-\x7f]")
    is_wrapped = has_words & (pc.binary_length(lines).to_numpy() <= max_wrap_width)
    is_wrapped[is_wrapped.nonzero()] = ~matches(lines.filter(is_wrapped), r"[.!?]\s*$")
    starts = np.flatnonzero(~(np.roll(is_wrapped, 1) & has_words & (line_numbers > 0)))
    paragraphs = pc.binary_join(
        pa.ListArray.from_arrays(np.append(starts, len(lines)), lines), "\n"
    )
    return Paragraphs(
        paragraphs, arrays.segment_ids(line_counts)[starts], line_numbers[starts]
    )
