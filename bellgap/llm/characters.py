"""Unicode letter and number classes that match those of tokenizer libraries.

The `regex` package adopts new Unicode versions well before tokenizer libraries do. Those libraries
treat newer letters as unassigned and group them with punctuation, so they split text differently.
Arrow uses the same version as they do, Unicode 16, so its tables define the classes here.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Maps each class to its ASCII ranges (matched first for speed) and its Arrow predicate.
_UNICODE_CLASSES = {
    r"\p{L}": ("a-zA-Z", pc.utf8_is_alpha),
    r"\p{N}": ("0-9", pc.utf8_is_numeric),
}


def compile_split_pattern(pattern: str) -> regex.Pattern:
    r"""Compile a pattern with `\p{L}` and `\p{N}` restricted to Arrow's Unicode version."""
    for class_name in _UNICODE_CLASSES:
        pattern = pattern.replace(class_name, _build_character_class(class_name))
    return regex.compile(pattern, regex.VERSION1)


def _build_character_class(class_name: str) -> str:
    """Build a nestable character class that excludes characters Arrow does not recognize."""
    ascii_ranges, is_known = _UNICODE_CLASSES[class_name]
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    chars = pa.array(
        regex.findall(class_name, code_points.decode("utf-32-le", "ignore"))
    )
    unknown = np.array(
        [ord(char) for char in chars.filter(pc.invert(is_known(chars))).tolist()]
    )
    if not len(unknown):
        return class_name
    runs = np.split(unknown, np.flatnonzero(np.diff(unknown) > 1) + 1)
    excluded_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    return f"[{ascii_ranges}[{class_name}--[{excluded_ranges}]]]"
