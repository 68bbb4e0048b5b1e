"""Reading texts inside a task, a bounded amount at a time."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Kinds of characters, as bits. Letters of scripts without case count as lower case.
LOWER, UPPER, DIGIT = 1, 2, 4


def iter_texts(column: pa.Array) -> Iterator[str]:
    """The column's texts, decoded one by one rather than all at once."""
    return (text.as_py() or "" for text in column)


def batch_by_chars(texts: Iterable[str], chars: int) -> Iterator[list[str]]:
    """Consecutive whole texts, gathered until they hold ``chars`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_char_class_table() -> np.ndarray:
    """For every code point, LOWER, UPPER, DIGIT or 0."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    tests = [
        np.strings.isupper(characters),
        np.strings.isalpha(characters),
        np.strings.isdigit(characters),
    ]
    return np.select(tests, np.uint8([UPPER, LOWER, DIGIT]), np.uint8(0))
