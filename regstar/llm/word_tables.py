"""Numbering of the words a Python worker has met, so that each is worked on once."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np


_held: dict[Hashable, Any] = {}


def kept(name: Hashable, make: Callable[[], Any]) -> Any:
    """A model with its word memory, kept from task to task; a worker holds one at a time."""
    if name not in _held:
        release()
        _held[name] = make()
    return _held[name]


def release() -> None:
    """Free the model of an earlier operator, for tasks that need the memory."""
    _held.clear()


class WordNumbers(dict):
    """Word -> number in order of first sight; ``fresh`` lists words not worked on yet."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def slices(texts: Iterable[str | None], most_chars: int = 700_000) -> Iterator[list[str]]:
    """Whole texts (null: empty) in lists of about ``most_chars`` characters, at least one each."""
    held: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > most_chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text) + 50
    if held:
        yield held


def gather(flat: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs ``flat[first[i]:first[i] + count[i]]``, one after the other."""
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(first - (ends - count), count)]
