"""Bounded memory of words that tasks meet again and again."""

from __future__ import annotations

from collections.abc import Callable

MOST = 200_000
LONGEST = 40

_live: list[WordCache] = []


class WordCache(dict):
    """Values by word, made when a word is first met.

    Two generations bound the memory: when the young one is full, it becomes
    the old one, and words met again move back.  Long words are rare and not kept.
    """

    def __init__(self, make: Callable, most: int = MOST):
        super().__init__()
        self.make, self.most, self.old = make, most, {}

    def __missing__(self, word):
        value = self.old.get(word)
        if value is None:
            value = self.make(word)
        if len(word) <= LONGEST:
            if len(self) >= self.most:
                self._age()
            self[word] = value
        return value

    def _age(self) -> None:
        self.old = dict(self)
        self.clear()

    def keep(self, values: dict) -> None:
        """Add the values of up to ``most`` words."""
        if len(self) + len(values) > self.most:
            self._age()
        self.update(values)

    def forget(self) -> None:
        self.clear()
        self.old = {}


def keep_only(*caches: WordCache) -> None:
    """Empty the caches that another kind of work has left in this worker."""
    for cache in _live:
        if not any(cache is c for c in caches):
            cache.forget()
    _live[:] = caches
