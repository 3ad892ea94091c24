"""A bounded memoisation cache for values that a task looks up repeatedly."""

from collections.abc import Callable, Hashable
from typing import Any


class MemoCache(dict):
    """A dict that computes and caches missing values, so cache hits run at plain dict speed.

    When full, it evicts the newest quarter of its entries. Common words tend to appear early, so older
    entries are more likely to be reused. Keys longer than ``max_key_length`` are never cached.
    """

    def __init__(
        self, compute: Callable[[Any], Any], capacity: int, max_key_length: int = 64
    ):
        self._compute = compute
        self._capacity = capacity
        self._longest_key = max_key_length

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                for _ in range((self._capacity + 3) // 4):
                    self.popitem()
            self[key] = value
        return value
