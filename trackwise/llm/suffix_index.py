"""Search for words with one error, over the sorted suffixes of a vocabulary."""

from __future__ import annotations

import numpy as np

QUERIES = 1 << 14  # searched at once


class SuffixIndex:
    """An FM-index over words with an end mark after each.

    The suffixes of all words are sorted, so those that start with the same
    characters have consecutive ranks.  ``_before`` takes such an interval one
    character further to the front.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        characters, text = np.unique(text, return_inverse=True)
        self.text, self.kinds = text, len(characters)
        self.ends = np.flatnonzero(text == 0)
        self.sizes = np.diff(self.ends, prepend=-1) - 1
        self._word = np.repeat(np.arange(len(words)), self.sizes + 1)
        self._order = self._sorted_suffixes()
        earlier = text[self._order - 1]  # the first word follows the last end mark
        self._width = len(text) + 1
        self._earlier = earlier
        self._steps = np.sort(earlier * self._width + np.arange(len(text)))

    def _sorted_suffixes(self) -> np.ndarray:
        """Suffixes in order up to their end mark; equal ones in the order of the text."""
        ranks, left, span = self.text, self.ends[self._word] - np.arange(len(self.text)), 1
        while span <= self.sizes.max(initial=0):
            later = np.zeros(len(ranks), np.int64)
            later[:-span] = np.where(left[:-span] >= span, ranks[span:] + 1, 0)
            _, ranks = np.unique(ranks * (len(ranks) + 2) + later, return_inverse=True)
            span *= 2
        return np.argsort(ranks, kind="stable")

    def _before(self, characters, rank: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._steps, characters * self._width + rank)

    def _characters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The characters that stand before each interval's suffixes: number of the interval, character.

        Small intervals are read; for others all characters are tried.
        """
        sizes = high - low
        small = np.flatnonzero(sizes < self.kinds)
        sizes = sizes[small]
        ranks = np.repeat(low[small] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        read = np.unique(np.repeat(small, sizes) * self.kinds + self._earlier[ranks])
        large = np.flatnonzero(high - low >= self.kinds)
        pairs = np.concatenate([read, (large[:, None] * self.kinds + np.arange(self.kinds)).ravel()])
        pairs = pairs[pairs % self.kinds != 0]
        return pairs // self.kinds, pairs % self.kinds

    def _extended(self, at: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after ``left`` more characters, from place ``at`` of the text to the front."""
        low, high = low.copy(), high.copy()
        active, step = np.flatnonzero((left > 0) & (low < high)), 0
        while len(active):
            characters = self.text[at[active] - step]
            low[active], high[active] = self._before(characters, low[active]), self._before(characters, high[active])
            step += 1
            active = active[(left[active] > step) & (low[active] < high[active])]
        return low, high

    def near(self, queries: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of words one inserted, deleted or replaced character apart.

        ``queries`` are numbers of words.  The last ``exact`` characters of each have to
        match; the error is before them.
        """
        found = [self._near(queries[k : k + QUERIES], exact[k : k + QUERIES]) for k in range(0, len(queries), QUERIES)]
        pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *found]))
        left, right = pairs // len(self.ends), pairs % len(self.ends)
        return left[left != right], right[left != right]

    def _near(self, queries: np.ndarray, exact: np.ndarray) -> np.ndarray:
        at = self.ends[queries] - 1
        low, high = self._extended(at, exact, np.zeros(len(queries), np.int64), np.full(len(queries), len(self.ends)))
        at, left, found = at - exact, self.sizes[queries] - exact, []
        while len(queries):
            of, character = self._characters_before(low, high)
            new_low, new_high = self._before(character, low[of]), self._before(character, high[of])
            replaced = np.flatnonzero((left[of] > 0) & (character != self.text[at[of]]))
            shorter = np.flatnonzero(left > 0)
            changed = of[replaced]
            found += [
                self._whole_words(queries[of], at[of], left[of], new_low, new_high),
                self._whole_words(queries[changed], at[changed] - 1, left[changed] - 1, new_low[replaced], new_high[replaced]),
                self._whole_words(queries[shorter], at[shorter] - 1, left[shorter] - 1, low[shorter], high[shorter]),
            ]
            low, high = self._extended(at, np.minimum(left, 1), low, high)
            on = np.flatnonzero((left > 0) & (low < high))
            queries, at, left, low, high = queries[on], at[on] - 1, left[on] - 1, low[on], high[on]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def _whole_words(self, queries, at, left, low, high) -> np.ndarray:
        """Words that have nothing before the rest of the query, each with the query in one number."""
        low, high = self._extended(at, left, low, high)
        low, high = self._before(0, low), self._before(0, high)
        sizes = np.maximum(high - low, 0)
        steps = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.repeat(queries, sizes) * len(self.ends) + self._word[self._order[self._steps[steps]]]
