"""Grammar compression of id sequences: frequent pairs of ids become new ids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAST_COUNT = 4  # a rule takes as much space as three ids
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 18


def _frequent_pairs(ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of ``places`` where a frequent pair starts, which one it is, and the frequent pairs with their counts."""
    pairs = (ids[places].astype(np.uint64) << np.uint64(32)) | ids[places + 1]
    slots = ((pairs * _SPREAD) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
    some = np.flatnonzero(np.bincount(slots, minlength=1 << _SLOT_BITS)[slots] >= LEAST_COUNT)  # the rest is too rare
    kinds, which, counts = np.unique(pairs[some], return_inverse=True, return_counts=True)
    often = counts >= LEAST_COUNT
    number = np.cumsum(often) - 1
    held = often[which]
    return places[some[held]], number[which[held]], np.stack([kinds[often], counts[often].astype(np.uint64)], 1)


@dataclass
class Grammar:
    """``sequence`` holds ids and numbers of rules from ``first`` on; rule k stands for the pair ``rules[k]``.

    ``lengths`` says how many ids each rule stands for.  ``rounds`` has the number
    of rules after each round; a rule uses only ids and rules of earlier rounds.
    """

    first: int
    sequence: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    rounds: list[int]

    def expanded_lengths(self) -> np.ndarray:
        """How many ids each sign of the sequence stands for."""
        rule = self.sequence.astype(np.int64) - self.first
        return np.where(rule < 0, 1, self.lengths[np.maximum(rule, 0)] if len(self.lengths) else 1)

    def expand(self, signs: np.ndarray) -> np.ndarray:
        """The ids that signs of the sequence stand for."""
        for low in reversed([0, *self.rounds[:-1]] if self.rounds else []):
            new = signs >= self.first + low
            ends = np.cumsum(new + 1)
            out = np.empty(ends[-1] if len(ends) else 0, np.uint32)
            out[ends - 1] = signs
            pair = self.rules[signs[new] - (self.first)]
            out[ends[new] - 2], out[ends[new] - 1] = pair[:, 0], pair[:, 1]
            signs = out
        return signs

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` to ``stop``, without expanding what lies outside."""
        ends = np.cumsum(self.expanded_lengths())
        low, high = np.searchsorted(ends, [start, stop - 1], "right") if stop > start else (0, -1)
        before = ends[low - 1] if low else 0
        return self.expand(self.sequence[low : high + 1])[start - before : stop - before]


def compress(ids: np.ndarray, first: int) -> Grammar:
    """Replace pairs by rules until none comes often enough to save space.

    Each round gives every frequent pair a rule.  Where two overlap, the more
    frequent one is replaced; among equals the choice is mixed, so that repeated
    passages shrink by a third or more in each round.  A pair that is rare stays rare, so
    later rounds look only at pairs that were frequent or hold a new rule.
    """
    sequence, rules, lengths, rounds = ids.astype(np.uint32), np.empty((0, 2), np.uint32), np.empty(0, np.int64), []
    places = np.arange(len(sequence) - 1)
    while len(places):
        places, which, kinds = _frequent_pairs(sequence, places)
        if not len(places):
            break
        mixed = ((which + 1).astype(np.uint64) * _SPREAD >> np.uint64(33)).astype(np.int64)
        own = (kinds[which, 1].astype(np.int64) << 32) + 2 * mixed + places % 2
        overlap = np.diff(places) == 1
        taken = np.ones(len(places), bool)
        taken[1:] &= ~overlap | (own[1:] > own[:-1])
        taken[:-1] &= ~overlap | (own[:-1] >= own[1:])
        others, places, which = places[~taken], places[taken], which[taken]
        used, which = np.unique(which, return_inverse=True)
        pairs = np.stack([kinds[used, 0] >> np.uint64(32), kinds[used, 0] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        sequence[places] = first + len(rules) + which
        sequence = np.delete(sequence, places + 1)
        earlier = np.searchsorted(places + 1, others)  # how many ids before each place are gone
        others = (others - earlier)[np.append(places + 1, -1)[earlier] != others]
        new = places - np.arange(len(places))
        later = np.zeros(len(sequence), bool)
        for some in (others, new, np.maximum(new - 1, 0)):
            later[some] = True
        places = np.flatnonzero(later[:-1])
        inner = pairs.astype(np.int64) - first
        sizes = np.where(inner < 0, 1, lengths[np.maximum(inner, 0)] if len(lengths) else 1).sum(1)
        rules, lengths = np.concatenate([rules, pairs]), np.concatenate([lengths, sizes])
        rounds.append(len(rules))
    return Grammar(first, sequence, rules, lengths, rounds)
