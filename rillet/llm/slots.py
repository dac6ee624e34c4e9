"""Minimal perfect hashing of 64-bit keys: n distinct keys get the slots 0 to n - 1, held in a few flat arrays."""

from __future__ import annotations

import numpy as np

from rillet.llm.buffers import mix

#: Places for each key on a level; more places settle more keys at once and take more memory.
ROOM = 2
#: Two thirds of the keys or so settle on each level; more levels than this are only met by repeated keys.
MOST_LEVELS = 100


class SlotTable:
    """Slots of distinct keys. On each level a key that hashes to a place of its own takes it; the others go to the next level."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.size = len(keys)
        taken, left = 0, keys
        while len(left):
            if len(self.levels) == MOST_LEVELS:
                raise ValueError("keys are not distinct")
            place = self._place(left, len(self.levels), ROOM * len(left))
            alone = np.bincount(place, minlength=ROOM * len(left)) == 1
            # The slot of each place, or -1 where no key or several keys fall.
            self.levels.append(np.where(alone, np.cumsum(alone) - 1 + taken, -1))
            taken += int(alone.sum())
            left = left[~alone[place]]
        self.keys = np.zeros(self.size, np.uint64)
        self.keys[self._find(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, places: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(places)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for level, places in enumerate(self.levels):
            slots[open_] = places[self._place(keys[open_], level, len(places))]
            open_ = open_[slots[open_] < 0]
        return slots

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Slots of the keys; a key that the table was not built from raises ``KeyError``."""
        slots = self._find(keys)
        if len(slots) and ((slots < 0) | (self.keys[slots] != keys)).any():
            raise KeyError("key without a slot")
        return slots
