"""Counts that describe a text's shape: words, symbols, letter classes, repeated lines and repeated word windows."""

from __future__ import annotations

import numpy as np

from rillet.llm.buffers import SpanHasher, Texts, mix, word_spans

SYMBOLS = b"#*$%&|<>"
#: Windows of this many words count as repeated if the text holds them twice.
WINDOW = 3
CLASSES = ("lower", "upper", "digit", "space", "symbol", "other mark", "beyond ASCII")


def _class_table() -> np.ndarray:
    table = np.full(256, 5, np.uint8)
    table[ord("a") : ord("z") + 1] = 0
    table[ord("A") : ord("Z") + 1] = 1
    table[ord("0") : ord("9") + 1] = 2
    table[[9, 10, 11, 12, 13, 32]] = 3
    table[list(SYMBOLS)] = 4
    table[128:] = 6
    return table


_CLASS = _class_table()
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one of the same owner, and which have an equal one anywhere in it."""
    keys = keys ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return later, shared


class Shape:
    """Per text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``classes`` (characters of each class)."""

    def __init__(self, texts: Texts):
        data, offsets, n = texts.data, texts.offsets, len(texts)
        starts, ends, self.first_word = word_spans(data, offsets)
        self.n_words = np.diff(self.first_word)
        span_hash = SpanHasher(data)
        self.word_hashes = span_hash(starts, ends)
        owner = np.repeat(np.arange(n), self.n_words)

        kind = _CLASS[data]
        letters = ~_CONTINUES[data]
        self.classes = np.stack([_per_text((kind == k) & letters, offsets) for k in range(len(CLASSES))], axis=1)
        self.word_chars = self.classes.sum(axis=1) - self.classes[:, 3]
        self.n_symbols = self.classes[:, 4]

        breaks = np.flatnonzero(data == 10)
        line_starts = np.union1d(offsets[:-1], breaks + 1)
        line_starts = line_starts[line_starts < len(data)]
        line_ends = np.append(line_starts[1:], len(data))
        line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_ends) else line_ends
        wordy = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[wordy], line_ends[wordy]
        line_owner = np.searchsorted(offsets, line_starts, "right") - 1
        later, _ = _repeats(span_hash(line_starts, line_ends), line_owner)
        self.n_dup_lines = np.bincount(line_owner[later], minlength=n)

        repeated = np.zeros(len(starts), bool)
        if len(starts) >= WINDOW:
            windows = len(starts) - WINDOW + 1
            keys = np.zeros(windows, np.uint64)
            for k in range(WINDOW):
                keys = keys * np.uint64(0x9E3779B97F4A7C15) + self.word_hashes[k : k + windows]
            whole = np.flatnonzero(owner[:windows] == owner[WINDOW - 1 :])
            _, shared = _repeats(keys[whole], owner[whole])
            for k in range(WINDOW):
                repeated[whole[shared] + k] = True
        self.n_repeat_words = _per_text(repeated, self.first_word)
