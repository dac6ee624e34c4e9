"""A run-length text index: finds every long string that a collection of short passages holds twice.

The Burrows-Wheeler transform of repetitive text falls into few runs of equal letters. Wherever two neighbours of
the suffix array are preceded by the same letter, the pair of suffixes one letter earlier matches for one letter
more; so only the pairs at run ends have to be compared. Their match lengths are the samples from which one pass over
the text gives the matching statistics: at every byte, how long a string starting there also starts elsewhere.
"""

from __future__ import annotations

import numpy as np

from rillet.llm.buffers import SpanHasher

#: Most symbols (bytes and separators) of one index: two ranks and a position of 21 bits fit one sortable word.
MAX_SYMBOLS = 1 << 21
_LOW = np.uint64(MAX_SYMBOLS - 1)


def _first_ranks(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Suffix order by the first few letters, the group that starts at each place of it, and how many letters."""
    n = len(data)
    letters = np.bincount(data, minlength=256) > 0
    code = np.cumsum(letters).astype(np.uint64)  # 1 and up; 0 stands for a separator and all that follows it
    bits = int(code[-1]).bit_length()
    width = 42 // bits
    symbols = code[data]
    symbols[separators] = 0
    key, open_ended = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(width):
        symbol = np.zeros(n, np.uint64)
        symbol[: max(n - k, 0)] = symbols[k:]
        open_ended &= symbol > 0
        key = (key << np.uint64(bits)) | np.where(open_ended, symbol, np.uint64(0))
    packed = np.sort((key << np.uint64(21)) | np.arange(n, dtype=np.uint64))
    order = (packed & _LOW).astype(np.int64)
    key = packed >> np.uint64(21)
    # A suffix that meets a separator is unique, as separators differ; ties go by position, as separators do.
    return order, np.concatenate(([True], (key[1:] != key[:-1]) | ~open_ended[order[1:]])), width


def suffix_order(data: np.ndarray, separators: np.ndarray) -> np.ndarray:
    """Start positions in the order of their suffixes, by doubling the compared length.

    ``data`` ends with a separator. Separators sort before all letters and by position, so no two suffixes are equal.
    """
    n = len(data)
    if n > MAX_SYMBOLS:
        raise ValueError(f"an index holds at most {MAX_SYMBOLS} symbols, got {n}")
    order, opens, width = _first_ranks(data, separators)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
    while True:
        tied = np.flatnonzero(~(opens & np.append(opens[1:], True)))
        if not len(tied):
            return order
        places = order[tied]
        packed = np.sort((rank[places].astype(np.uint64) << np.uint64(42)) | (rank[places + width].astype(np.uint64) << np.uint64(21)) | places.astype(np.uint64))
        places = (packed & _LOW).astype(np.int64)
        order[tied] = places
        key = packed >> np.uint64(21)
        opens[tied] = np.concatenate(([True], key[1:] != key[:-1]))
        rank[places] = np.maximum.accumulate(np.where(opens[tied], tied, 0))
        width *= 2


def repeated_reach(passages: list[bytes], copied: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For the passages joined with one separator after each: up to where each byte's repeated strings reach.

    Returns ``reach`` (byte p is part of a string of ``length`` or more bytes that starts at another place too, if
    ``reach[p] > p``) and the start of each passage. Strings never cross passages. ``copied`` marks passages that the
    collection holds more than once: the index keeps one of them, and as the suffixes of its copies would stand beside
    its own, preceded by different separators, its start is a run end whose match is the whole passage.
    """
    sizes = np.array([len(p) for p in passages], np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    data = np.frombuffer(b"\0".join(passages) + b"\0", np.uint8)
    separators = starts[1:] - 1

    order = suffix_order(data, separators)
    before = data.astype(np.int64)
    before[separators] = -1 - np.arange(len(passages))
    before = before[order - 1]  # the transform; the first text's start is preceded by the last separator
    run_ends = np.flatnonzero(before[1:] != before[:-1])
    upper, lower = order[run_ends], order[run_ends + 1]
    stops = np.repeat(separators, sizes + 1)
    room = np.minimum(stops[upper] - upper, stops[lower] - lower)
    span_hash = SpanHasher(data)

    keep = room >= length
    upper, lower, room = upper[keep], lower[keep], room[keep]
    keep = span_hash(upper, upper + length) == span_hash(lower, lower + length)
    upper, lower, room = upper[keep], lower[keep], room[keep]
    matched = np.full(len(upper), length)
    step = 1 << int(room.max(initial=1)).bit_length()
    while step:
        longer = matched + step
        fits = np.flatnonzero(longer <= room)
        same = span_hash(upper[fits], upper[fits] + longer[fits]) == span_hash(lower[fits], lower[fits] + longer[fits])
        matched[fits[same]] += step
        step //= 2

    reach = np.zeros(len(data), np.int64)
    whole = copied & (sizes >= length)
    reach[starts[:-1][whole]] = separators[whole]
    np.maximum.at(reach, upper, upper + matched)
    np.maximum.at(reach, lower, lower + matched)
    return np.maximum.accumulate(reach), starts[:-1]
