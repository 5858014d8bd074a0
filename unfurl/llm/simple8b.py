"""Simple-8b coding of unsigned integers into 64-bit words, encoded and decoded with numpy.

The top four bits of a word select how many numbers it packs and how wide each is; the remaining 60
bits hold them, the first number lowest. Numbers of more than 60 bits go to a list of escapes, and
their word holds the place in that list.
"""

from __future__ import annotations

import numpy as np

#: Numbers per word and bits per number, by selector. The last selector marks an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = 14


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack numbers; returns the words and the escapes, both ``uint64``."""
    numbers = numbers.astype(np.uint64)
    size = len(numbers)
    wide = numbers >> np.uint64(60) > 0
    escapes = numbers[wide]
    numbers[wide] = np.arange(len(escapes))
    selector = np.where(wide, ESCAPE, ESCAPE - 1).astype(np.uint8)
    # The densest word that can start at each place: all its numbers must fit. Widest to densest, so
    # the densest selector that fits is set last.
    for choice in range(ESCAPE - 2, -1, -1):
        count = int(COUNTS[choice])
        blocked = np.zeros(size + 1, np.int32)
        np.cumsum((numbers >= np.uint64(1 << int(WIDTHS[choice]))) | wide, out=blocked[1:])
        fits = blocked[count:] == blocked[:-count]
        if not fits.any():
            break
        selector[: len(fits)][fits] = choice
    step = COUNTS[selector].tolist()
    starts, at = [], 0
    while at < size:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for choice in np.unique(chosen):
        rows = np.flatnonzero(chosen == choice)
        shifts = np.arange(COUNTS[choice], dtype=np.uint64) * np.uint64(WIDTHS[choice])
        packed = numbers[starts[rows, None] + np.arange(COUNTS[choice])] << shifts
        words[rows] |= np.bitwise_or.reduce(packed, axis=1)
    return words, escapes


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The numbers that :func:`encode` packed, as ``uint64``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    numbers = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for choice in np.unique(selector):
        rows = np.flatnonzero(selector == choice)
        width = np.uint64(WIDTHS[choice])
        shifts = np.arange(COUNTS[choice], dtype=np.uint64) * width
        values = (words[rows, None] >> shifts) & ((np.uint64(1) << width) - np.uint64(1))
        first = ends[rows] - COUNTS[choice]
        numbers[first[:, None] + np.arange(COUNTS[choice])] = escapes[values] if choice == ESCAPE else values
    return numbers
