"""Bucket identifiers of long byte strings, built by doubling, and anchor positions chosen by content.

The identifier of the ``2k`` bytes at a position is made from the identifiers of the ``k`` bytes
there and of the ``k`` bytes that follow, so one pass per doubling gives every position of a text
the bucket of a long string without reading that string again.
"""

from __future__ import annotations

import numpy as np

#: Odd 64-bit multipliers that spread the bits of an identifier.
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)
SHIFT = np.uint64(29)
#: Bytes of the first, unrefined bucket.
FIRST_GRAM = 8


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One identifier from two, sensitive to their order."""
    out = left * MIX_A
    out ^= out >> SHIFT
    out += right
    out *= MIX_B
    out ^= out >> SHIFT
    return out


def first_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the eight bytes at every position of ``data`` (uint8)."""
    n = len(data) - FIRST_GRAM + 1
    words = np.ndarray((n,), dtype="<u8", buffer=data, strides=(1,))
    return combine(words, np.zeros(1, dtype=np.uint64))


def refine(buckets: np.ndarray, gram: int, length: int) -> np.ndarray:
    """Buckets of ``length``-byte strings from those of ``gram``-byte strings (gram <= length <= 2 * gram)."""
    step = length - gram
    return buckets.copy() if step == 0 else combine(buckets[:-step], buckets[step:])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def gram_for(length: int) -> int:
    """Length of the anchored string: the largest doubling of eight bytes that leaves room to choose an anchor."""
    gram = FIRST_GRAM
    while gram * 2 <= length * 2 // 3:
        gram *= 2
    return gram


#: Low bits of a ranking value that hold the position, so that the leftmost wins a tie.
PLACE = np.uint64(32)


class Buckets:
    """Anchors of some texts and the identifiers of the ``length``-byte strings around them.

    Every string of ``length`` bytes has one anchor: the position of the smallest first bucket
    among those whose ``gram`` bytes lie inside the string, the leftmost on a tie. It depends on
    the bytes of the string alone, so equal strings have their anchor at the same offset and the
    same ``gram`` bytes there. Texts are handled joined together, and strings that would run over
    the end of a text are left out. Positions count from the start of the joined texts.
    """

    def __init__(self, texts: list[bytes], length: int):
        gram = gram_for(length)
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        buckets = first_buckets(data)
        candidates = len(data) - gram + 1
        ranked = buckets[:candidates] >> PLACE << PLACE
        ranked |= np.arange(candidates, dtype=np.uint64)
        smallest = sliding_minimum(ranked, length - gram + 1)
        anchor = (smallest & np.uint64(2**32 - 1)).astype(np.int64)
        have = FIRST_GRAM
        while have < gram:
            buckets = refine(buckets, have, 2 * have)
            have *= 2
        strings = buckets
        while have < length:
            longer = min(2 * have, length)
            strings = refine(strings, have, longer)
            have = longer
        inside = np.ones(len(anchor) + 1, dtype=bool)
        for end in np.cumsum([len(text) for text in texts]).tolist():
            inside[max(0, end - length + 1) : end] = False
        inside[-1] = False
        change = np.r_[True, anchor[1:] != anchor[:-1], True]
        after_gap = np.r_[True, ~inside[:-1]]
        #: Identifier of the string starting at each position.
        self.strings = strings
        #: First and last start of the strings that share an anchor.
        self.first = np.flatnonzero(inside & (change | after_gap))
        self.last = np.flatnonzero(inside[:-1] & (change[1:] | ~inside[1:]))
        place = anchor[self.first]
        #: Bucket of the anchored bytes.
        self.bucket = buckets[place]
        shape = ((place - self.first) * (length + 1) + (self.last - self.first)).astype(np.uint64)
        #: Bucket of all bytes that the strings of an anchor cover.
        self.cover = combine(combine(strings[self.first], strings[self.last]), shape)
