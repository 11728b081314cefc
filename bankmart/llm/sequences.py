"""Fingerprints of words, word sequences and byte strings, computed on whole arrays."""

from __future__ import annotations

import numpy as np

#: White space between words: tab, line feed, vertical tab, form feed, carriage return, space.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: A random 64-bit number for every byte value.
BYTE_CODES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
#: Byte values with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

LOW_HALF = np.uint64(0xFFFFFFFF)
HIGH_HALF = np.uint64(0xFFFFFFFF00000000)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Fingerprints:
    """64-bit fingerprints of any stretch of a sequence in constant time per stretch.

    A polynomial in an odd multiplier modulo 2**64; the multiplier has an inverse, by
    which a stretch's value is made independent of where it starts.
    """

    def __init__(self, multiplier: int = 0x9E3779B97F4A7C15):
        self.multiplier = np.uint64(multiplier)
        self.inverse = np.uint64(pow(multiplier, -1, 2**64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) <= n:
            size = 1 << int(n).bit_length()
            for name, factor in (("up", self.multiplier), ("down", self.inverse)):
                powers = np.full(size, factor, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def sums(self, symbols: np.ndarray) -> np.ndarray:
        """Running sums that ``stretch`` reads; one longer than the sequence."""
        self._powers(len(symbols))
        out = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * self.up[:len(symbols)], out=out[1:])
        return out

    def stretch(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def windows(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of all stretches of one length, in order of their starts."""
        n = len(sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((sums[length:] - sums[:n]) * self.down[:n])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in UTF-8 bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def word_codes(data: np.ndarray, prints: Fingerprints) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit code for each word, with the words' start and end offsets."""
    starts, ends = word_bounds(data)
    return prints.stretch(prints.sums(BYTE_CODES[data]), starts, ends), starts, ends


def shingle_set(data: np.ndarray, words: int, prints: Fingerprints) -> np.ndarray:
    """Sorted distinct codes of the word sequences of one length, case of A-Z ignored.

    A text with fewer words counts as one sequence; a text without words has none.
    """
    codes = word_codes(LOWER[data], prints)[0]
    if len(codes) == 0:
        return codes
    return np.unique(prints.windows(prints.sums(codes), min(words, len(codes))))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark the positions below ``n`` that lie in any of the half-open ranges."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, np.minimum(starts, n), 1)
    np.add.at(steps, np.minimum(ends, n), -1)
    return np.cumsum(steps[:-1]) > 0


def utf8(value) -> np.ndarray:
    """The bytes of an Arrow string scalar; none for NULL."""
    return np.frombuffer(value.as_buffer() or b"", dtype=np.uint8) if value.is_valid else np.zeros(0, np.uint8)
