"""Words of many texts at once, as arrays of 64-bit codes.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with
A-Z lower-cased.  Texts are handled as one UTF-8 buffer, so no Python code
runs per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from chronoline.llm import staging
from chronoline.shipping import ship_by_value

ship_by_value(__name__)
ship_by_value(staging.__name__)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    codes: np.ndarray  # one 64-bit code per word, equal for equal words
    bounds: np.ndarray  # text i has the words bounds[i]:bounds[i + 1]
    lengths: np.ndarray  # UTF-8 bytes per word


def _word_bytes() -> np.ndarray:
    """Byte -> lower-cased byte for bytes inside words, 0 for all others."""
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
        table[low:high] = np.arange(low, high)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


WORD_BYTES = _word_bytes()


def _spaced_bytes() -> np.ndarray:
    """The same for words that only ASCII white space parts; one is added to each byte, so that NUL is no gap."""
    table = np.arange(1, 257, dtype=np.uint16)
    table[0x41:0x5B] += 0x20
    table[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = 0
    return table


SPACED_BYTES = _spaced_bytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_buffer(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, a newline after each, and each text's first byte."""
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    starts = np.zeros(len(data) + 1, np.int64)
    np.cumsum([len(d) + 1 for d in data], out=starts[1:])
    return np.frombuffer(b"\n".join(data) + b"\n", np.uint8), starts


def split_words(texts: list[str], inside: np.ndarray = WORD_BYTES) -> Words:
    buffer, starts = utf8_buffer(texts)
    return words_in(buffer, starts, inside)


def words_in(buffer: np.ndarray, starts: np.ndarray, inside: np.ndarray = WORD_BYTES) -> Words:
    """The words of texts in one buffer; ``inside`` maps each byte to its value in words, or 0 for a gap."""
    low = inside[buffer]
    held = low != 0
    edges = np.flatnonzero(held[1:] != held[:-1]) + 1
    if held[0]:
        edges = np.concatenate(([0], edges))
    first, last = edges[0::2], edges[1::2]
    # A polynomial hash of each word, taken from one running sum over the buffer.
    with np.errstate(over="ignore"):
        powers = np.full(len(low), _BASE)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        sums = np.zeros(len(low) + 1, np.uint64)
        np.cumsum(powers * low, out=sums[1:])
        powers = np.full(len(low), _INVERSE)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        codes = mix((sums[last] - sums[first]) * powers[first])
    return Words(codes, np.searchsorted(first, starts), last - first)


def ngram_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of the ``n`` words that start at each position (``len(codes) - n + 1`` of them)."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(codes) - n + 1, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(n):
            out = mix(out * _BASE + codes[k : len(codes) - n + 1 + k])
    return out
