"""Word shingling and bitmap filtering for set similarity."""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from sortdesk.llm.setsketch import mix64


@dataclass(frozen=True)
class Shingles:
    """Extracts ASCII-lowercased shingles of ``width`` words. Shorter text yields one shingle; blank text yields none.

    Input is UTF-8 bytes, so ``lower`` and ``split`` intentionally apply only to ASCII characters.
    """

    width: int

    def exact(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct shingles as tuples of words."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def hashed(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.width, len(word_hashes))):
            hashes = mix64(hashes[:-1]) + word_hashes[offset:]
        hashes = np.sort(hashes)
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap with two to four bits per element. A bit is set if an odd number of elements hash to it."""
    num_bits = max(1 << (2 * len(hashes) - 1).bit_length(), 64)
    counts = np.bincount(
        (hashes & np.uint64(num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(counts & 1).tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """Return a lower bound on the symmetric difference size of two sets, given each set's :func:`parity_bitmap`.

    A shared element flips the same bit in both bitmaps (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
    """
    blocks = np.frombuffer(one + other, np.uint8).reshape(-1, min(len(one), len(other)))
    return int.from_bytes(np.bitwise_xor.reduce(blocks).tobytes()).bit_count()
