"""Elias-Fano encoding of a non-decreasing sequence (Elias, 1974; Fano, 1971), with a select index as in Vigna, 2013.

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits of each are stored in a packed array. The high bits of the
i-th value are encoded as the number of zeros before the i-th set bit in a vector of fewer than ``3n`` bits. This takes
about ``2 + log2(u / n)`` bits per value, within one bit of the theoretical minimum.
"""

from dataclasses import dataclass

import numpy as np

# Number of set bits between position samples in the select index, so that select only scans a short range.
SELECT_STRIDE = 256


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack the low ``width`` bits of each value contiguously, least significant bit first."""
    bits = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_bits(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the values at indices ``[start, stop)`` from the output of ``pack_bits``."""
    bits = np.zeros((stop - start, 64), np.uint8)
    bits[:, :width] = _read_bits(packed, start * width, stop * width).reshape(
        stop - start, width
    )
    return np.packbits(bits, bitorder="little").view("<i8")


def _read_bits(packed: bytes, start: int, stop: int) -> np.ndarray:
    byte_slice = np.frombuffer(packed, np.uint8)[start // 8 : (stop + 7) // 8]
    return np.unpackbits(byte_slice, bitorder="little")[start % 8 :][: stop - start]


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of ``n`` values. ``samples`` holds the select index, as uint32 bit offsets into ``high``."""

    n: int
    low_width: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        n, max_value = len(values), int(values[-1])
        low_width = max(max_value // n, 1).bit_length() - 1
        set_bit_positions = (values >> low_width) + np.arange(n)
        high = np.zeros(set_bit_positions[-1] + 1, np.uint8)
        high[set_bit_positions] = 1
        samples = set_bit_positions[::SELECT_STRIDE].astype("<u4").tobytes()
        return cls(
            n,
            low_width,
            pack_bits(values, low_width),
            np.packbits(high, bitorder="little").tobytes(),
            samples,
        )

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values at indices ``[start, stop)``."""
        if not 0 <= start < stop <= self.n:
            raise IndexError(
                f"There are {self.n} values, and so none from {start} up to {stop}."
            )
        high_bits = self._select(start, stop) - np.arange(start, stop)
        return high_bits << self.low_width | unpack_bits(
            self.low, self.low_width, start, stop
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions in ``high`` of the set bits with ranks ``[start, stop)``."""
        samples = np.frombuffer(self.samples, "<u4")
        offset = int(samples[start // SELECT_STRIDE])
        end_sample = -(-stop // SELECT_STRIDE)
        end = (
            int(samples[end_sample])
            if end_sample < len(samples)
            else 8 * len(self.high)
        )
        return (
            offset
            + np.flatnonzero(_read_bits(self.high, offset, end))[
                start % SELECT_STRIDE :
            ][: stop - start]
        )
