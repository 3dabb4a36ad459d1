"""Minimal PNG codec for density maps: decode 8-bit colour images and encode RGB images in independent strips."""

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

_RGB, _INDEXED, _RGBA = 2, 3, 6
_BYTES_PER_PIXEL = {_RGB: 3, _INDEXED: 1, _RGBA: 4}
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4
# Approximate number of pixels to unfilter per block.
_BLOCK_PIXELS = 1 << 22
_HEADER_FORMAT = ">IIBBBBB"
_ADLER_BASE = 65521


class CorruptImageError(ValueError):
    """Raised when PNG data is truncated, corrupt or in an unsupported format."""


def decode(data: bytes, strip_rows: int) -> Iterator[np.ndarray]:
    """Decode a PNG from top to bottom, yielding strips of ``strip_rows`` rows as 0xRRGGBB arrays.

    Alpha is dropped without blending. May raise ``CorruptImageError`` after yielding some strips.
    """
    chunks = _read_chunks(data)
    if len(chunks.get(b"IHDR", b"")) != struct.calcsize(_HEADER_FORMAT):
        raise CorruptImageError("no header")
    width, height, depth, mode, *methods = struct.unpack(
        _HEADER_FORMAT, chunks[b"IHDR"]
    )
    if (
        not (0 < width < 2**31 and 0 < height < 2**31)
        or depth != 8
        or mode not in _BYTES_PER_PIXEL
        or any(methods)
    ):
        raise CorruptImageError("not an 8-bit, non-interlaced colour image")

    bpp, prev_row = _BYTES_PER_PIXEL[mode], 0
    block_rows = strip_rows * max(1, _BLOCK_PIXELS // (strip_rows * width))
    for scanlines in _inflate(
        chunks.get(b"IDAT", b""), height, 1 + width * bpp, block_rows
    ):
        block = _unfilter(
            scanlines[:, 0], scanlines[:, 1:].reshape(-1, width, bpp), prev_row
        )
        prev_row = block[-1]
        for start in range(0, len(block), strip_rows):
            strip = block[start : start + strip_rows]
            yield (
                _look_up(strip[..., 0], chunks.get(b"PLTE", b""))
                if mode == _INDEXED
                else _pack_rgb(strip)
            )


def compress_strip(pixels: np.ndarray) -> tuple[bytes, int, int]:
    """Deflate 0xRRGGBB rows into a concatenable strip, returning its bytes, Adler-32 checksum and raw length."""
    channels = pixels.astype(">u4").view(np.uint8).reshape(len(pixels), -1, 4)[:, :, 1:]
    raw = np.pad(channels.reshape(len(pixels), -1), ((0, 0), (1, 0))).tobytes()
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    return (
        compressor.compress(raw) + compressor.flush(zlib.Z_FULL_FLUSH),
        zlib.adler32(raw),
        len(raw),
    )


def join_strips(
    width: int, height: int, strips: Iterable[tuple[bytes, int, int]]
) -> bytes:
    """Assemble a complete PNG from ``compress_strip`` results, ordered from top to bottom."""
    stream, adler_a, adler_b = [b"\x78\x9c"], 1, 0
    for compressed, checksum, length in strips:
        stream.append(compressed)
        adler_b = (adler_b + (checksum >> 16) + length * (adler_a - 1)) % _ADLER_BASE
        adler_a = (adler_a + (checksum & 0xFFFF) - 1) % _ADLER_BASE
    stream += [
        zlib.compressobj(wbits=-zlib.MAX_WBITS).flush(),
        struct.pack(">HH", adler_b, adler_a),
    ]
    header = _chunk(
        b"IHDR", struct.pack(_HEADER_FORMAT, width, height, 8, _RGB, 0, 0, 0)
    )
    return SIGNATURE + header + _chunk(b"IDAT", b"".join(stream)) + _chunk(b"IEND", b"")


def _chunk(chunk_type: bytes, payload: bytes) -> bytes:
    return (
        struct.pack(">I", len(payload))
        + chunk_type
        + payload
        + struct.pack(">I", zlib.crc32(chunk_type + payload))
    )


def _read_chunks(data: bytes) -> dict[bytes, bytes]:
    """Read chunks up to IEND, verify each CRC and return the concatenated payloads by chunk type."""
    payloads, start = {}, len(SIGNATURE)
    while b"IEND" not in payloads:
        end = start + 8 + int.from_bytes(data[start : start + 4], "big")
        if end + 4 > len(data) or zlib.crc32(data[start + 4 : end]) != int.from_bytes(
            data[end : end + 4], "big"
        ):
            raise CorruptImageError("cut off or damaged")
        payloads.setdefault(data[start + 4 : start + 8], []).append(
            data[start + 8 : end]
        )
        start = end + 4
    return {chunk_type: b"".join(parts) for chunk_type, parts in payloads.items()}


def _inflate(
    stream: bytes, height: int, row_bytes: int, block_rows: int
) -> Iterator[np.ndarray]:
    decompressor = zlib.decompressobj()
    try:
        for start in range(0, height, block_rows):
            expected_bytes = min(block_rows, height - start) * row_bytes
            raw, stream = (
                decompressor.decompress(stream, expected_bytes),
                decompressor.unconsumed_tail,
            )
            if len(raw) < expected_bytes:
                raise CorruptImageError("too few pixels")
            yield np.frombuffer(raw, np.uint8).reshape(-1, row_bytes)
        if decompressor.decompress(stream, 1) or not decompressor.eof:
            raise CorruptImageError("the pixel data does not end with the last row")
    except zlib.error as error:
        raise CorruptImageError(str(error)) from error


def _unfilter(
    filters: np.ndarray, deltas: np.ndarray, prev_row: np.ndarray | int
) -> np.ndarray:
    """Reverse the scanline filters in a block of pixels, given the preceding decoded row."""
    if filters.max() > _PAETH:
        raise CorruptImageError("unknown row filter")
    if filters.max() >= _AVERAGE:
        return _unfilter_by_diagonals(filters, deltas, prev_row)
    block = deltas.copy()
    block[filters == _SUB] = block[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    for row in np.flatnonzero(filters == _UP):
        block[row] += block[row - 1] if row else prev_row
    return block


def _unfilter_by_diagonals(
    filters: np.ndarray, deltas: np.ndarray, prev_row: np.ndarray | int
) -> np.ndarray:
    """Vectorise unfiltering along anti-diagonals, since a pixel depends only on those to its left and above it."""
    height, width, bpp = deltas.shape
    padded = np.zeros((height + 1, width + 1, bpp), np.int16)
    padded[0, 1:], padded[1:, 1:] = prev_row, deltas
    flat = padded.reshape(-1, bpp)
    filters = np.repeat(filters[:, None], bpp, axis=1)
    # Weights of the left and upper neighbours, in units of 1/2, for the None, Sub, Up and Average filters.
    left_weight, up_weight = np.array([[0, 2, 0, 1, 0], [0, 0, 2, 1, 0]], np.int16)[
        :, filters
    ]
    for diagonal in range(height + width - 1):
        rows = slice(max(0, diagonal - width + 1), min(height, diagonal + 1))
        start, stop = (
            rows.start * width + diagonal,
            (rows.stop - 1) * width + diagonal + 1,
        )
        up_left, up, left, cur = (
            flat[start + shift : stop + shift : width]
            for shift in (0, 1, width + 1, width + 2)
        )
        up_left = up_left.copy()
        up = up.copy()
        left = left.copy()
        up_diff, left_diff = up - up_left, left - up_left
        d_left = abs(up_diff)
        d_up = abs(left_diff)
        d_up_left = abs(up_diff + left_diff)
        paeth_pred = np.where(
            d_left <= np.minimum(d_up, d_up_left),
            left,
            np.where(d_up <= d_up_left, up, up_left),
        )
        linear_pred = (left_weight[rows] * left + up_weight[rows] * up) >> 1
        cur[:] = (
            cur + np.where(filters[rows] == _PAETH, paeth_pred, linear_pred)
        ) & 255
    return padded[1:, 1:].astype(np.uint8)


def _pack_rgb(channels: np.ndarray) -> np.ndarray:
    channels_i32 = channels.astype(np.int32)
    return channels_i32[..., 0] << 16 | channels_i32[..., 1] << 8 | channels_i32[..., 2]


def _look_up(indices: np.ndarray, palette: bytes) -> np.ndarray:
    if len(palette) % 3 or int(indices.max()) >= len(palette) // 3:
        raise CorruptImageError("a pixel is not in the colour table")
    return _pack_rgb(np.frombuffer(palette, np.uint8).reshape(-1, 3))[indices]
