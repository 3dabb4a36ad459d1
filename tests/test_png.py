import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopreach.kernels import png
from tests.support.brute_force import decode_png
from tests.support.builders import encode_png, make_png_file

_COLOURS = st.tuples(*[st.integers(0, 255)] * 3)
_IMAGES = st.integers(1, 6).flatmap(
    lambda width: st.lists(
        st.lists(_COLOURS, min_size=width, max_size=width), min_size=1, max_size=7
    )
)
_VALID_PNG = encode_png([[(1, 2, 3), (4, 5, 6)]] * 3)


def _pack_rgb(pixels) -> np.ndarray:
    return np.array(pixels) @ np.array([65536, 256, 1])


@settings(deadline=None)
@given(
    _IMAGES,
    st.sampled_from(["rgb", "rgba", "indexed"]),
    st.integers(0, 4),
    st.integers(1, 8),
)
def test_every_mode_and_filter_round_trips(pixels, mode, first_filter, strip_rows):
    strips = list(png.decode(encode_png(pixels, mode, first_filter), strip_rows))
    assert np.array_equal(np.concatenate(strips), _pack_rgb(pixels))


@settings(deadline=None)
@given(_IMAGES, st.integers(1, 7))
def test_independently_compressed_strips_form_valid_png(pixels, strip_rows):
    strips = [
        png.compress_strip(_pack_rgb(pixels[row : row + strip_rows]))
        for row in range(0, len(pixels), strip_rows)
    ]
    assert decode_png(png.join_strips(len(pixels[0]), len(pixels), strips)) == pixels


def test_decode_rejects_truncated_files():
    for length in range(len(png.SIGNATURE), len(_VALID_PNG)):
        with pytest.raises(png.CorruptImageError):
            list(png.decode(_VALID_PNG[:length], 64))


# These corruption cases are synthetic.
@pytest.mark.parametrize(
    "data",
    [
        pytest.param(
            _VALID_PNG[:-20] + bytes([_VALID_PNG[-20] ^ 1]) + _VALID_PNG[-19:],
            id="flipped bit",
        ),
        pytest.param(make_png_file(1, 1, 2, b"not deflated"), id="bad stream"),
        pytest.param(
            make_png_file(1, 1, 2, zlib.compress(bytes(4))[:-2]), id="unfinished stream"
        ),
        pytest.param(
            make_png_file(1, 2, 2, zlib.compress(bytes(4))), id="too few rows"
        ),
        pytest.param(
            make_png_file(1, 1, 2, zlib.compress(bytes(8))), id="too many rows"
        ),
        pytest.param(
            make_png_file(2**31 - 1, 2**31 - 1, 6, zlib.compress(bytes(4))),
            id="absurd size",
        ),
        pytest.param(make_png_file(0, 1, 2, zlib.compress(bytes(1))), id="no width"),
        pytest.param(
            make_png_file(1, 1, 2, zlib.compress(b"\x05abc")), id="unknown filter"
        ),
        pytest.param(
            make_png_file(1, 1, 3, zlib.compress(b"\x00\x01"), table=b"abc"),
            id="colour not in table",
        ),
        pytest.param(
            make_png_file(1, 1, 2, zlib.compress(bytes(4)), interlace=1),
            id="interlaced",
        ),
    ],
)
def test_decode_rejects_corrupt_files(data):
    with pytest.raises(png.CorruptImageError):
        list(png.decode(data, 64))
