"""PNG codec and NumPy image kernels against brute-force definitions."""

import struct
import zlib

import numpy as np
import pytest

from thorax.functions import png


def _filtered_png(px: np.ndarray, kinds) -> bytes:
    """Encode with the given per-row filter types (brute-force filters)."""
    h, w, ch = px.shape
    bpp = ch
    raw = bytearray()
    rows = px.reshape(h, w * ch).astype(int)
    for r in range(h):
        f = kinds[r % len(kinds)]
        line, prior = rows[r], rows[r - 1] if r else np.zeros(w * ch, int)
        out = []
        for x in range(w * ch):
            a = line[x - bpp] if x >= bpp else 0
            b = prior[x]
            c = prior[x - bpp] if x >= bpp else 0
            if f == 0:
                pred = 0
            elif f == 1:
                pred = a
            elif f == 2:
                pred = b
            elif f == 3:
                pred = (a + b) // 2
            else:
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
            out.append((line[x] - pred) % 256)
        raw.append(f)
        raw.extend(out)

    def chunk(t, body):
        return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body))

    colour = 2 if ch == 3 else 0
    return (png.SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b""))


@pytest.mark.parametrize("kinds", [[0], [1], [2], [3], [4], [0, 1, 2, 3, 4]])
def test_decode_every_filter_type(kinds):
    rng = np.random.default_rng(1)
    px = rng.integers(0, 256, size=(7, 9, 3), dtype=np.uint8)
    out, ch = png.decode(_filtered_png(px, kinds))
    assert ch == 3
    assert np.array_equal(out, px)


def test_grey_is_copied_to_three_channels():
    grey = np.arange(20, dtype=np.uint8).reshape(4, 5)
    out, ch = png.decode(png.encode(grey))
    assert ch == 1 and out.shape == (4, 5, 3)
    assert all(np.array_equal(out[:, :, c], grey) for c in range(3))


def test_round_trip_rgb():
    px = np.random.default_rng(2).integers(0, 256, size=(3, 8, 3), dtype=np.uint8)
    assert np.array_equal(png.decode(png.encode(px))[0], px)


@pytest.mark.parametrize("data,reason", [
    (b"", "not a png"),
    (b"GIF89a....", "not a png"),
    (None, "no content"),
])
def test_rejects_non_png(data, reason):
    with pytest.raises(png.PngError, match=reason):
        png.decode(data)


def test_rejects_truncated_file():
    data = png.encode(np.zeros((6, 6, 3), dtype=np.uint8))
    with pytest.raises(png.PngError, match="truncated"):
        png.decode(data[:-20])


def _brute_window(img, size, op):
    h, w, _ = img.shape
    r = size // 2
    out = np.zeros_like(img)
    for y in range(h):
        for x in range(w):
            win = img[max(0, y - r):y + r + 1, max(0, x - r):x + r + 1]
            out[y, x] = op(win.reshape(-1, 3), axis=0)
    return out


def _image(h=11, w=14, seed=3):
    rng = np.random.default_rng(seed)
    img = rng.integers(0, 256, size=(h, w, 3), dtype=np.uint8)
    img[:, :, 1] = img[:, :, 0] // 2  # three different channels
    return img
