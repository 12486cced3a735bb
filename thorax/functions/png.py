"""PNG decoding and encoding with zlib and NumPy, for use inside tasks.

Only what image lists hold is accepted: 8-bit grey or RGB, interlaced or not.
Anything else is reported with a reason rather than raised, so one bad file
never fails a job.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Channels per accepted PNG colour type: 0 grey, 2 RGB.
CHANNELS = {0: 1, 2: 3}
# First row, first column, row step and column step of the interlacing passes.
INTERLACE = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]


class PngError(ValueError):
    pass


def _chunks(data: bytes):
    pos, n = 8, len(data)
    while True:
        if pos + 8 > n:
            raise PngError("truncated")
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > n:
            raise PngError("truncated")
        body = data[pos + 8:pos + 8 + length]
        if zlib.crc32(ctype + body) != struct.unpack(">I", data[end - 4:end])[0]:
            raise PngError("bad checksum")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray:
    """Undo the per-scanline filters (types 0-4).

    A pixel depends on its left, upper and upper-left neighbours, so all pixels
    of one diagonal can be restored together.
    """
    kinds = rows[:, 0]
    if kinds.max(initial=0) > 4:
        raise PngError("bad filter")
    if not kinds.any():
        return rows[:, 1:]
    if (kinds == 2).all():
        return np.cumsum(rows[:, 1:], axis=0, dtype=np.uint8)
    h, w = len(rows), (rows.shape[1] - 1) // bpp
    body = rows[:, 1:].reshape(h, w, bpp)
    out = np.zeros((h + 1, w + 1, bpp), dtype=np.int16)
    for diagonal in range(h + w - 1):
        r = np.arange(max(0, diagonal - w + 1), min(h, diagonal + 1))
        x = diagonal - r
        left, up, corner = out[r + 1, x], out[r, x + 1], out[r, x]
        to_left, to_up, to_corner = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.choose(kinds[r][:, None], [0, left, up, (left + up) >> 1, nearest])
        out[r + 1, x + 1] = (body[r, x] + guess) & 255
    return out[1:, 1:].astype(np.uint8).reshape(h, w * bpp)


def _pixels(raw: np.ndarray, height: int, width: int, channels: int, interlaced: bool) -> np.ndarray:
    """Pixels from decompressed scanlines; an interlaced image holds one smaller
    image per entry of ``INTERLACE``."""
    out = np.zeros((height, width, channels), dtype=np.uint8)
    at = 0
    for y, x, dy, dx in INTERLACE if interlaced else [(0, 0, 1, 1)]:
        h, w = -(-(height - y) // dy), -(-(width - x) // dx)
        if h <= 0 or w <= 0:
            continue
        size = h * (w * channels + 1)
        if at + size > len(raw):
            raise PngError("bad image data")
        out[y::dy, x::dx] = _unfilter(raw[at:at + size].reshape(h, -1), channels).reshape(h, w, channels)
        at += size
    if at != len(raw):
        raise PngError("bad image data")
    return out


def decode(data: bytes | None) -> tuple[np.ndarray, int]:
    """Pixels as ``uint8[height, width, 3]`` (grey copied to all channels)
    and the stored channel count. Raises :class:`PngError` with a reason."""
    if data is None:
        raise PngError("no content")
    data = bytes(data)
    if not data.startswith(SIGNATURE):
        raise PngError("not a png")
    header, parts = None, []
    for ctype, body in _chunks(data):
        if ctype == b"IHDR":
            if len(body) != 13:
                raise PngError("bad header")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"IDAT":
            parts.append(body)
    if header is None:
        raise PngError("no header")
    width, height, depth, colour, _comp, _filt, interlace = header
    if depth != 8 or colour not in CHANNELS or interlace > 1:
        raise PngError("unsupported format")
    if width == 0 or height == 0:
        raise PngError("empty image")
    ch = CHANNELS[colour]
    try:
        raw = zlib.decompress(b"".join(parts))
    except zlib.error as exc:
        raise PngError("bad image data") from exc
    if len(raw) < height * width * ch:  # a header may claim any size
        raise PngError("bad image data")
    px = _pixels(np.frombuffer(raw, dtype=np.uint8), height, width, ch, bool(interlace))
    if ch == 1:
        px = np.repeat(px, 3, axis=2)
    return px, ch


def encode(pixels: np.ndarray) -> bytes:
    """An RGB (``h x w x 3``) or grey (``h x w``) uint8 array as PNG bytes.

    Each line is stored as its difference from the line above (filter type 2), which
    run lengths pack about as well as a search for repeats, in a fraction of the time.
    """
    px = np.ascontiguousarray(pixels, dtype=np.uint8)
    colour = 2 if px.ndim == 3 else 0
    h, w = px.shape[:2]
    rows = np.full((h, 1 + px[:1].size), 2, dtype=np.uint8)
    rows[:, 1:] = np.diff(px.reshape(h, -1), axis=0, prepend=np.uint8(0))
    packer = zlib.compressobj(6, zlib.DEFLATED, 15, 9, zlib.Z_RLE)
    packed = packer.compress(rows.tobytes()) + packer.flush()

    def chunk(ctype: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + ctype + body + struct.pack(">I", zlib.crc32(ctype + body))

    ihdr = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", packed) + chunk(b"IEND", b"")
