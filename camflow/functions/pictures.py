"""Pictures as gray pixels: a decoder for baseline gray JPEG images.

Cameras send gray baseline images, and Spark's own image source reads files
only, not a column of bytes. ``gray_pixels`` is called inside pandas UDFs.
"""

from __future__ import annotations

import numpy as np

from camflow.functions.payload import END_MARKER, START_MARKER

# Rows at the top of a camera's picture that hold the caption.
CAPTION_ROWS = 8


class DamagedImage(ValueError):
    """The bytes are not a whole gray baseline JPEG image."""


def zigzag() -> np.ndarray:
    """Place in the 8 by 8 block of each coefficient in stored order: along the
    diagonals, every other one upwards."""
    cells = [(r, c) for r in range(8) for c in range(8)]
    cells.sort(key=lambda rc: (sum(rc), rc[0] if sum(rc) % 2 else rc[1]))
    return np.array([r * 8 + c for r, c in cells])


def cosines() -> np.ndarray:
    """Row k: the k-th cosine wave over eight pixels."""
    k, x = np.mgrid[0:8, 0:8]
    return np.where(k == 0, np.sqrt(0.125), 0.5 * np.cos((2 * x + 1) * k * np.pi / 16))


ZIGZAG, COSINES = zigzag(), cosines()
# Code tables already worked out; images of one camera share theirs.
known_tables: dict[bytes, list] = {}


def code_table(definition: bytes) -> list:
    """For every next 16 bits: ``(bits used, symbol)``, or None if no code fits."""
    if definition in known_tables:
        return known_tables[definition]
    table, at, code = [None] * 65536, 16, 0
    for length in range(1, 17):
        for _ in range(definition[length - 1]):
            first = code << (16 - length)
            table[first:first + (1 << (16 - length))] = [(length, definition[at])] * (1 << (16 - length))
            code, at = code + 1, at + 1
        code <<= 1
    if len(known_tables) < 16:
        known_tables[definition] = table
    return table


def coefficients(scan: bytes, dc: list, ac: list, n_blocks: int) -> np.ndarray:
    """Read the quantized coefficients of all blocks from the coded bits."""
    data = np.frombuffer(scan + bytes(300), dtype=np.uint8).astype(np.int64)
    # The 32 bits from each byte on.
    bits = (data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]).tolist()
    places, values = [], []
    end, pos, level = len(scan) * 8, 0, 0
    for start in range(0, 64 * n_blocks, 64):
        k, table = 0, dc
        while k < 64:
            used, symbol = table[bits[pos >> 3] >> (16 - (pos & 7)) & 0xFFFF]
            pos += used
            size = symbol & 15
            value = 0
            if size:
                value = bits[pos >> 3] >> (32 - (pos & 7) - size) & ((1 << size) - 1)
                if not value >> (size - 1):
                    value += 1 - (1 << size)
                pos += size
            elif k and symbol != 0xF0:
                break
            if k:
                k += symbol >> 4
            else:
                value = level = level + value
                table = ac
            if value:
                places.append(start + k)
                values.append(value)
            k += 1
        if pos > end:
            raise DamagedImage("coded bits end early")
    out = np.zeros(64 * n_blocks, dtype=np.int64)
    out[places] = values
    return out.reshape(n_blocks, 64)


def gray_pixels(image: bytes | None) -> np.ndarray:
    """Decode one image to ``uint8`` pixels, rows by columns.

    Raises ``DamagedImage`` for null, cut or unreadable bytes, and for kinds of
    JPEG that cameras do not send (colour, progressive, restart intervals).
    """
    if image is None or not (image.startswith(START_MARKER) and image.endswith(END_MARKER)):
        raise DamagedImage("no image start or end")
    try:
        return _decode(bytes(image))
    except (IndexError, KeyError, TypeError, ValueError) as error:
        raise DamagedImage(str(error)) from error


def _decode(image: bytes) -> np.ndarray:
    steps, codes, shape, at = {}, {}, None, 2
    while True:
        marker, size = image[at + 1], int.from_bytes(image[at + 2:at + 4], "big")
        if image[at] != 0xFF or size < 2:
            raise DamagedImage("no segment where one should start")
        part, at = image[at + 4:at + 2 + size], at + 2 + size
        if marker == 0xDB:
            while part:
                width = 2 if part[0] >> 4 else 1
                steps[part[0] & 15] = np.frombuffer(part[1:1 + 64 * width], dtype=f">u{width}").astype(np.int64)
                part = part[1 + 64 * width:]
        elif marker == 0xC4:
            while part:
                length = 17 + sum(part[1:17])
                codes[part[0]] = code_table(part[1:length])
                part = part[length:]
        elif marker in (0xC0, 0xC1):
            if part[0] != 8 or part[5] != 1:
                raise DamagedImage("not a gray image of 8 bits")
            shape, step = (int.from_bytes(part[1:3], "big"), int.from_bytes(part[3:5], "big")), part[8]
        elif marker == 0xDD and any(part) or 0xC2 <= marker <= 0xCF:
            raise DamagedImage("not a plain baseline image")
        elif marker == 0xDA:
            break
    rows, columns = -(-shape[0] // 8), -(-shape[1] // 8)
    scan = image[at:-2].replace(b"\xff\x00", b"\xff")
    if not rows * columns or rows * columns > 4 * len(scan):
        raise DamagedImage("fewer coded bits than blocks need")
    coded = coefficients(scan, codes[part[2] >> 4], codes[16 + (part[2] & 15)], rows * columns)
    blocks = np.zeros((rows * columns, 64))
    blocks[:, ZIGZAG] = coded * steps[step]
    light = COSINES.T @ blocks.reshape(-1, 8, 8) @ COSINES
    # Rounded twice, so that equal coefficients give equal pixels on any machine.
    light = np.clip(np.floor(np.round(light, 6) + 128.5), 0, 255).astype(np.uint8)
    return light.reshape(rows, columns, 8, 8).swapaxes(1, 2).reshape(rows * 8, columns * 8)[:shape[0], :shape[1]]
