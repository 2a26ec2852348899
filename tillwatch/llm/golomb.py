"""Golomb coding of delta-encoded sorted integers, with a power-of-two divisor (Rice coding).

The layout is one byte for the remainder bit width, then all remainders, then all quotients in unary.
Storing them separately costs no extra bits and allows vectorised encoding and decoding. Uniformly
distributed values take about ``log2(mean delta) + 1.5`` bits each.
"""

import numpy as np


def golomb_encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, ascending array of non-negative integers. Duplicates are allowed."""
    deltas = np.diff(values, prepend=0)
    bit_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    remainders = np.unpackbits(
        deltas.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    unary_ends = np.cumsum((deltas >> bit_width) + 1)
    quotients = np.zeros(unary_ends[-1], np.uint8)
    quotients[unary_ends - 1] = 1
    return (
        bytes([bit_width])
        + np.packbits(
            np.concatenate([remainders[:, :bit_width].ravel(), quotients])
        ).tobytes()
    )


def golomb_decode(code: bytes, count: int) -> np.ndarray:
    """Decode the ``count`` integers stored in ``code``."""
    bit_width = code[0]
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=1))
    padded = np.zeros((count, 64), np.uint8)
    padded[:, :bit_width] = bits[: count * bit_width].reshape(count, bit_width)
    remainders = np.packbits(padded, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum((quotients << bit_width) | remainders)
