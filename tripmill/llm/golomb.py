"""Golomb coding with a power-of-two divisor, also known as Rice coding."""

import math
import struct

import numpy as np

# Header fields: value count and remainder bit width.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode one or more non-negative integers: all remainders in binary, then all quotients in unary.

    The divisor is derived from the mean, which is near-optimal for the deltas between sorted hashes.
    """
    width = int(values.mean() * math.log(2)).bit_length()
    remainders = ((values[:, None] >> np.arange(width)) & 1).astype(bool)
    stop_bit_indices = np.cumsum((values >> width) + 1) - 1
    quotients = np.zeros(stop_bit_indices[-1] + 1, bool)
    quotients[stop_bit_indices] = True
    return (
        struct.pack(_HEADER_FORMAT, len(values), width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(data: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into the original integers."""
    count, width = struct.unpack_from(_HEADER_FORMAT, data)
    bits = np.unpackbits(
        np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return quotients << width | remainders
