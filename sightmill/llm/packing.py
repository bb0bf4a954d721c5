"""Compact binary serialization of integer arrays that would be too large to shuffle as rows."""

import numpy as np
import pyarrow as pa

_UINT_DTYPES = [np.dtype(f"<u{width}") for width in (1, 2, 4, 8)]
_HEADER_DTYPE = np.dtype("<u4")


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize non-negative integer arrays into a single compressed buffer.

    Each array is downcast to the smallest dtype that fits and split into byte planes, so small
    values compress to nearly their entropy.
    """
    header, planes = [len(arrays)], []
    for array in arrays:
        max_value = int(array.max(initial=0))
        dtype = next(
            dtype for dtype in _UINT_DTYPES if max_value <= np.iinfo(dtype).max
        )
        header += [len(array), dtype.itemsize]
        planes.append(
            array.astype(dtype).view(np.uint8).reshape(-1, dtype.itemsize).T.tobytes()
        )
    body = pa.compress(b"".join(planes), "zstd", asbytes=True)
    return np.array(header, _HEADER_DTYPE).tobytes() + body


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack` into int64 arrays, preserving the bit patterns."""
    n_arrays = int(np.frombuffer(packed, _HEADER_DTYPE, 1)[0])
    header = np.frombuffer(packed, _HEADER_DTYPE, 1 + 2 * n_arrays)
    shapes = header[1:].reshape(-1, 2).tolist()
    size = sum(length * width for length, width in shapes)
    body = np.frombuffer(pa.decompress(packed[header.nbytes :], size, "zstd"), np.uint8)
    arrays = []
    for length, width in shapes:
        planes = body[: length * width].reshape(width, length)
        body = body[length * width :]
        arrays.append(
            np.stack(list(planes), axis=1).ravel().view(f"<u{width}").astype(np.int64)
        )
    return arrays
