"""Parse NPY file headers without loading the array data."""

import io
import tokenize
from typing import NamedTuple

import numpy as np

NPY_MAGIC = b"\x93NUMPY"


class NpyHeader(NamedTuple):
    """The shape, Fortran-order flag, dtype and data offset of an NPY file."""

    shape: tuple[int, ...]
    by_column: bool
    element: np.dtype
    data_start: int


def read_npy_header(content: bytes) -> NpyHeader:
    """Parse the header with NumPy. Raises ``ValueError`` if it is missing or malformed."""
    stream = io.BytesIO(content)
    npy_format = np.lib.format
    version = npy_format.read_magic(stream)
    if version not in ((1, 0), (2, 0), (3, 0)):
        raise ValueError("unknown NPY version")
    read_header = (
        npy_format.read_array_header_1_0
        if version == (1, 0)
        else npy_format.read_array_header_2_0
    )
    try:
        header = NpyHeader(*read_header(stream), stream.tell())
    except (LookupError, SyntaxError, TypeError, tokenize.TokenError) as error:
        raise ValueError("malformed NPY header") from error
    if min(header.shape, default=0) < 0:
        raise ValueError("negative size in NPY header")
    return header
