"""A minimal JPEG encoder for generating test files from pixel arrays."""

import struct

import numpy as np

QUANTIZER = 8
RGB_TO_YCBCR = np.array(
    [[0.299, 0.587, 0.114], [-0.1687, -0.3313, 0.5], [0.5, -0.4187, -0.0813]]
)
DCT = np.cos(np.outer(range(8), np.arange(8) + 0.5) * np.pi / 8) / np.sqrt(
    [[8]] + [[4]] * 7
)
ZIGZAG = sorted(range(64), key=lambda i: (d := i // 8 + i % 8, i if d % 2 else -i))
# Fixed-length Huffman codes: each symbol's code is its index in the list.
DC_SYMBOLS = bytes(range(12))
AC_SYMBOLS = bytes(
    [0x00, 0xF0, *(run << 4 | size for run in range(16) for size in range(1, 11))]
)


def encode_jpeg(image: np.ndarray) -> bytes:
    """Encode a greyscale or colour image as baseline JFIF (ITU-T T.81) without chroma subsampling."""
    height, width, channels = image.shape
    values = (
        image - 128.0 if channels == 1 else (image[:, :, :3] - 128.0) @ RGB_TO_YCBCR.T
    )
    n_components = values.shape[2]
    padded = np.pad(values, ((0, -height % 8), (0, -width % 8), (0, 0)), "edge")
    blocks = padded.reshape(-1, 8, padded.shape[1] // 8, 8, n_components).transpose(
        0, 2, 4, 1, 3
    )
    coeffs = (
        np.rint(DCT @ blocks @ DCT.T / QUANTIZER)
        .astype(int)
        .reshape(-1, n_components, 64)[:, :, ZIGZAG]
    )
    coeffs[1:, :, 0] = np.diff(coeffs[:, :, 0], axis=0)

    bits = "".join(map(_encode_block, coeffs.reshape(-1, 64).tolist()))
    bits += "1" * (-len(bits) % 8)
    scan = int(bits, 2).to_bytes(len(bits) // 8, "big").replace(b"\xff", b"\xff\x00")
    sampling = b"".join(
        bytes([component, 17, 0]) for component in range(1, n_components + 1)
    )
    table_selectors = b"".join(
        bytes([component, 0]) for component in range(1, n_components + 1)
    )
    segments = [
        (0xE0, b"JFIF\0" + struct.pack(">BBBHHBB", 1, 1, 0, 1, 1, 0, 0)),
        (0xDB, bytes([0, *[QUANTIZER] * 64])),
        (0xC0, struct.pack(">BHHB", 8, height, width, n_components) + sampling),
        (0xC4, b"\x00" + bytes(3) + bytes([len(DC_SYMBOLS)]) + bytes(12) + DC_SYMBOLS),
        (0xC4, b"\x10" + bytes(7) + bytes([len(AC_SYMBOLS)]) + bytes(8) + AC_SYMBOLS),
        (0xDA, bytes([n_components]) + table_selectors + bytes([0, 63, 0])),
    ]
    header = b"".join(
        struct.pack(">BBH", 255, marker, len(data) + 2) + data
        for marker, data in segments
    )
    return b"\xff\xd8" + header + scan + b"\xff\xd9"


def _encode_block(coeffs: list[int]) -> str:
    parts = [f"{coeffs[0].bit_length():04b}", _encode_coefficient(coeffs[0])]
    last_index = 0
    for i, coeff in enumerate(coeffs):
        if i and coeff:
            n_zrl_codes, run_length = divmod(i - last_index - 1, 16)
            code = AC_SYMBOLS.index(run_length << 4 | coeff.bit_length())
            parts.append(
                f"{'00000001' * n_zrl_codes}{code:08b}{_encode_coefficient(coeff)}"
            )
            last_index = i
    return "".join(parts) + ("00000000" if last_index < 63 else "")


def _encode_coefficient(coeff: int) -> str:
    n_bits = coeff.bit_length()
    return (
        f"{coeff if coeff > 0 else coeff + 2**n_bits - 1:0{n_bits}b}" if n_bits else ""
    )
