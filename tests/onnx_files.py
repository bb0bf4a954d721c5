"""Synthetic ONNX models for tests.

Like an exported ResNet-18, they take Nx3x224x224 input, declare only class scores as output, and
hold the pooled features in an intermediate tensor with the name assigned by the exporter.
"""

import numpy as np

from sightmill.models.networks import RESNET_POOLING_OUTPUT, PatchNetwork

FLOAT, INTEGERS = 1, 7


def serialize_to_onnx(network: PatchNetwork) -> bytes:
    """Serialize the network with a classifier head, using the field numbers from onnx.proto."""
    block = [network.BLOCK] * 2
    patch = [network.PATCH] * 2
    nodes = [
        encode_node(
            "AveragePool", ["images"], "blocks", kernel_shape=block, strides=block
        ),
        encode_node(
            "Conv", ["blocks", "filters", "biases"], "responses", strides=patch
        ),
        encode_node("Relu", ["responses"], "rectified"),
        encode_node("GlobalAveragePool", ["rectified"], RESNET_POOLING_OUTPUT),
        encode_node("Flatten", [RESNET_POOLING_OUTPUT], "flat"),
        encode_node("MatMul", ["flat", "head"], "scores"),
    ]
    initializers = {
        "filters": network.weights.T.reshape(-1, 3, *patch),
        "biases": network.biases,
        "head": np.eye(len(network.biases), 10),
    }
    return model(nodes, initializers)


def model(nodes: list[bytes], initializers: dict[str, np.ndarray]) -> bytes:
    """Encode an ONNX model with input ``images`` and output ``scores``."""
    shape = _encode_message(
        *((1, _encode_message(dim)) for dim in [(2, "n"), (1, 3), (1, 224), (1, 224)])
    )
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "network"),
        *((5, _encode_tensor(name, values)) for name, values in initializers.items()),
        (
            11,
            _encode_message(
                (1, "images"),
                (2, _encode_message((1, _encode_message((1, FLOAT), (2, shape))))),
            ),
        ),
        (
            12,
            _encode_message(
                (1, "scores"), (2, _encode_message((1, _encode_message((1, FLOAT)))))
            ),
        ),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def encode_node(
    op_type: str, inputs: list[str], output: str, **attributes: list[int]
) -> bytes:
    """Encode a single ONNX graph node."""
    encoded_attributes = (
        _encode_message((1, name), *((8, value) for value in values), (20, INTEGERS))
        for name, values in attributes.items()
    )
    fields = [*((1, input_name) for input_name in inputs), (2, output), (4, op_type)]
    return _encode_message(
        *fields, *((5, attribute) for attribute in encoded_attributes)
    )


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    dims = ((1, size) for size in values.shape)
    return _encode_message(
        *dims, (2, FLOAT), (8, name), (9, values.astype("<f4").tobytes())
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            value = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
