"""Networks that extract a feature vector from an image. Jobs take a network as an argument."""

import os
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sightmill.common.sizing import collect_bounded
from sightmill.functions import pixels

MAX_FILTERS = 65_536
MAX_MODEL_BYTES = 512 * 2**20
# The name that torch.onnx.export gives to the output of a ResNet's average-pooling layer.
RESNET_POOLING_OUTPUT = "/avgpool/GlobalAveragePool_output_0"


class Network(ABC):
    """Subclass and implement :meth:`forward` to add a runtime. Instances must be picklable."""

    batch_size = 4

    @abstractmethod
    def forward(self, inputs: np.ndarray) -> np.ndarray:
        """Compute features for a batch of preprocessed images, one row per image."""

    def prepare(self, image: np.ndarray) -> np.ndarray:
        """Preprocess a resized image into a normalized 3x224x224 input tensor."""
        return pixels.normalize(pixels.to_tensor(image))

    def embed(self, images: Sequence[np.ndarray]) -> np.ndarray:
        """Return a float32 feature matrix for images of any size."""
        outputs = []
        for start in range(0, len(images), self.batch_size):
            batch = images[start : start + self.batch_size]
            inputs = [self.prepare(pixels.resize(image)) for image in batch]
            outputs.append(self.forward(np.stack(inputs)).reshape(len(batch), -1))
        return np.concatenate(outputs, dtype=np.float32)


class PatchNetwork(Network):
    """A single convolutional layer whose filters are stored in a table.

    The image is average-pooled over 8x8 blocks and split into 4x4 patches. Each feature is one
    filter's ReLU activation averaged over all patches.
    """

    BLOCK = 8
    PATCH = 4
    batch_size = 1

    def __init__(self, weights: np.ndarray, biases: np.ndarray):
        if weights.shape != (len(biases), 3 * self.PATCH**2):
            raise ValueError(
                f"each filter needs a bias and {3 * self.PATCH**2} weights"
            )
        self.weights = np.ascontiguousarray(weights.T, np.float64)
        self.biases = biases.astype(np.float64)

    @classmethod
    def from_table(cls, filters: DataFrame) -> "PatchNetwork":
        """Load rows of ``feature_no``, ``bias`` and ``weights`` (in channel, row, column order)."""
        rows = collect_bounded(filters, MAX_FILTERS, "filters")
        rows.sort(key=lambda row: row.feature_no)
        if [row.feature_no for row in rows] != list(range(len(rows))):
            raise ValueError("filters must be numbered from 0 without gaps")
        return cls(
            np.array([row.weights for row in rows]),
            np.array([row.bias for row in rows]),
        )

    def prepare(self, image: np.ndarray) -> np.ndarray:
        """Average-pool the image, then normalize it.

        The two steps commute, and pooling first leaves only 1/64 of the values to normalize.
        """
        height, width, n_channels = image.shape
        kernel = np.full(self.BLOCK, 1 / self.BLOCK, image.dtype)
        pooled_rows = kernel @ image.reshape(-1, self.BLOCK, width * n_channels)
        pooled = pooled_rows.reshape(-1, n_channels).T.reshape(-1, self.BLOCK) @ kernel
        channels = pooled.reshape(n_channels, height // self.BLOCK, -1).astype(
            np.float64
        )
        return super().prepare(channels.transpose(1, 2, 0))

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        n_images, n_channels, height, width = inputs.shape
        size = self.PATCH
        grid = inputs.reshape(
            n_images, n_channels, height // size, size, width // size, size
        )
        patches = grid.transpose(0, 2, 4, 1, 3, 5).reshape(
            n_images, -1, len(self.weights)
        )
        # Use one matrix product per image so its features do not depend on the rest of the batch.
        activations = patches @ self.weights
        activations += self.biases
        return np.maximum(activations, 0, out=activations).mean(axis=1)


class OnnxNetwork(Network):
    """Extracts features from one layer of a pretrained ONNX model. Requires ``onnxruntime``.

    The model is broadcast once, and each Python worker builds its inference session once.
    """

    _sessions: dict = {}

    def __init__(
        self, spark: SparkSession, model: bytes, layer: str = RESNET_POOLING_OUTPUT
    ):
        if len(model) > MAX_MODEL_BYTES:
            raise ValueError(f"the model is larger than {MAX_MODEL_BYTES:,} bytes")
        self.layer = layer
        self._id = uuid.uuid4()
        self._model = spark.sparkContext.broadcast(
            model + _serialize_graph_output(layer)
        )

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, layer: str = RESNET_POOLING_OUTPUT
    ) -> "OnnxNetwork":
        """Load a model from any file system that Spark can read."""
        files = (
            spark.read.format("binaryFile")
            .load(path)
            .filter(f"length <= {MAX_MODEL_BYTES}")
        )
        rows = collect_bounded(files.select("content"), 1, "model file")
        if not rows:
            raise ValueError(
                f"{path} is empty or larger than {MAX_MODEL_BYTES:,} bytes"
            )
        return cls(spark, bytes(rows[0].content), layer)

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        session = self._session()
        (model_input,) = session.get_inputs()
        expects_single_image = model_input.shape[:1] == [1]
        batches = inputs[:, None] if expects_single_image else [inputs]
        return np.concatenate(
            [
                session.run([self.layer], {model_input.name: batch})[0]
                for batch in batches
            ]
        )

    def _session(self):
        if self._id not in self._sessions:
            self._sessions.clear()
            self._sessions[self._id] = _create_onnx_session(self._model.value)
        return self._sessions[self._id]


def _create_onnx_session(model: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Spark sets this variable to the cores per task; by default ONNX Runtime uses all cores.
    options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
    preferred = ("CUDAExecutionProvider", "CPUExecutionProvider")
    providers = [
        name for name in preferred if name in onnxruntime.get_available_providers()
    ]
    return onnxruntime.InferenceSession(model, options, providers)


def _serialize_graph_output(name: str) -> bytes:
    """Return bytes that, when appended to a model, expose an intermediate tensor as an output.

    Protocol Buffers merge concatenated messages, so this encodes ``{graph: {output: {name}}}``.
    """
    name_field, output_field, graph_field = 1, 12, 7
    message = name.encode()
    for field in (name_field, output_field, graph_field):
        header, size = [field << 3 | 2], len(message)
        while size > 127:
            header.append(size & 127 | 128)
            size >>= 7
        message = bytes([*header, size]) + message
    return message
