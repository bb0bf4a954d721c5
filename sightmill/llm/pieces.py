"""Encode and decode text with a SentencePiece BPE model that has byte fallback.

The ``sentencepiece`` package supplies the vocabulary and text normalisation. Tokenization is done
by :mod:`sightmill.llm.prefix_table` and yields the same token ids as ``sentencepiece``.
"""

import codecs
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from sightmill.llm.batches import add_arrow_columns, lengths_to_offsets
from sightmill.llm.prefix_table import PrefixTableEncoder
from sightmill.llm.words import sanitize_text

SPACE_MARK = "▁"

_TOKEN_ID_DTYPE = np.dtype("<i4")
_SEGMENT_CACHE_SIZE = 2**18
_DECODE_ERROR_HANDLER = "sightmill-replace-each-byte"

codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


def encode_texts(
    docs: DataFrame, model_path: str, add_end: bool = True, decode_again: bool = False
) -> DataFrame:
    """Add ``ids``: the token ids of the full ``text``, followed by the EOS id if ``add_end``.

    With ``decode_again`` the same pass also adds ``decoded``, as :func:`decode_ids` would.
    Null text is treated as empty and yields no ids other than EOS. All rows are preserved,
    including duplicates, and no shuffle is needed. Existing output columns are overwritten.
    """
    model = read_model(model_path)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        codec = load_codec(model)
        ids = codec.encode(batch["text"], add_end)
        return (
            {"ids": ids, "decoded": codec.decode(ids)} if decode_again else {"ids": ids}
        )

    output_schema = (
        "ids array<int>, decoded string" if decode_again else "ids array<int>"
    )
    return add_arrow_columns(docs, encode_batch, output_schema, text=sanitize_text())


def decode_ids(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``decoded``: the text decoded from the ``ids`` column.

    Null arrays, null ids and control ids produce no text. Out-of-vocabulary ids map to the
    unknown token, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = read_model(model_path)
    ids = array_compact(coalesce(col("ids"), array().cast("array<int>")))

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {"decoded": load_codec(model).decode(batch["ids"])}

    return add_arrow_columns(encoded_df, decode_batch, "decoded string", ids=ids)


class SentencePieceCodec:
    """Batch encoder and decoder between text and token ids."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._ids = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        for token_id in range(len(self._model)):
            piece = self._model.id_to_piece(token_id)
            packed_id = token_id.to_bytes(4, "little")
            if self._model.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = packed_id
            elif self._model.is_control(token_id) or self._model.is_unknown(token_id):
                surfaces.append(self._model.decode([token_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                self._ids[piece], scores[piece] = packed_id, self._model.get_score(
                    token_id
                )
        # BPE models score pieces by rank, unigram models by log probability.
        if len(self._byte_ids) < 256 or not all(map(float.is_integer, scores.values())):
            raise ValueError(
                "expected a SentencePiece model of type BPE with byte fallback"
            )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._joinable = np.zeros(2**16, bool)
        self._joinable[_byte_pairs(b"\xff".join(map(str.encode, scores)))] = True
        self._adds_space = self._model.normalize("a").startswith(SPACE_MARK)
        self._encoder = PrefixTableEncoder(scores)
        self._segment_ids = lru_cache(_SEGMENT_CACHE_SIZE)(self._encode_segment)

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct segment in the batch once."""
        normalised = [
            self._model.normalize(text).encode() for text in texts.to_pylist()
        ]
        segments, segment_offsets = self._cut(normalised)
        dict_encoded = segments.dictionary_encode()
        unique_segments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            list(map(self._segment_ids, unique_segments)), pa.large_binary()
        )
        data, offsets = _get_data_and_offsets(packed_ids.take(dict_encoded.indices))
        ids = np.frombuffer(data, _TOKEN_ID_DTYPE)
        offsets = offsets[segment_offsets] // _TOKEN_ID_DTYPE.itemsize
        if add_end:
            ids = np.insert(ids, offsets[1:], self._model.eos_id())
            offsets += np.arange(len(offsets))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        data, offsets = _get_data_and_offsets(self._surfaces.take(ids))
        text_offsets = offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ]
        first_nonempty_indices = np.searchsorted(offsets, text_offsets, "right") - 1
        texts = []
        for start, stop, first_index in zip(
            text_offsets, text_offsets[1:], first_nonempty_indices
        ):
            if start < stop and self._adds_space:
                start += self._model.id_to_piece(int(ids[first_index])).startswith(
                    SPACE_MARK
                )
            texts.append(str(data[start:stop], "utf-8", _DECODE_ERROR_HANDLER))
        return texts

    def _cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments; return them with the index of each text's first segment.

        Splitting is safe between bytes that are never adjacent in a piece: no merge can span them.
        """
        data = b"".join(texts)
        text_offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
        is_char_start = np.frombuffer(data, np.uint8)[1:] & 0xC0 != 0x80
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_char_start & ~self._joinable[_byte_pairs(data)]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ), boundaries.searchsorted(text_offsets)

    def _encode_segment(self, segment: str) -> bytes:
        pieces = self._encoder.split(segment)
        return b"".join(
            [self._ids.get(piece) or self._spell(piece) for piece in pieces]
        )

    def _spell(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())


def read_model(model_path: str) -> bytes:
    """Read a local model file and validate it on the driver, so it cannot fail inside a task."""
    model = Path(model_path).read_bytes()
    load_codec(model)
    return model


@lru_cache(maxsize=1)
def load_codec(model: bytes) -> SentencePieceCodec:
    """Return the codec for a serialised model, cached per process."""
    return SentencePieceCodec(model)


def _byte_pairs(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, np.uint8).astype(np.uint16)
    return values[:-1] << 8 | values[1:]


def _get_data_and_offsets(values: pa.LargeBinaryArray) -> tuple[memoryview, np.ndarray]:
    """Return the data buffer and value offsets of an unsliced array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return memoryview(data or b"")[: offsets[-1]], offsets
