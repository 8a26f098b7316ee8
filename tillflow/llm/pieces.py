"""Encode and decode text with a SentencePiece BPE model, matching the library's token IDs.

The library is only used to load the model. Each task splits its texts between adjacent bytes that
never occur together in a piece, encodes each distinct fragment once by backtracking, and
reassembles the documents with Arrow. No shuffle is needed.
"""

import os
import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillflow.llm.arrays import (
    to_list_array,
    to_flat_bytes,
    from_flat_bytes,
    sizes_to_offsets,
)
from tillflow.llm.backtracking import BacktrackingEncoder
from tillflow.llm.tasks import with_derived_columns, sanitize_text

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")

_MAX_CACHED_FRAGMENTS = 400_000
_MAX_CACHED_FRAGMENT_LENGTH = 32

# Encodes differently if the model normalizes text, trims whitespace or lacks byte fallback.
_VALIDATION_TEXT = "  Ｆull ﬁne é\t12  unbelievably \U000e0041\n "


class PieceCodec:
    """Codec for a BPE model that uses byte fallback, adds a leading space and does not normalize.

    ``model_path`` is read at construction time and need not exist on executors. It defaults to
    ``DEFAULT_MODEL`` under ``TOKENIZER_DIR``. Raises ``ValueError`` for an unsupported model,
    detected by comparing this class's encoding of a validation text with the library's.
    """

    def __init__(self, model_path: str | None = None) -> None:
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        self._scores = {}
        self._ids = {}
        self._byte_ids = {}
        surfaces = []
        for token_id in range(model.get_piece_size()):
            piece = model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            packed_id = array("i", [token_id]).tobytes()
            if model.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                self._byte_ids[surfaces[-1][0]] = packed_id
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._scores[piece], self._ids[piece] = (
                    model.get_score(token_id),
                    packed_id,
                )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_silent = np.array([not surface for surface in surfaces])
        raw_pieces = model.id_to_piece(list(range(len(surfaces))))
        self._has_space_mark = np.array(
            [piece.startswith(_SPACE_MARK) for piece in raw_pieces]
        )
        self._can_cut = self._cut_table()
        self._encoder, self._known = None, {}
        sample = [_VALIDATION_TEXT + "".join(list(self._scores)[:256])]
        has_all_bytes = len(self._byte_ids) == 256
        if not has_all_bytes or self.encode(
            pa.array(sample)
        ).to_pylist() != model.encode(sample):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and unchanged text"
            )

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoder": None, "_known": {}}

    def _cut_table(self) -> np.ndarray:
        """Build a lookup table of splittable byte pairs: those that no piece or character spans."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            can_split[pair] = False
        return can_split.ravel()

    def _encode_fragment(self, fragment: str) -> bytes:
        pieces = self._encoder.split(fragment)
        get_id = self._ids.get
        packed_ids = b"".join(
            [get_id(piece) or self._as_byte_ids(piece) for piece in pieces]
        )
        if len(fragment) <= _MAX_CACHED_FRAGMENT_LENGTH:
            self._known[fragment] = packed_ids
        return packed_ids

    def _as_byte_ids(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def _fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return independently encodable fragments of the texts and each text's fragment offset."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARK, " "), " "
        )
        data, offsets = to_flat_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_flat_bytes(data, boundaries, pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs, without BOS or EOS tokens."""
        self._encoder = self._encoder or BacktrackingEncoder(self._scores)
        if len(self._known) > _MAX_CACHED_FRAGMENTS:
            self._known.clear()
        fragments, text_offsets = self._fragments(texts)
        dict_array = pc.dictionary_encode(fragments)
        get_cached = self._known.get
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            get_cached(fragment) or self._encode_fragment(fragment)
            for fragment in distinct
        ]
        data, offsets = to_flat_bytes(
            pa.array(encoded, pa.binary()).take(dict_array.indices)
        )
        return to_list_array(data.view(np.int32), offsets[text_offsets] // 4)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token IDs to text."""
        ids = id_lists.flatten()
        non_null_offsets = sizes_to_offsets(
            ids.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = non_null_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0))
        ]
        ids = ids.drop_null().to_numpy()
        surfaces = self._surfaces.take(ids)
        is_empty = self._is_silent[ids]
        # Split at control tokens so that bytes on either side do not merge into one character.
        boundaries = np.union1d(offsets, np.flatnonzero(is_empty))
        segments = list(
            map(
                _decode_utf8,
                pc.binary_join(to_list_array(surfaces, boundaries), b"").to_pylist(),
            )
        )
        texts = []
        for (start, end), segment_range in zip(
            pairwise(offsets), pairwise(boundaries.searchsorted(offsets))
        ):
            text = "".join(segments[slice(*segment_range)])
            if text and self._has_space_mark[ids[start + is_empty[start:end].argmin()]]:
                text = text[1:]
            texts.append(text)
        return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE_BYTE.sub("�", data.decode(errors="surrogateescape"))


def encode_texts(
    docs: DataFrame, codec: PieceCodec, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite a ``token_ids`` column with the encoded text.

    Null or empty text yields an empty array. Texts are never truncated. Rows are encoded
    independently, so duplicates are preserved and an empty input yields an empty result.
    """
    input_cols = [sanitize_text(text_column)]
    return with_derived_columns(
        docs, input_cols, lambda texts: [codec.encode(texts)], "token_ids array<int>"
    )


def decode_ids(
    docs: DataFrame, codec: PieceCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or overwrite a ``decoded_text`` column with the decoded token IDs.

    Null arrays, null IDs and control tokens produce no text. Each invalid UTF-8 byte decodes to
    U+FFFD. An out-of-vocabulary ID raises an error, as it does in SentencePiece.
    """
    input_cols = [F.col(ids_column).cast("array<int>")]
    return with_derived_columns(
        docs, input_cols, lambda ids: [codec.decode(ids)], "decoded_text string"
    )


def encode_and_decode(
    docs: DataFrame, codec: PieceCodec, text_column: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in a single JVM-to-Python round trip."""

    def encode_and_decode_batch(texts: pa.Array):
        ids = codec.encode(texts)
        return ids, codec.decode(ids)

    return with_derived_columns(
        docs,
        [sanitize_text(text_column)],
        encode_and_decode_batch,
        "token_ids array<int>, decoded_text string",
    )
