"""The vocabulary of a pretrained SentencePiece model, as plain arrays for use on executors."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from hourcast.llm.words import Words, utf8_bytes

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Longer words are split into chunks of this many bytes to bound the size of each lattice.
MAX_WORD_BYTES = 256

_UNKNOWN = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for the pieces of a SentencePiece model.

    `surfaces` maps each id to its decoded bytes, `text_ids` lists the ids of normal pieces, and
    `byte_ids` maps each byte value to its fallback piece. `joined` is indexed by a byte pair read
    as a little-endian integer and marks the pairs that can occur within a piece or a character.
    """

    surfaces: list[bytes]
    scores: np.ndarray
    text_ids: list[int]
    byte_ids: list[int]
    leading_space: bool
    joined: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load the model at `path`, or the default model in `$TOKENIZER_DIR` if omitted."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = range(model.get_piece_size())
        text_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]

        surfaces = [b""] * len(ids)
        for value, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([value])
        surfaces[model.unk_id()] = _UNKNOWN
        joined = np.zeros((256, 256), bool)
        joined[0x80:0xC0] = True
        for piece_id in text_ids:
            surfaces[piece_id] = model.id_to_piece(piece_id).replace("▁", " ").encode()
            for first, second in pairwise(surfaces[piece_id]):
                joined[second, first] = True
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        leading_space = model.encode("a", out_type=str)[0].startswith("▁")
        return cls(surfaces, scores, text_ids, byte_ids, leading_space, joined.ravel())

    @property
    def log_probabilities(self) -> np.ndarray:
        """Piece log probabilities: unigram scores as is, or Zipf's law estimates from BPE ranks."""
        if (self.scores != self.scores.round()).any():
            return self.scores
        zipf_weights = 1 / np.arange(1, len(self.scores) + 1)
        return np.log(zipf_weights / zipf_weights[self.text_ids].sum())

    @cached_property
    def _surface_table(self) -> pa.Array:
        return pa.array([*self.surfaces, _UNKNOWN])

    def decode(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        unknown_index = len(self.surfaces)
        ids = np.minimum(
            piece_ids.values.fill_null(unknown_index).to_numpy().view(np.uint32),
            unknown_index,
        )
        pieces = pa.ListArray.from_arrays(
            piece_ids.offsets, self._surface_table.take(ids)
        )
        prefix = b" " if self.leading_space else b""
        text_bytes = pc.binary_join(pieces, b"").to_pylist()
        texts = [
            data.removeprefix(prefix).decode(errors="replace") for data in text_bytes
        ]
        return pc.if_else(piece_ids.is_valid(), pa.array(texts, pa.string()), None)

    def split(self, texts: pa.Array) -> Words:
        """Pre-tokenize texts into words at boundaries no piece can span, preserving every byte.

        Segmenting each word independently is therefore equivalent to segmenting the whole text.
        """
        if self.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        data, text_offsets = utf8_bytes(texts)
        byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=1)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined.take(byte_pairs)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        oversized_words = np.flatnonzero(np.diff(boundaries) > MAX_WORD_BYTES)
        for i in oversized_words:
            for offset in range(
                boundaries[i] + MAX_WORD_BYTES, boundaries[i + 1], MAX_WORD_BYTES
            ):
                while 0x80 <= data[offset] < 0xC0:
                    offset -= 1
                is_boundary[offset] = True
        if oversized_words.size:
            boundaries = np.flatnonzero(is_boundary)
        return Words(
            data,
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, text_offsets),
        )
