"""SentencePiece encoding and decoding, with source byte offsets for each encoded piece."""

import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from protkin.llm.merges import BpeMerges
from protkin.llm.normalization import SPACE_MARK, CharacterMap, Normalizer
from protkin.llm.ragged import Ragged, lengths_to_offsets
from protkin.llm.tasks import columns, with_computed_columns
from protkin.llm.texts import character_starts, code_points, sanitize_text

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_SPELLING, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def with_pieces(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Tokenize each full text and add ``ids``, ``starts``, ``ends`` and ``decoded`` columns.

    The IDs match the sentencepiece library's, without BOS or EOS tokens. Piece ``i`` covers the
    UTF-8 byte range ``[starts[i], ends[i])`` of the original text. When one character produces
    several pieces, the last spans the character and the others have empty ranges. Null or empty
    text has no pieces and decodes to the empty string.
    """
    schema = "ids array<int>, starts array<int>, ends array<int>, decoded string"
    return with_computed_columns(
        docs, sanitize_text(text_col), _encode, schema, SentencePieceModel(model_path)
    )


def with_decoded_text(
    df: DataFrame, model_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Decode an array column of token IDs into a ``decoded`` text column.

    Null arrays are treated as empty, null elements are skipped, and out-of-vocabulary IDs decode
    as the unknown token.
    """
    non_null_ids = coalesce(array_compact(ids_col), array()).cast("array<long>")
    return with_computed_columns(
        df, non_null_ids, _decode, "decoded string", SentencePieceModel(model_path)
    )


class SentencePieceModel:
    """A BPE model with byte fallback and no cross-word pieces. Other models are rejected."""

    def __init__(self, path: str) -> None:
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        trainer, normalizer, denormalizer = (
            dict(
                _parse_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        entries = [
            dict(_parse_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        piece_types = np.array([entry.get(_KIND, _NORMAL) for entry in entries])
        pieces = [
            entry[_SPELLING].replace(SPACE_MARK, b" ").decode() for entry in entries
        ]
        vocab = {pieces[i]: i for i in np.flatnonzero(piece_types == _NORMAL).tolist()}
        if not (
            trainer.get(_MODEL_TYPE) == _BPE
            and trainer.get(_BYTE_FALLBACK)
            and normalizer.get(_ESCAPE_SPACES, True)
            and not (trainer.get(_SPACE_AS_SUFFIX) or denormalizer.get(_CHARACTER_MAP))
            and np.isin(piece_types, (_NORMAL, _UNKNOWN, _CONTROL, _BYTE)).all()
            and all(
                " " not in piece.lstrip(" ") and vocab.keys() >= set(piece)
                for piece in vocab
            )
        ):
            raise ValueError(f"{path} is not a plain BPE model with byte fallback")

        self._normalizer = Normalizer(
            CharacterMap(normalizer.get(_CHARACTER_MAP, b"")),
            add_dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            remove_extra_spaces=bool(normalizer.get(_REMOVE_EXTRA_SPACES, True)),
        )
        scores = [
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ]
        self._merges = _build_merges(vocab, scores)
        self._kinds = piece_types
        self._byte_ids = np.array(
            [pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        )
        code_point_to_id = {
            ord(piece): i for piece, i in vocab.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

        self._unknown_id = int(np.argmax(piece_types == _UNKNOWN))
        surfaces = {i: piece.encode() for piece, i in vocab.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        surfaces[self._unknown_id] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        ordered_surfaces = [surfaces.get(i, b"") for i in range(len(piece_types))]
        self._surfaces = Ragged.of_bytes(pa.array(ordered_surfaces))

    def encode(self, texts: pa.Array) -> tuple[Ragged, Ragged, Ragged]:
        """Return each text's token IDs and their start and end byte offsets in the source."""
        alignments = [
            self._normalizer.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        normalized = Ragged.of_bytes(
            pa.array([aligned.text for aligned in alignments], pa.binary())
        )
        word_starts = normalized.values == ord(" ")
        word_starts[1:] &= normalized.values[:-1] != ord(" ")
        ids = self._merges.encode(normalized, word_starts, self._spell)

        # Move boundaries between a character's byte-fallback pieces back to the character's start.
        boundaries = lengths_to_offsets(self._surfaces.lengths[ids.values])
        pending = np.flatnonzero(self._kinds[ids.values] == _BYTE)
        while len(
            pending := pending[normalized.values[boundaries[pending]] & 0xC0 == 0x80]
        ):
            boundaries[pending] -= 1
        # Each text has one source offset per byte plus an end offset, so shift indices by row.
        origins = np.concatenate(
            [aligned.origins for aligned in alignments], dtype=np.int32
        )
        shift = np.repeat(np.arange(len(texts)), ids.lengths)
        starts = origins[boundaries[:-1] + shift]
        ends = origins[boundaries[1:] + shift]
        return ids, Ragged(starts, ids.offsets), Ragged(ends, ids.offsets)

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each list of token IDs, replacing every invalid UTF-8 byte with U+FFFD."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._kinds))
        piece_ids = np.where(in_vocab, ids.values, self._unknown_id)
        surfaces = self._surfaces.take(piece_ids)
        text_offsets = surfaces.offsets[ids.offsets]
        first_nonempty = (
            np.searchsorted(surfaces.offsets, text_offsets[:-1], side="right") - 1
        )
        strip_prefix = (
            self._normalizer.add_dummy_prefix or self._normalizer.remove_extra_spaces
        )
        texts = Ragged(surfaces.values, text_offsets).to_binary().to_pylist()
        for row, text in enumerate(texts):
            if (
                strip_prefix
                and text[:1] == b" "
                and self._kinds[piece_ids[first_nonempty[row]]] == _NORMAL
            ):
                texts[row] = text[1:]
        return [_decode_utf8_lossy(text) for text in texts]

    def _spell(self, words: Ragged) -> Ragged:
        """Return initial BPE symbols: one per character, or one per byte if out of vocabulary."""
        starts = character_starts(words.values)
        char_ids = self._character_ids.take(
            code_points(words.values.tobytes().decode()), mode="clip"
        )
        symbols = self._byte_ids[words.values]
        keep_mask = np.repeat(char_ids < 0, np.diff(starts, append=len(symbols)))
        symbols[starts], keep_mask[starts] = (
            np.where(char_ids < 0, symbols[starts], char_ids),
            True,
        )
        return Ragged(symbols[keep_mask], lengths_to_offsets(keep_mask)[words.offsets])


def _encode(texts: pa.Array, model: SentencePieceModel) -> pa.StructArray:
    ids, starts, ends = model.encode(texts)
    spans = {"starts": starts.to_lists(), "ends": ends.to_lists()}
    return columns(ids=ids.to_lists(), **spans, decoded=model.decode(ids))


def _decode(lists: pa.Array, model: SentencePieceModel) -> pa.StructArray:
    ids = Ragged(
        lists.flatten().to_numpy(), lengths_to_offsets(lists.value_lengths().to_numpy())
    )
    return columns(decoded=model.decode(ids))


def _decode_utf8_lossy(utf8: bytes) -> str:
    try:
        return utf8.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", utf8.decode(errors="surrogateescape"))


def _build_merges(vocab: dict[str, int], scores: list[float]) -> BpeMerges:
    """Build merge rules for piece pairs whose concatenation is in ``vocab``, best score first."""
    ranks = {
        score: rank for rank, score in enumerate(sorted(set(scores), reverse=True))
    }
    return BpeMerges(
        {
            (vocab[piece[:split]], vocab[piece[split:]]): (
                ranks[scores[merged_id]],
                merged_id,
            )
            for piece, merged_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
    )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized Protocol Buffers message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + length]
            offset += length
