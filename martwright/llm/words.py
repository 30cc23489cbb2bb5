"""Vectorised word splitting for text batches, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.arrays import lengths_to_offsets

# Translation table that maps non-alphanumeric ASCII to spaces and preserves all other UTF-8 bytes.
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `ids[offsets[i]:offsets[i + 1]]` indexes `vocabulary` for text i."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as parallel arrays of text indices, word ids and counts."""
        text_indices = np.repeat(np.arange(len(self.offsets) - 1), self.lengths)
        packed_keys, counts = np.unique(
            text_indices << 32 | self.ids, return_counts=True
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts yield no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return Words(
        encoded.indices.to_numpy(), lengths_to_offsets(lengths), encoded.dictionary
    )


def split_normalised_words(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on non-alphanumeric ASCII characters."""
    return split_words(translate_bytes(texts, _PUNCTUATION_TO_SPACE.lower()))


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Apply a byte translation table to each text. Nulls become empty strings."""
    data, offsets = utf8_bytes(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data.tobytes().translate(table))
    return pa.LargeStringArray.from_buffers(len(texts), *buffers)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary_array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
