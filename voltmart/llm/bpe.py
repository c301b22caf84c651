"""Byte-level BPE encoding and decoding, applied within each partition without a shuffle.

Each word starts as a doubly linked list of bytes. A priority queue holds candidate merges by rank, and
entries invalidated by an earlier merge are skipped, so even very long words take O(n log n) time.
"""

from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.llm.vocabulary import Vocabulary
from voltmart.llm.workers import (
    WordCache,
    as_strings,
    map_distinct,
    prepare_workers,
    with_text_udf,
)

CHUNK_BYTES = 1 << 21

# Letters and numbers added after Unicode 16.0, which the tokenizers library does not classify as such.
_NEW_UNICODE_CHARS = regex.sub(
    "([0-9A-F]+) ?",
    lambda code_point: chr(int(code_point[1], 16)),
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DF1 1246F 12475-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF "
    "18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E "
    "2CEA2-2CEAD 323B0-3FFFF",
)
_NEW_UNICODE_PATTERN = regex.compile(f"[{_NEW_UNICODE_CHARS}]")

# Byte-level pre-tokenization pattern. Splits text into words, each of which is merged independently.
_PRETOKENIZE_TEMPLATE = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"
_PRETOKENIZE_PATTERN = regex.compile(
    _PRETOKENIZE_TEMPLATE.format(letter=r"\p{L}", number=r"\p{N}")
)
_PRETOKENIZE_COMPAT_PATTERN = regex.compile(
    _PRETOKENIZE_TEMPLATE.format(
        letter=rf"[\p{{L}}--[{_NEW_UNICODE_CHARS}]]",
        number=rf"[\p{{N}}--[{_NEW_UNICODE_CHARS}]]",
    ),
    regex.VERSION1,
)

# Possible lead bytes of a UTF-8 whitespace character.
_WHITE_SPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"packed_ids": pa.binary(), "decoded": pa.string()})


def with_token_ids(
    df: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Tokenize each row's full text and add or replace ``token_ids``, an array of int.

    Null or empty text yields no ids. No BOS or EOS tokens are added, but special token strings in the
    text are encoded as those tokens. Malformed UTF-8 is replaced with U+FFFD.
    """
    codec = _broadcast_codec(df, tokenizer_path)
    return with_text_udf(
        df,
        "token_ids",
        text_col,
        lambda texts: codec.value.encode(texts),
        _TOKEN_IDS_TYPE,
        CHUNK_BYTES,
    )


def with_decoded_text(
    df: DataFrame, tokenizer_path: str | None = None, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``. Null arrays, null ids and unknown ids decode to ""; malformed UTF-8 to U+FFFD."""
    codec = _broadcast_codec(df, tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    return df.withColumn("decoded", decode(token_ids_col))


def with_round_trip(
    df: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single Python UDF, so stored tokens can be verified as lossless.

    Adds or replaces the struct ``round_trip``: ``packed_ids`` holds the ids from ``with_token_ids`` as
    little-endian 32-bit integers (the training file format), and ``decoded`` holds the decoded text.
    """
    codec = _broadcast_codec(df, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        packed = _from_buffers(
            ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
        )
        return pa.StructArray.from_arrays(
            [packed, codec.value.decode(ids)], fields=list(_ROUND_TRIP_TYPE)
        )

    return with_text_udf(
        df, "round_trip", text_col, encode_and_decode, _ROUND_TRIP_TYPE, CHUNK_BYTES
    )


def _broadcast_codec(df: DataFrame, tokenizer_path: str | None):
    """Broadcast the codec. Its size depends only on the tokenizer file, not on the data."""
    prepare_workers(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(
        Codec(Vocabulary.read(tokenizer_path))
    )


class Codec:
    """Encodes and decodes one Arrow batch at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self._added_tokens = vocabulary.added_tokens
        self._pieces = pa.array([*vocabulary.pieces, b""], pa.binary())
        self._byte_ids = [vocabulary.pieces.index(bytes([byte])) for byte in range(256)]
        self._ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._merges = vocabulary.merges
        longest_first = sorted(self._added_tokens, key=len, reverse=True)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._letters_hide_no_added_token = not any(
            map(str.isalpha, self._added_tokens)
        )
        self._known_words = WordCache(self._word_ids)
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [
                *_WHITE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self._added_tokens),
            ]
        ] = False

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Split at spaces that precede a word (always a token boundary) and encode each distinct phrase once."""
        data, text_offsets = _to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & self._starts_word[data[1:]]
        is_boundary[text_offsets] = True
        phrase_offsets = np.flatnonzero(is_boundary)
        packed, id_offsets = _to_buffers(
            map_distinct(
                _from_buffers(data, phrase_offsets), self._phrase_ids, pa.binary()
            )
        )
        offsets = id_offsets[np.searchsorted(phrase_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(offsets, packed.view(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        empty_id = len(self._pieces) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        data, piece_offsets = _to_buffers(
            self._pieces.take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            )
        )
        row_offsets = np.cumulative_sum(
            pc.list_value_length(ids).fill_null(0).to_numpy(), include_initial=True
        )
        return pa.array(
            as_strings(_from_buffers(data, piece_offsets[row_offsets])), pa.string()
        )

    def _phrase_ids(self, phrase: bytes) -> bytes:
        if (
            phrase[1:].isalpha()
            and phrase[0] == 0x20
            and self._letters_hide_no_added_token
        ):
            return self._known_words[phrase.decode()]
        packed = []
        for part in self._added.split(phrase.decode(errors="replace")):
            if part in self._added_tokens:
                packed.append(array("i", [self._added_tokens[part]]).tobytes())
            else:
                pattern = (
                    _PRETOKENIZE_PATTERN
                    if part.isascii() or not _NEW_UNICODE_PATTERN.search(part)
                    else _PRETOKENIZE_COMPAT_PATTERN
                )
                packed += map(self._known_words.__getitem__, pattern.findall(part))
        return b"".join(packed)

    def _word_ids(self, word: str) -> bytes:
        return array("i", self.merge(word.encode())).tobytes()

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to one word, lowest rank first, breaking ties by leftmost position."""
        get_rank = self._ranks.get
        merges = self._merges
        length = len(word)
        # None marks a symbol removed by a merge. The trailing None is the tail sentinel and, at index -1, the head.
        symbols = [*map(self._byte_ids.__getitem__, word), None]
        next_links = list(range(1, length + 2))
        prev_links = list(range(-1, length))
        queue = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
            if rank is not None
        ]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, None
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(queue, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol is not None]


def _to_buffers(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the values and their offsets, including the end offset."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from data and offset buffers. The inverse of ``_to_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
