"""Count greedy longest-match WordPiece tokens in linear time, without a shuffle.

The vocabulary is stored as a trie. On a mismatch, a failure link leads to the node for the suffix that
remains after popping the longest matching pieces, and each link stores the number of pieces popped
(Song et al., "Fast WordPiece Tokenization", 2021). Each byte is read once and tokens are never materialized.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from voltmart.llm.vocabulary import Vocabulary
from voltmart.llm.workers import (
    WordCache,
    as_strings,
    map_distinct,
    prepare_workers,
    with_text_udf,
)

# Split on whitespace, and treat each punctuation mark or ASCII symbol as a separate word.
_PRETOKENIZE_PATTERN = regex.compile(r"[^\s\p{P}!-/:-@\[-`{-~]+|\S")

_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NO_LINK = -1


class PieceAutomaton:
    """Tries of word-initial and continuation pieces, connected by failure links."""

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_WORD_ROOT, initial_pieces),
            (_CONTINUATION_ROOT, continuation_pieces),
        ):
            for piece in filter(None, pieces):
                node = root
                for byte in piece:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                    node = children[node][byte]
                terminal_nodes.add(node)
        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._links = [_NO_LINK] * len(children)
        self._popped = [0] * len(children)
        self._counts = WordCache(self._count_phrase)

        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._popped[node] = _CONTINUATION_ROOT, 1
                    continue
                link = self._links[parent]
                pop_count = self._popped[parent]
                while link != _NO_LINK and byte not in children[link]:
                    link, pop_count = self._links[link], pop_count + self._popped[link]
                if link != _NO_LINK:
                    self._links[node], self._popped[node] = (
                        children[link][byte],
                        pop_count,
                    )

    @classmethod
    def from_piece_list(cls, path: str, prefix: str = "##") -> "PieceAutomaton":
        """Load a WordPiece vocabulary with one piece per line, where ``prefix`` marks continuation pieces."""
        pieces, prefix = Path(path).read_bytes().splitlines(), prefix.encode()
        continuation_pieces = (
            piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
        )
        return cls(
            (piece for piece in pieces if not piece.startswith(prefix)),
            continuation_pieces,
        )

    @classmethod
    def from_byte_level(cls, path: str | None = None) -> "PieceAutomaton":
        """Load a byte-level vocabulary. Pieces with a leading space only start words; the rest match anywhere."""
        pieces = Vocabulary.read(path).pieces
        return cls(
            (piece.removeprefix(b" ") for piece in pieces),
            (piece for piece in pieces if piece[:1] != b" "),
        )

    def count_word(self, word: bytes) -> int:
        """Count the tokens in a word. A word that cannot be tokenized counts as one unknown token."""
        get_child = self._edges.get
        failure_links = self._links
        pop_counts = self._popped
        node, count = _WORD_ROOT, 0
        for byte in word:
            while (child := get_child(node << 8 | byte)) is None:
                count += pop_counts[node]
                if (node := failure_links[node]) == _NO_LINK:
                    return 1
            node = child
        while node > _CONTINUATION_ROOT:
            count += pop_counts[node]
            node = failure_links[node]
        return 1 if node == _NO_LINK else count

    def count_texts(self, texts: pa.BinaryArray) -> pa.Array:
        segments = pc.ascii_split_whitespace(pa.array(as_strings(texts), pa.string()))
        counts = map_distinct(
            segments.values, self._counts.__getitem__, pa.int64()
        ).to_numpy()
        return pa.array(
            np.diff(
                np.cumulative_sum(counts, include_initial=True)[
                    segments.offsets.to_numpy()
                ]
            )
        )

    def _count_phrase(self, segment: str) -> int:
        if segment.isalpha():
            return self.count_word(segment.encode())
        return sum(
            map(self.count_word, map(str.encode, _PRETOKENIZE_PATTERN.findall(segment)))
        )


def with_token_count(
    docs_df: DataFrame, automaton: PieceAutomaton, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the number of WordPiece tokens in each row's full text.

    Null and blank texts count as 0. Case and accents are preserved, and there is no word length limit.
    The automaton is broadcast; its size depends only on the vocabulary, not on the data.
    """
    prepare_workers(docs_df.sparkSession)
    automaton_bc = docs_df.sparkSession.sparkContext.broadcast(automaton)
    return with_text_udf(
        docs_df,
        "n_tokens",
        text_col,
        lambda texts: automaton_bc.value.count_texts(texts),
        pa.int64(),
    )
