"""Test BPE encoding and WordPiece counts against the tokenizers library and a brute-force reference."""

import hashlib
import struct
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    build_edge_case_rows,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import (
    get_final_plan,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)
from voltmart.llm.bpe import Codec, with_decoded_text, with_token_ids
from voltmart.llm.jobs import bpe_round_trip, word_piece_counts
from voltmart.llm.vocabulary import Vocabulary
from voltmart.llm.wordpiece import PieceAutomaton, with_token_count


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def codec() -> Codec:
    return Codec(Vocabulary.read(tokenizer_path()))


def encode_with_reference(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def count_greedy_pieces(
    word: bytes, initial_pieces: set[bytes], continuation_pieces: set[bytes]
) -> int:
    count = 0
    while word:
        match_ends = [
            end
            for end in range(1, len(word) + 1)
            if word[:end] in (continuation_pieces if count else initial_pieces)
        ]
        if not match_ends:
            return 1
        word, count = word[match_ends[-1] :], count + 1
    return count


def test_bpe_round_trips_random_whitespace_apostrophes_and_special_tokens(
    library, codec
):
    rng = Random(0)
    fragments = [
        *"    \n\t\r\x1c\x85\xa0\u2003\u3000'sdé£1٣<|电_",
        "'ll",
        "the",
        "ing",
        "<|endoftext|>",
        "🚗",
        "\u0558",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    encoded = codec.encode(pa.array(texts).cast(pa.binary()))
    assert encoded.to_pylist() == encode_with_reference(library, texts)
    assert codec.decode(encoded).to_pylist() == texts


def test_pre_tokenization_matches_reference_across_unicode_scripts(library, codec):
    """A contraction stays intact after a letter or digit; any other character is grouped with the apostrophe."""
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    texts = [
        "".join(
            f"{chr(code_point)}'s " for code_point in code_points[offset : offset + 500]
        )
        for offset in range(0, len(code_points), 500)
    ]
    assert codec.encode(
        pa.array(texts).cast(pa.binary())
    ).to_pylist() == encode_with_reference(library, texts)


def test_edge_case_rows_round_trip_without_shuffle(spark, library):
    encoded_df = with_token_ids(
        with_conflicting_columns(documents(spark, build_edge_case_rows())),
        tokenizer_path(),
    )
    result_df = with_decoded_text(encoded_df, tokenizer_path()).select(
        "text", "token_ids", "decoded"
    )
    rows = collect_dicts(result_df)
    texts = [text or "" for _, text in build_edge_case_rows()]
    assert [row["token_ids"] for row in rows] == encode_with_reference(library, texts)
    assert [row["decoded"] for row in rows] == texts
    assert "Exchange" not in get_final_plan(result_df)


def test_handles_invalid_token_ids_and_invalid_utf8(spark, library):
    partial_char_ids = encode_with_reference(library, ["电"])[0][:1]
    token_id_arrays = [None, [], [None, 64, -1, 99_999], [64, *partial_char_ids, 50256]]
    token_ids_df = spark.createDataFrame(
        [(ids,) for ids in token_id_arrays], "token_ids array<int>"
    )
    assert [row.decoded for row in with_decoded_text(token_ids_df).collect()] == [
        "",
        "",
        "a",
        "a\ufffd<|endoftext|>",
    ]
    # The invalid UTF-8 is synthetic test data.
    assert (
        with_token_ids(spark.sql("SELECT string(X'61FF') AS text")).first()[1]
        == encode_with_reference(library, ["a\ufffd"])[0]
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        Vocabulary.read(tokenizer_path("word_bpe_49k.json"))


def test_bpe_round_trip_digests_match_reference_on_sample_data(
    spark, sample_dir, library
):
    docs = read_table_rows(sample_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            len(ids),
            *(
                hashlib.sha256(content).hexdigest()
                for content in (packed_ids, doc["text"].encode())
            ),
        )
        for doc, ids in zip(
            docs, encode_with_reference(library, [doc["text"] for doc in docs])
        )
        for packed_ids in [struct.pack(f"<{len(ids)}I", *ids)]
    ]
    assert collect_sorted_tuples(bpe_round_trip(spark, sample_dir)) == sorted(expected)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_counts_match_greedy_reference(seed):
    rng = Random(seed)

    def generate_byte_strings(count: int, max_length: int) -> set[bytes]:
        return {
            bytes(rng.choices(b"abc", k=rng.randint(1, max_length)))
            for _ in range(count)
        }

    initial_pieces = generate_byte_strings(25, 5)
    continuation_pieces = generate_byte_strings(25, 4)
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    for word in generate_byte_strings(400, 12):
        assert automaton.count_word(word) == count_greedy_pieces(
            word, initial_pieces, continuation_pieces
        ), word


def test_wordpiece_counts_match_reference_tokenizer(spark, tmp_path):
    chars = sorted(
        set("".join(filter(None, EDGE_CASE_TEXTS[:4] + EDGE_CASE_TEXTS[6:])))
        - set(" \t\r\n\v\fx")
    )
    pieces = [
        "[UNK]",
        "short",
        "wor",
        "words",
        "spa",
        "##ced",
        "电动",
        *chars,
        *(f"##{char}" for char in chars),
    ]
    (vocab_path := tmp_path / "vocab.txt").write_text(
        "\n".join(pieces), encoding="utf-8"
    )
    tokenizer = Tokenizer(
        models.WordPiece({piece: token_id for token_id, piece in enumerate(pieces)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    docs_df = with_conflicting_columns(documents(spark, build_edge_case_rows()))
    counts_df = with_token_count(
        docs_df, PieceAutomaton.from_piece_list(str(vocab_path))
    )
    expected = encode_with_reference(
        tokenizer, [text or "" for _, text in build_edge_case_rows()]
    )
    assert [row.n_tokens for row in counts_df.select("n_tokens").collect()] == list(
        map(len, expected)
    )


def test_counts_pieces_in_very_long_word():
    assert (
        PieceAutomaton([b"x"], [b"x", b"xxx", b"x" * 50 + b"y"]).count_word(
            b"x" * 300_002
        )
        == 100_002
    )


def test_wordpiece_counts_match_greedy_reference_on_sample_data(spark, sample_dir):
    pieces = Vocabulary.read(tokenizer_path()).pieces
    pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    initial_pieces = {piece.removeprefix(b" ") for piece in pieces}
    continuation_pieces = set(pieces)
    docs = {
        row["doc_id"]: pre_tokenizer.pre_tokenize_str(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    words = {word for doc in docs.values() for word, _ in doc}
    piece_counts = {
        word: count_greedy_pieces(word.encode(), initial_pieces, continuation_pieces)
        for word in words
    }
    expected = [
        (doc_id, sum(piece_counts[word] for word, _ in doc))
        for doc_id, doc in sorted(docs.items())
    ]
    assert collect_sorted_tuples(word_piece_counts(spark, sample_dir)) == expected
