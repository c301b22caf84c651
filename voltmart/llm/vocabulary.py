"""Load the vocabulary of a byte-level BPE tokenizer from its JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

DEFAULT_FILE = "byte_bpe_50k.json"


def default_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the tokenizer's path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_FILE}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@dataclass(frozen=True)
class Vocabulary:
    """``pieces`` holds token bytes indexed by id; ``merges`` holds (left, right, merged) ids in rank order."""

    pieces: list[bytes]
    merges: list[tuple[int, int, int]]
    added_tokens: dict[str, int]

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Load and validate a tokenizer file. The file only needs to exist on the driver."""
        path = path or default_path()
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _unsupported_options(tokenizer):
            raise ValueError(
                f"{path} is no plain byte-level BPE tokenizer: it uses {', '.join(unsupported)}."
            )
        vocab = tokenizer["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        added_tokens = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        pieces = {
            id_: bytes(map(byte_decoder.get, piece))
            for piece, id_ in vocab.items()
            if piece not in added_tokens
        }
        pieces |= {id_: content.encode() for content, id_ in added_tokens.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            [pieces.get(id_, b"") for id_ in range(max(pieces) + 1)],
            merges,
            added_tokens,
        )


def _build_byte_decoder() -> dict[str, int]:
    """Map characters back to bytes. Printable Latin-1 bytes encode as themselves, the rest from U+0100 upward."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(remapped)
    }


def _unsupported_options(tokenizer: dict) -> list[str]:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    options = {
        "another model": model["type"] != "BPE",
        "a normalizer": tokenizer["normalizer"],
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "added tokens with spaces": any(
            " " in token["content"] for token in added_tokens
        ),
    }
    for name in (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ):
        options[name] = model.get(name)
    for name in ("single_word", "lstrip", "rstrip"):
        options[name] = any(token[name] for token in added_tokens)
    return [name for name, enabled in options.items() if enabled]
