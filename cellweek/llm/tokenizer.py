"""A byte-level BPE vocabulary that travels with the tasks; only the submitting machine needs its file."""

import json
import os
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers

from cellweek.errors import ValidationError

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# How byte-level vocabularies split text into pre-tokens. No token reaches across two of them.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _build_merge_ranks(
    vocabulary: dict[str, int], special: dict[str, int]
) -> dict[bytes, int]:
    """The ids by their bytes. In the file, bytes that do not print are spelt from U+0100 on."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    to_bytes = dict(enumerate(unprintable, 256))
    return {
        token.translate(to_bytes).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in special
    }


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Whether the text is split by PRE_TOKEN alone, and a token's id is also its merge priority."""
    splitter = spec["pre_tokenizer"] or {}
    model = spec["model"]
    if (
        spec["normalizer"]
        or model["type"] != "BPE"
        or splitter.get("type") != "ByteLevel"
    ):
        return False
    merged = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and merged == sorted(merged)
    )


@dataclass(frozen=True)
class ByteBpe:
    """Gives the ids that ``tokenizers`` gives for its JSON file with ``add_special_tokens=False``.

    The same vocabulary runs about six times faster on ``tiktoken``, which therefore does the work.
    """

    file_content: bytes = field(repr=False)
    engine: tiktoken.Encoding

    def encode(self, text: str) -> np.ndarray:
        """The text's ids, as unsigned 32-bit integers."""
        try:
            return self.engine.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        except ValueError:
            # The pattern matcher of tiktoken gives up on a million spaces in a row.
            encoded = tokenizers.Tokenizer.from_buffer(self.file_content).encode(
                text, add_special_tokens=False
            )
            return np.array(encoded.ids, np.uint32)


def load_tokenizer(path: str | None = None) -> ByteBpe:
    """Read a ``tokenizers`` file, by default DEFAULT_VOCABULARY in the folder that TOKENIZER_DIR names."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValidationError(
            "give the tokenizer's path, or set TOKENIZER_DIR to its folder"
        )
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()
    spec = json.loads(content)
    if not _is_plain_byte_bpe(spec):
        raise ValidationError(
            f"{path or DEFAULT_VOCABULARY} is not a plain byte-level BPE tokenizer"
        )
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = _build_merge_ranks(spec["model"]["vocab"], special)
    engine = tiktoken.Encoding(
        "corpus",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )
    return ByteBpe(content, engine)
