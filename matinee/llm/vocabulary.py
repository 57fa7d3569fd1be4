"""Load byte-level BPE vocabularies from common tokenizer file formats."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to token id (also the merge rank), and the pre-tokenization pattern.

    The pattern must match every character. It may use a lookahead of a few characters, but no lookbehind.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.tiktoken`` rank file or a byte-level ``.json`` tokenizer; ``directory`` defaults to ``$TOKENIZER_DIR``.

    The file is only needed on the driver. Special tokens are excluded, so they are tokenized as ordinary text.
    """
    path = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / name
    return Vocabulary(
        _read_json_ranks(path) if path.suffix == ".json" else _read_tiktoken_ranks(path)
    )


def _read_tiktoken_ranks(path: Path) -> dict[bytes, int]:
    lines = (line.split() for line in path.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _read_json_ranks(path: Path) -> dict[bytes, int]:
    """Read JSON token ranks. Visible Latin-1 characters encode their own byte; other bytes use code points from 256."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    code_point_to_byte = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    tokenizer = json.loads(path.read_bytes())
    special_ids = {token["id"] for token in tokenizer["added_tokens"]}
    tokens = tokenizer["model"]["vocab"].items()
    return {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in tokens
        if rank not in special_ids
    }
