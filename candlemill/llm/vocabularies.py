"""Readers for published tokenizer vocabularies. The files are read only on the driver, never in a task."""

import base64
import os
from pathlib import Path

import sentencepiece

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# WordPiece marks the pieces that continue a word; SentencePiece marks those that begin one.
CONTINUATION_PREFIX = "##"
_WORD_START_PREFIX = "▁"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder of the tokenizer files, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder) / name


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, where each line has a Base64-encoded token and its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_word_pieces(path: str | Path) -> list[str]:
    """Read a WordPiece vocabulary (one piece per line), or convert a SentencePiece ``.model`` to WordPiece notation.

    SentencePiece can start a word with a bare prefix and any character, so single characters are also word-initial.
    """
    if Path(path).suffix != ".model":
        return [line for line in Path(path).read_text("utf-8").split("\n") if line]
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = [
        model.id_to_piece(index)
        for index in range(len(model))
        if not any(check(index) for check in special_checks)
    ]
    initial_pieces = {
        piece.removeprefix(_WORD_START_PREFIX)
        for piece in pieces
        if piece[0] == _WORD_START_PREFIX or len(piece) == 1
    }
    continuation_pieces = {CONTINUATION_PREFIX + piece for piece in pieces}
    return sorted(
        piece
        for piece in initial_pieces | continuation_pieces
        if piece and _WORD_START_PREFIX not in piece
    )
