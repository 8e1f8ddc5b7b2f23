"""SentencePiece vocabularies: their pieces, scores and a matcher for all pieces in a text."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

SPACE = "▁"  # stands for a space in pieces


@dataclass
class PieceVocabulary:
    """A vocabulary read from the content of a SentencePiece model file."""

    model: bytes
    text: dict[str, int] = field(init=False)  # ordinary pieces and their ids
    scores: list[float] = field(init=False)
    data: list[bytes] = field(init=False)  # what each id stands for, as UTF-8
    byte_ids: list[int] = field(init=False)  # by byte; empty without byte fallback
    unknown: int = field(init=False)

    def __post_init__(self) -> None:
        from sentencepiece import SentencePieceProcessor

        file = SentencePieceProcessor(model_proto=self.model)
        self.text, self.data, bytes_found = {}, [], {}
        self.scores = [file.get_score(i) for i in range(file.get_piece_size())]
        self.unknown = file.unk_id()
        for i in range(file.get_piece_size()):
            piece = file.id_to_piece(i)
            if file.is_byte(i):
                bytes_found[int(piece[1:-1], 16)] = i
                self.data.append(bytes([int(piece[1:-1], 16)]))
            elif file.is_control(i) or file.is_unknown(i) or file.is_unused(i):
                self.data.append(" ⁇ ".encode() if file.is_unknown(i) else b"")
            else:
                self.text[piece] = i
                self.data.append(piece.replace(SPACE, " ").encode())
        self.byte_ids = [bytes_found[b] for b in range(256)] if len(bytes_found) == 256 else []

    def matcher(self, pieces: dict[str, object] | None = None):
        """An Aho-Corasick automaton over the pieces, giving each match's value."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for piece, value in (pieces or {p: len(p) for p in self.text}).items():
            automaton.add_word(piece, value)
        automaton.make_automaton()
        return automaton


def read_piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The content of a model file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
