"""The pieces of a SentencePiece model file, read as a unigram vocabulary."""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

import sentencepiece

SPACE = "▁"

#: How far below the rarest piece an unknown character scores.
UNKNOWN_PENALTY = 10.0

#: Added to the rank of a piece before its probability is taken to fall with it, as the first ranks fall more slowly.
RANK_SHIFT = 100

#: Texts are cut before spaces, at line ends and between letters and other characters, which no piece crosses.
UNITS = re.compile(r" *[^\W\d_²]+| *(?:[^\w \n]|[\d_²])+|\n| +")


@dataclass(frozen=True)
class Vocabulary:
    """Piece texts with ids and scores; ids of the 256 single bytes that spell unknown characters."""

    scores: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    longest: int
    unknown_score: float


def read_vocabulary(model_file: str) -> Vocabulary:
    """The ordinary pieces of ``model_file`` with scores that can be summed along a segmentation.

    A unigram model has such scores, its pieces' log-probabilities.  A model
    for pair merging only has ranks (0, -1, -2 and so on); its pieces get the
    log-probabilities that Zipf's law gives for these ranks.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): (i, model.get_score(i)) for i in plain}
    if all(s.is_integer() for _, s in scores.values()):
        scores = {piece: (i, -log(RANK_SHIFT - s)) for piece, (i, s) in scores.items()}
    if any(len(UNITS.findall(p.replace(SPACE, " "))) != 1 for p in scores):
        raise ValueError("pieces that cross words or lines are not supported")
    byte_ids = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError("the model must spell unknown characters as bytes")
    return Vocabulary(scores, byte_ids, max(map(len, scores)), min(s for _, s in scores.values()) - UNKNOWN_PENALTY)


def units(text: str) -> list[str]:
    """The text with its leading space, cut where no piece can cross; joined, they are that text."""
    return UNITS.findall(f" {text}") if text else []
