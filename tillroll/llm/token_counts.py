"""Count the tokens of a unigram tokenizer without building any token."""

from __future__ import annotations

import ahocorasick
from pyspark.sql import DataFrame

from tillroll.llm.pieces import SPACE, Vocabulary, read_vocabulary, units
from tillroll.llm.texts import map_texts

#: Words whose counts a worker remembers before it starts anew.
REMEMBERED = 1_000_000

RESULT = "n_tokens bigint, n_unknown bigint"


class Counter(dict):
    """(tokens, unknown characters) of each unit of text, computed when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for piece, (_, score) in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, unit: str) -> tuple[int, int]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[unit] = self.count(unit.replace(" ", SPACE))
        return found

    def count(self, unit: str) -> tuple[int, int]:
        """Best path through all piece matches, keeping a score and counts per position.

        The automaton reports the matches of an end position from the longest
        to the shortest, and only a higher score replaces a path: of equal
        paths that with the earliest start of its last piece wins, as in the
        tokenizer.  A character that is no piece costs the unknown score and
        counts as its UTF-8 bytes.
        """
        unknown = self.vocabulary.unknown_score
        best: list[tuple[float, int, int] | None] = [(0.0, 0, 0), *[None] * len(unit)]
        at = 0

        def close(upto: int) -> None:
            """Positions that no single-character piece ends at may be reached by an unknown character."""
            nonlocal at
            while at < upto:
                at += 1
                if at not in single:
                    score, tokens, missing = best[at - 1]
                    if best[at] is None or score + unknown > best[at][0]:
                        best[at] = (score + unknown, tokens + len(unit[at - 1].encode("utf-8", "replace")), missing + 1)

        single: set[int] = set()
        for last, (length, piece_score) in self.automaton.iter(unit):
            end = last + 1
            close(end - 1)
            if length == 1:
                single.add(end)
            score, tokens, missing = best[end - length]
            if best[end] is None or score + piece_score > best[end][0]:
                best[end] = (score + piece_score, tokens + 1, missing)
        close(len(unit))
        return best[-1][1:]


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column ``tokens``: the number of tokens, and of characters spelt as bytes.

    NULL and empty texts have no tokens.  Texts are cut into words first,
    which no piece crosses; each distinct word is searched once per worker.
    """
    vocabulary = read_vocabulary(model_file)

    def begin():
        known = Counter(vocabulary)

        def count(text: bytes | None) -> tuple[int, int]:
            found = [known[u] for u in units(text.decode("utf-8", "replace") if text else "")]
            return sum(n for n, _ in found), sum(m for _, m in found)

        return lambda texts: list(map(count, texts))

    return map_texts(docs, begin, RESULT, text_col, carry, "tokens")
