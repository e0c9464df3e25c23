"""Token counts without tokens: a Viterbi pass that carries only the best score and piece count.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character.  For each end, the best-scoring way there wins; between equal scores
the piece that starts first wins, as unigram tokenizers choose.  A character
that no single piece covers costs ten more than the worst piece and counts one
token per UTF-8 byte.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from wellspring.llm.pieces import Pieces, load_pieces, model_path
from wellspring.llm.texts import scan_texts

#: Text parts whose counts a worker remembers; when full, it starts anew.
REMEMBERED = 600_000
#: What an uncovered character costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.scores.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(pieces.scores.values()) - UNKNOWN_PENALTY
        self.known: dict[str, tuple[int, float]] = {}

    def best(self, part: str) -> tuple[int, float]:
        """Piece count and score of the best segmentation of ``part``."""
        found = self.known.get(part)
        if found is not None:
            return found
        size = len(part)
        scores: list[float | None] = [0.0] + [None] * size
        counts = [0] * (size + 1)
        reached = 0  # ends up to here are settled

        def settle(end: int) -> None:
            """Uncovered characters up to ``end``, each after all pieces that end with it."""
            nonlocal reached
            while reached < end:
                reached += 1
                character = part[reached - 1]
                if character not in self.pieces.scores:
                    score = scores[reached - 1] + self.unknown
                    if scores[reached] is None or score > scores[reached]:
                        scores[reached] = score
                        counts[reached] = counts[reached - 1] + (len(character.encode("utf-8", "replace")) if self.pieces.bytes else 1)

        for last, (length, gain) in self.matches.iter(part):  # by end, longest piece first
            if last > reached:
                settle(last)
            start = last + 1 - length
            score = scores[start] + gain
            if scores[last + 1] is None or score > scores[last + 1]:
                scores[last + 1] = score
                counts[last + 1] = counts[start] + 1
        settle(size)
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[part] = found = counts[size], scores[size]
        return found

    def count(self, text: str | None) -> tuple[int, float]:
        """Tokens and total score of a whole text; parts that no piece crosses add up exactly."""
        best = [self.best(part) for part in self.pieces.parts(text or "")]
        return sum(count for count, _ in best), float(sum(score for _, score in best))


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(load_pieces(path))


def count_tokens(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``n_tokens`` and ``score`` (summed log weights) of every whole text under a unigram reading of the vocabulary.

    For a unigram model these are its own encoder's counts.  The scores of a
    merge-trained model only rank its merges; read as weights they favour other
    pieces, about 14 % more of them than that model writes itself (measured on
    European prose).

    Null and empty texts have no tokens and score 0.  Texts are read whole,
    however long, and columns other than ``doc_id`` and ``text`` are ignored.
    The model file must be readable under the same path on every worker.
    """
    path = path or model_path()

    def make():
        counter = _counter(path)
        return lambda texts: list(zip(*map(counter.count, texts), strict=True))

    return scan_texts(documents, {"n_tokens": "bigint", "score": "double"}, make)
