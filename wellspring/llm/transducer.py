"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer reads characters and writes piece ids.  Its arcs are compiled
from the model: one path per piece, with the piece's weight on the last arc, and
for any character outside the vocabulary an arc that writes its bytes.
Composed with a normalised text, it gives a lattice of pieces; the path of least
total weight through it is the encoding.

In a unigram model a piece weighs its negative score.  A merge-trained model
never leaves two pieces side by side that its own merges would have joined or
cut otherwise, so there a piece weighs nothing after one that it may follow and
infinitely much after any other.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wellspring.llm.pieces import Pieces, load_pieces, model_path
from wellspring.llm.texts import scan_texts

#: Text parts and piece pairs whose results a worker remembers; when full, it starts anew.
REMEMBERED = 400_000
#: What a character outside the vocabulary weighs beyond the heaviest piece of a unigram model.
UNKNOWN_WEIGHT = 10.0

FIELDS = {"piece_ids": "array<int>", "n_pieces": "bigint", "decoded": "string", "round_trip": "boolean"}


class PieceTransducer:
    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.encoded: dict[str, bytes] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        self.histories: dict[str, list[tuple[float, str, str]] | None] = {}
        self.steps: list[dict[str, int]] = [{}]  # for each state, where a character leads
        self.ends: list[str | None] = [None]  # the piece that a state completes
        self.weights = {piece: 0.0 if pieces.by_merges else -score for piece, score in pieces.scores.items()}
        self.unknown = max(self.weights.values()) + UNKNOWN_WEIGHT
        for piece in pieces.ids:
            self._add_path(piece)
        self.written = [b""] * (1 + max([*pieces.ids.values(), *pieces.bytes.values(), pieces.unknown]))
        for piece, number in pieces.ids.items():
            self.written[number] = piece.encode()
        for value, number in pieces.bytes.items():
            self.written[number] = bytes([value])

    def _add_path(self, piece: str) -> None:
        state = 0
        for character in piece:
            if character not in self.steps[state]:
                self.steps[state][character] = len(self.steps)
                self.steps.append({})
                self.ends.append(None)
            state = self.steps[state][character]
        self.ends[state] = piece

    def merges(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """The text after all merges (best score first, leftmost among equals), and each merge's score, first and last part."""
        scores, parts, history = self.pieces.scores, list(text), []
        while len(parts) > 1:
            best, at = None, -1
            for position in range(len(parts) - 1):
                score = scores.get(parts[position] + parts[position + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, position
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            history.append((best, parts[0], parts[-1]))
        return parts, history

    def history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How merges build ``piece`` from its characters; None if they never do."""
        if piece not in self.histories:
            parts, history = self.merges(piece)
            self.histories[piece] = [(math.inf, piece[0], piece[-1]), *history, (-math.inf, "", "")] if len(parts) == 1 else None
        return self.histories[piece]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the arc for ``right`` has a finite cost after ``left`` (empty: the start).

        Both pieces are built merge by merge, the better score first.  A merge
        across their border that comes before the next one inside rules the
        pair out.
        """
        known = self.follows.get((left, right))
        if known is None:
            if len(self.follows) >= REMEMBERED:
                self.follows.clear()
            known = self.follows[left, right] = self._uncrossed(left, right)
        return known

    def _uncrossed(self, left: str, right: str) -> bool:
        after = self.history(right)
        if not left or after is None:
            return after is not None
        before = self.history(left)
        i = j = 0
        while True:
            across = self.pieces.scores.get(before[i][2] + after[j][1])
            inside, beyond = before[i + 1][0], after[j + 1][0]
            if across is not None and across > inside and across >= beyond:
                return False
            if inside == beyond == -math.inf:
                return True
            if inside >= beyond:
                i += 1
            else:
                j += 1

    def shortest_path(self, text: str) -> list[str]:
        """Pieces along the path of least weight through ``text``, composed with the transducer place by place.

        Of equal ways to one place, the one whose last piece starts first wins.
        """
        steps, ends, weights, by_merges, follows = self.steps, self.ends, self.weights, self.pieces.by_merges, self.follows
        size = len(text)
        least, last = [0.0] + [math.inf] * size, [""] * (size + 1)
        for start in range(size):
            so_far, before = least[start], last[start]
            if so_far == math.inf:
                continue
            if text[start] not in weights:  # the arc that writes its bytes
                weight = so_far + (0.0 if by_merges else self.unknown)
                if weight < least[start + 1] and (not by_merges or self.may_follow(before, text[start])):
                    least[start + 1], last[start + 1] = weight, text[start]
            state = 0
            for end in range(start, size):
                state = steps[state].get(text[end])
                if state is None:
                    break
                piece = ends[state]
                if piece is not None and (weight := so_far + weights[piece]) < least[end + 1]:
                    # a merge-trained model's pieces weigh nothing or infinitely much, by what stands before them
                    if by_merges and not (follows[before, piece] if (before, piece) in follows else self.may_follow(before, piece)):
                        continue
                    least[end + 1], last[end + 1] = weight, piece
        if least[-1] == math.inf:
            return self.merges(text)[0]  # equal scores, as in long runs of spaces, can leave no such path
        path, end = [], size
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def part_ids(self, part: str) -> bytes:
        known = self.encoded.get(part)
        if known is None:
            if len(self.encoded) >= REMEMBERED:
                self.encoded.clear()
            ids: list[int] = []
            for piece in self.shortest_path(part):
                if piece in self.pieces.ids:
                    ids.append(self.pieces.ids[piece])
                else:
                    ids += [self.pieces.bytes.get(value, self.pieces.unknown) for value in piece.encode("utf-8", "replace")]
            known = self.encoded[part] = np.array(ids, np.int32).tobytes()
        return known

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a whole text; none for a null or empty one."""
        return np.frombuffer(b"".join(map(self.part_ids, self.pieces.parts(text or ""))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts in front."""
        return b"".join(map(self.written.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _transducer(path: str) -> PieceTransducer:
    return PieceTransducer(load_pieces(path))


def encode_and_decode(documents: DataFrame, path: str | None = None, carry=("doc_id",)) -> DataFrame:
    """Piece ids of every whole text, and the text that they decode to.

    ``round_trip`` tells whether decoding gave the text back; only texts that
    hold the model's own space mark do not (or, in models without byte pieces, unknown characters).  Null texts have no pieces, a null
    ``decoded`` and a true ``round_trip``.  Texts are
    encoded whole, however long; of the other columns those in ``carry`` are
    kept.  The model file must be readable under the same path on every worker.
    """
    path = path or model_path()

    def make():
        transducer = _transducer(path)

        def work(texts: list) -> list:
            ids = [transducer.encode(text) for text in texts]
            decoded = [None if text is None else transducer.decode(own) for text, own in zip(texts, ids, strict=True)]
            sizes = [len(own) for own in ids]
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            return [lists, sizes, decoded, [own == text for own, text in zip(decoded, texts, strict=True)]]

        return work

    return scan_texts(documents, FIELDS, make, carry)
