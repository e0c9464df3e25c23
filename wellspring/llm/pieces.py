"""Subword pieces of a SentencePiece model file, and where texts can be cut without crossing one."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_file

#: Letters of the Latin script; runs of them are looked at apart from what stands around them.
LATIN = "A-Za-zÀ-ɏ"


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Pieces:
    """Pieces with their ids and scores; a plain space stands for the model's own space mark.

    ``by_merges`` tells a merge-trained model, whose scores only rank merges,
    from a unigram one, whose scores add up.

    Only models that leave characters as they are can be read: they mark
    spaces and put one in front of a text, and change nothing else.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.encode("x", out_type=str)[0][0] != "▁" or model.decode(model.encode("ﬁ Ａ  x")) != "ﬁ Ａ  x":
            raise ValueError(f"{path} rewrites characters; only identity normalisation is supported")
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes: dict[int, int] = {}
        self.unknown = model.unk_id()
        kind = model_file.ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type
        if kind not in (model_file.TrainerSpec.BPE, model_file.TrainerSpec.UNIGRAM):
            raise ValueError(f"{path} is neither a merge-trained nor a unigram model")
        self.by_merges = kind == model_file.TrainerSpec.BPE
        for number in range(model.get_piece_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                self.bytes[int(piece[3:5], 16)] = number
            elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
                piece = piece.replace("▁", " ")
                self.ids[piece] = number
                self.scores[piece] = model.get_score(number)
        self.longest = max(map(len, self.ids))
        self.cut = self._cut()

    def _cut(self) -> re.Pattern:
        """A pattern whose matches tile any text so that no piece crosses from one match to the next."""
        joined = [piece for piece in self.ids if re.search(r"[^ ] |\n.|.\n", piece, re.DOTALL)]
        if joined:
            return re.compile(r".+", re.DOTALL)
        mixed = [piece for piece in self.ids if re.search(f"[{LATIN}][^{LATIN}]|[^ {LATIN}][{LATIN}]", piece)]
        return re.compile(r" *[^ \n]+|\n| +" if mixed else rf" *[{LATIN}]+| *[^ \n{LATIN}]+|\n| +")

    def parts(self, text: str) -> list[str]:
        """The text with its leading space, cut where no piece can cross."""
        return self.cut.findall(" " + text.replace("▁", " ")) if text else []


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)
