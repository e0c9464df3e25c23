"""Language identification of whole texts by a conditional random field over their words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.samples import sampled_ids
from wellspring.llm.texts import scan_texts
from wellspring.llm.word_tagger import WordTagger, train_tagger, words_of

#: The label of texts without a letter.
UNDETERMINED = "und"


def fit_languages(documents: DataFrame, per_language: int = 60) -> WordTagger | None:
    """Train on whole texts of at most ``per_language`` documents of each ``lang``; None without any."""
    ids = sampled_ids(documents.where(F.length("text") > 0), "lang", per_language)
    rows = documents.where(F.col("doc_id").isin(list(ids))).select("doc_id", "lang", "text")
    rows = [row for row in rows.orderBy("doc_id", "lang", "text").collect() if row["lang"] and words_of(row["text"])] if ids else []
    return train_tagger([row["text"] for row in rows], [row["lang"] for row in rows]) if rows else None


def identify_languages(documents: DataFrame, tagger: WordTagger | None, carry=("doc_id",)) -> DataFrame:
    """``lang_pred`` and ``score`` of every whole text.

    Each word gets a share of every language by forward-backward; the text gets
    the language with the largest mean share, which is its score.  Null, empty
    and letterless texts are ``und`` with score 0, and so is every text if
    there was nothing to learn from.  Texts are read whole, however long; of the
    other columns those in ``carry`` are kept.
    """

    def make():
        def work(texts: list) -> list:
            names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            words = [words_of(text) for text in texts]
            told = [k for k, own in enumerate(words) if own and tagger]
            if told:
                shares = tagger.shares([words[k] for k in told])
                for k, share in zip(told, shares, strict=True):
                    names[k], scores[k] = tagger.labels[share.argmax()], min(1.0, float(share.max()))
            return [names, scores]

        return work

    return scan_texts(documents, {"lang_pred": "string", "score": "double"}, make, carry)
