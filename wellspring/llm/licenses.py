"""Licence scans: a suffix automaton of licence wordings, streamed over whole texts.

All phrases and notices go into one generalised suffix automaton over words.
Feeding a text to it gives, at every word, the longest wording that ends there
(the matching statistics).  Phrases are read off directly; long matches are
chained, in the order of the notice, into spans that cover part of a notice.
Notices of related licences share most words: where spans overlap, the one that
covers most words counts, and the words that tell relatives apart must be there.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import DataFrame

from wellspring.llm.license_texts import NOTICES, PHRASES, TELLING
from wellspring.llm.texts import scan_texts

#: Words of UTF-8 text whose A-Z are lowered: runs of digits, letters and all characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

FIELDS = {
    "n_words": "bigint",
    "n_base": "bigint",
    "first_word": "bigint",
    "last_word": "bigint",
    "base_labels": "string",
    "labels": "string",
    "score": "double",
    "spans": "array<string>",
}


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class SuffixAutomaton:
    """All word sequences of several wordings, each state with where it occurs in them."""

    def __init__(self, wordings: list[list[bytes]]):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        self.vocabulary: dict[bytes, int] = {}
        last = 0
        for number, words in enumerate(wordings):
            for position, word in enumerate(words):
                last = self._append(last, self.vocabulary.setdefault(word, len(self.vocabulary)))
                self.ends[last][number] = position
            last = self._append(last, -1 - number)  # a separator that no text contains
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            above = self.ends[self.link[state]]
            for number, position in self.ends[state].items():
                above[number] = min(position, above.get(number, position))

    def _append(self, last: int, word: int) -> int:
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.step[last][word]
            if self.length[old] > self.length[last] + 1:
                twin = self._state(self.length[last] + 1, dict(self.step[old]), self.link[old])
                while last >= 0 and self.step[last].get(word) == old:
                    self.step[last][word] = twin
                    last = self.link[last]
                self.link[old] = old = twin
            self.link[new] = old
        return new

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.link) - 1

    def find(self, words: list[bytes]) -> int:
        state = 0
        for word in words:
            state = self.step[state][self.vocabulary[word]]
        return state


class LicenseScanner:
    """Finds phrases and partly quoted notices in one text at a time.

    ``least_match`` is the shortest run of words that counts towards a notice,
    ``largest_gap`` the most words that may differ between two runs, and
    ``least_cover`` the share of a notice that must be covered to give its label.
    """

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], least_match=4, largest_gap=12, least_cover=0.5):
        self.least_match, self.largest_gap, self.least_cover = least_match, largest_gap, least_cover
        short = [words_of(phrase) for phrase in phrases]
        long = [words_of(notice) for notice in notices.values()]
        self.phrase_labels, self.notice_labels = list(phrases.values()), list(notices)
        self.sizes = [len(words) for words in long]
        self.automaton = automaton = SuffixAutomaton([*long, *short])
        starts = {automaton.find(words): (len(words), label) for words, label in zip(short, self.phrase_labels, strict=True)}
        #: For each state, the phrases that its wording ends with.
        self.phrases: list[list[tuple[int, str]]] = []
        for state in range(len(automaton.link)):
            found, at = [], state
            while at > 0:
                found += [starts[at]] if at in starts else []
                at = automaton.link[at]
            self.phrases.append(found)

    def scan(self, text: str | None) -> tuple:
        """Values of FIELDS for one text; a null or empty text has no words and no labels."""
        words = words_of(text)
        step, link, size = self.automaton.step, self.automaton.link, self.automaton.length
        phrases, base, starts, runs = self.phrases, set(), [], []
        state = length = 0
        for position, word in enumerate(map(self.automaton.vocabulary.get, words)):
            if word is None:
                if length >= self.least_match:
                    runs.append((position, length, state))
                state = length = 0
                continue
            if state and word not in step[state]:
                if length >= self.least_match:
                    runs.append((position, length, state))
                while state and word not in step[state]:
                    state = link[state]
                    length = size[state]
            state = step[state].get(word, 0)
            length = length + 1 if state else 0
            for needed, label in phrases[state]:
                if needed <= length:
                    base.add(label)
                    starts.append(position - needed + 1)
        if length >= self.least_match:
            runs.append((len(words), length, state))
        spans = self._best(self._chain(runs), words)
        labels = base | {label for label, _, _, cover in spans if cover >= self.least_cover}
        score = 1.0 if base else max((cover for *_, cover in spans), default=0.0)
        told = [f"{label}:{first}-{last}:{cover:.3f}" for label, first, last, cover in spans]
        return (
            len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, told,
        )

    def _best(self, spans: list[tuple[int, str, int, int, float]], words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Of overlapping spans the one with most words covered, then the most complete one; in the order of the text."""
        kept: list[tuple[str, int, int, float]] = []
        for _, label, first, last, cover in sorted(spans, key=lambda span: (-span[0], -span[4], span[1:])):
            told = label not in TELLING or TELLING[label].encode() in words[first : last + 1]
            if told and all(last < other[1] or first > other[2] for other in kept):
                kept.append((label, first, last, cover))
        return sorted(kept, key=lambda span: (span[1], span[0]))

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, str, int, int, float]]:
        """Runs that follow each other both in the text and in a notice: words covered, label, first and last word, share covered."""
        done: list[tuple[int, str, int, int, float]] = []
        chains: dict[int, list[int]] = {}  # notice -> first word, end in the text, end in the notice, words covered

        def close(notice: int) -> None:
            first, end, _, covered = chains.pop(notice)
            done.append((covered, self.notice_labels[notice], first, end - 1, covered / self.sizes[notice]))

        for end, length, state in runs:
            for notice, at in self.automaton.ends[state].items():
                if notice >= len(self.sizes):
                    continue
                stop, new = at + 1, length
                if notice in chains:
                    first, text_end, notice_end, covered = chains[notice]
                    new = min(length, end - text_end, stop - notice_end)
                    if new > 0 and max(end - new - text_end, stop - new - notice_end) <= self.largest_gap:
                        chains[notice] = [first, end, stop, covered + new]
                        continue
                    close(notice)
                chains[notice] = [end - length, end, stop, length]
        for notice in list(chains):
            close(notice)
        return done


@lru_cache(maxsize=1)
def _scanner() -> LicenseScanner:
    return LicenseScanner(PHRASES, NOTICES)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence wordings in every whole text: one row per document.

    ``n_base`` counts every place of a phrase, ``first_word`` and ``last_word``
    are the smallest and largest word positions where one starts (null without
    any), ``base_labels`` come from phrases and ``labels`` also from covered
    notices.  ``spans`` lists covered notices as ``label:first-last:share``;
    they do not overlap.
    Null and empty texts have no words; repeated rows are each scanned.  Texts
    are read whole, however long, and columns other than ``doc_id`` and ``text``
    are ignored.
    """

    def make():
        scan = _scanner().scan
        return lambda texts: list(zip(*map(scan, texts), strict=True))

    return scan_texts(documents, FIELDS, make)
