"""A linear-chain conditional random field that gives each word of a text its language."""

from __future__ import annotations

import re

import numpy as np
import regex

WORD = re.compile(r"[^\W\d_]+")
LETTERS = regex.compile(r"\p{L}+")
#: Size of the hashed feature table; words whose scores a worker remembers, after which it starts anew.
BUCKET_BITS, REMEMBERED = 17, 400_000
BUCKETS = 1 << BUCKET_BITS
#: Words that are walked one after another; longer texts are cut into blocks that are joined exactly.
BLOCK = 256


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters; none only if the text has no letter."""
    text = (text or "").lower()
    return list(filter(str.isalpha, WORD.findall(text))) or LETTERS.findall(text)


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of words: three buckets per character of ``<word>``, and where each word starts.

    The buckets hold character pairs and triples, the word itself (lexicon) and
    its affixes of three letters; BUCKETS stands for none.
    """
    text = "".join([f"<{word}>" for word in words])
    flat = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(flat)) - np.repeat(starts, sizes)
    left = np.repeat(sizes, sizes) - place
    factor = np.uint64(0x9E3779B97F4A7C15)
    following = [np.concatenate([flat[k:], np.zeros(k, np.uint64)]) for k in range(4)]
    pair = following[0] * factor + following[1]
    triple = pair * factor + following[2]
    powers = np.multiply.accumulate(np.full(int(sizes.max()), factor))
    third = np.where((place == 1) & (left > 3) | (left == 4), triple * factor + following[3], 0)
    third[starts] = np.add.reduceat(flat * powers[place], starts)
    found = np.stack([pair + np.uint64(1), triple, third], axis=1) * factor
    buckets = ((found ^ (found >> np.uint64(29))) * factor >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    buckets[left < 2, 0] = buckets[left < 3, 1] = buckets[third == 0, 2] = BUCKETS
    return buckets, starts


def scaled(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def forward_backward(fit: np.ndarray, move: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label shares of every word, and the scaled messages (before the word, from the word on).

    ``fit`` holds the words of all texts one below the other, as weights per
    label; ``move[i, j]`` is the weight of label j after i.  All blocks are
    walked side by side.  Each block's product of matrices carries the messages
    over to the next one, so a long text takes few steps.
    """
    labels = fit.shape[1]
    pieces = -(-lengths // BLOCK)
    ordinal = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    text_first = np.repeat(np.cumsum(lengths) - lengths, pieces)
    size = np.minimum(BLOCK, np.repeat(lengths, pieces) - ordinal * BLOCK)
    by_size = np.argsort(-size, kind="stable")
    first, size, ordinal = (text_first + ordinal * BLOCK)[by_size], size[by_size], ordinal[by_size]
    place = np.empty_like(by_size)
    place[by_size] = np.arange(len(by_size))  # of each block in text order
    steps = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(steps), side="left")  # blocks with more than t words

    enter, leave = np.ones((2, len(size), labels), fit.dtype)
    if len(size) > len(lengths):
        product = np.repeat(np.eye(labels, dtype=fit.dtype)[None], len(size), axis=0)
        for t, n in enumerate(active):
            step = (product[:n] @ move) * fit[first[:n] + t, None, :]
            product[:n] = step / step.sum(axis=(1, 2), keepdims=True)
        in_order = np.arange(len(size))
        ordinals = ordinal[place]
        for k in range(1, int(pieces.max())):
            at = in_order[ordinals == k]
            enter[place[at]] = scaled(np.einsum("ni,nij->nj", enter[place[at - 1]], product[place[at - 1]]))
        for k in range(int(pieces.max()) - 1, 0, -1):
            at = in_order[ordinals == k]
            leave[place[at - 1]] = scaled(np.einsum("nij,nj->ni", product[place[at]], leave[place[at]]))

    before, onward, after = np.empty((3, *fit.shape), fit.dtype)
    message = enter
    for t, n in enumerate(active):
        at = first[:n] + t
        before[at] = message[:n]
        message[:n] = scaled((message[:n] @ move) * fit[at])
    message = leave
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        after[at] = message[:n]
        onward[at] = message[:n] * fit[at]
        message[:n] = scaled(onward[at] @ move.T)
    return scaled((before @ move) * onward), before, onward


class WordTagger:
    def __init__(self, labels: list[str], weights: np.ndarray, moves: np.ndarray):
        self.labels, self.weights, self.moves = labels, weights, moves
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(labels)), np.float32)

    def fits(self, words: list[str]) -> np.ndarray:
        """Weights per label of each word, its best one scaled to 1."""
        new = list(set(words).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known, self.scores = {}, self.scores[:0]
            new = list(set(words))
        if new:
            buckets, starts = features(new)
            scores = np.add.reduceat(sum(self.weights[own] for own in buckets.T), starts, axis=0)
            scores = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30)).astype(np.float32)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, scores])
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """Share of each label in the words of each text (which must have words)."""
        lengths = np.array([len(words) for words in texts])
        fit = self.fits([word for words in texts for word in words])
        found, _, _ = forward_backward(fit, np.exp(self.moves).astype(np.float32), lengths)
        return np.add.reduceat(found, np.cumsum(lengths) - lengths, axis=0, dtype=np.float64) / lengths[:, None]


def train_tagger(texts: list[str], languages: list[str], rounds: int = 4, together: int = 40, seed: int = 7) -> WordTagger:
    """Fit feature weights and transitions to texts of known language.

    Texts are cut into pieces of 3 to 60 words, and pieces of all languages are
    strung together at random, so that the transitions learn switches too.
    """
    labels = sorted(set(languages))
    chance = np.random.default_rng(seed)
    pieces = []
    for text, language in zip(texts, languages, strict=True):
        words, at = words_of(text), 0
        while at < len(words):
            size = int(chance.integers(3, 61))
            pieces.append((words[at : at + size], labels.index(language)))
            at += size
    weights, moves = np.zeros((BUCKETS + 1, len(labels))), np.zeros((len(labels), len(labels)))
    seen_weights, seen_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(rounds):
        order = chance.permutation(len(pieces))
        for start in range(0, len(order), together):
            own = [pieces[k] for k in order[start : start + together]]
            chains = [own[k : k + 5] for k in range(0, len(own), 5)]
            lengths = np.array([sum(len(words) for words, _ in chain) for chain in chains])
            buckets, starts = features([word for words, _ in own for word in words])
            truth = np.repeat([label for _, label in own], [len(words) for words, _ in own])
            scores = np.add.reduceat(weights[buckets].sum(axis=1), starts, axis=0)
            fit, move = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30)), np.exp(moves)
            share, before, onward = forward_backward(fit, move, lengths)
            error = np.eye(len(labels))[truth] - share
            sizes = 3 * np.diff(starts, append=len(buckets))
            spread = np.repeat(error, sizes, axis=0)
            used, place = np.unique(buckets.ravel(), return_inverse=True)
            slope = np.stack([np.bincount(place, spread[:, k], len(used)) for k in range(len(labels))], axis=1)
            seen_weights[used] += slope**2
            weights[used] += 0.3 * slope / np.sqrt(seen_weights[used])
            weights[BUCKETS] = 0
            inner = np.ones(len(truth), bool)
            inner[np.cumsum(lengths) - lengths] = False  # nothing comes before a first word
            total = np.einsum("ni,ij,nj->n", before, move, onward)
            expected = ((before[inner] / total[inner, None]).T @ onward[inner]) * move
            observed = np.zeros_like(moves)
            np.add.at(observed, (truth[np.flatnonzero(inner) - 1], truth[inner]), 1)
            seen_moves += (observed - expected) ** 2
            moves += 0.3 * (observed - expected) / np.sqrt(seen_moves)
    return WordTagger(labels, weights.astype(np.float32), moves)
