"""Scoring documents with a masked language model.

A small network predicts every word of a text from the two words before and
after it.  The sum of the log-probabilities of all words is the text's
pseudo-log-likelihood: low for word salad, foreign text and noise.

Every word of the vocabulary has input weights of its own and is predicted from
its neighbours, in two steps: first its token, then the word among those that
share the token.  The most frequent words have a token of their own, the others
share one with words about as frequent.  The vocabulary grows with the cube root
of the corpus and the groups with its square root, so that a word costs little
more in a large corpus.  Words outside the vocabulary have one token for each
length and are equally likely within it.

Every task trains a copy of the network on the documents it reads, in numpy,
and the copies are averaged, each weight by the number of words it was trained
on; this repeats for some rounds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import in_small_batches, packed, stored, unpacked

# Token 0 lies beyond both ends of a text, the next ones stand for lengths.
LENGTHS = 16
# Most words of the vocabulary for each unit of the cube root of the corpus's words.
VOCABULARY = 128
REACH = 2
HIDDEN = 16
AT_ONCE = 16384
STEP = 0.1
# Hidden values lie between -1 and 1, so with weights up to this size the sums
# of their products stay small enough for exp.
LARGEST = 4


def _likelihood(hidden: np.ndarray, weights: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Log-probability of the right one among the rows of ``weights``."""
    scores = hidden @ weights.T
    found = scores[np.arange(len(right)), right]
    np.exp(scores, out=scores)
    return found - np.log(scores @ np.ones(len(weights), np.float32))


def _error(hidden: np.ndarray, weights: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Probability of each row of ``weights``, less 1 for the right one."""
    wrong = hidden @ weights.T
    np.exp(wrong, out=wrong)
    wrong /= (wrong @ np.ones(len(weights), np.float32))[:, None]
    wrong[np.arange(len(right)), right] -= 1
    return wrong


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers begins."""
    return np.flatnonzero(np.diff(ordered, prepend=-1))


@dataclass
class WordModel:
    """``words`` numbers the vocabulary; numbers below ``LENGTHS`` stand for all
    unknown words of a length.  ``kinds`` has the token of each number, and
    ``shares`` the logarithm of one word's share of its number.

    The weights have one row for each number (``inside``: neighbour x number x
    hidden), token (``outside``) or word that shares its token (``among``, from
    number ``alone`` on, ``group`` words to a token); the last column of
    ``outside`` and ``among`` is the bias."""

    words: dict[str, int]
    kinds: np.ndarray
    shares: np.ndarray
    alone: int
    group: int
    inside: np.ndarray
    outside: np.ndarray
    among: np.ndarray

    @classmethod
    def untrained(cls, known: list[tuple[str, int]], lengths: list[tuple[int, int, int]], own: int) -> WordModel:
        """``known`` has the vocabulary and its counts, most frequent first; the
        first ``own`` words get their own token.  ``lengths`` has, for each
        length, how many words the corpus has and how many different ones."""
        alone = LENGTHS + min(own, len(known))
        size = np.array([min(len(w), LENGTHS - 1) for w, _ in known], dtype=np.int64)
        n = np.array([n for _, n in known], dtype=float)
        rest, unknown = np.zeros(LENGTHS), np.zeros(LENGTHS)
        for length, count, different in lengths:
            rest[length], unknown[length] = count, different
        # One word that the corpus lacks is added to each length.
        unknown += 1 - np.bincount(size, minlength=LENGTHS)
        counts = np.concatenate([rest + 1 - np.bincount(size, n, LENGTHS), n])
        group = max(1, math.ceil(math.sqrt(len(counts) - alone)))
        kinds = np.arange(len(counts))
        kinds[alone:] = alone + (kinds[alone:] - alone) // group
        tokens = np.bincount(kinds, counts)
        draw = np.random.default_rng(1)

        def biased(frequency: np.ndarray) -> np.ndarray:
            return np.column_stack([np.zeros((len(frequency), HIDDEN)), np.log(frequency)]).astype(np.float32)

        return cls({w: LENGTHS + i for i, (w, _) in enumerate(known)}, kinds,
                   np.concatenate([-np.log(unknown), np.zeros(len(known))]), alone, group,
                   draw.normal(0, 0.3, (2 * REACH, len(counts), HIDDEN)).astype(np.float32),
                   biased(tokens / tokens.sum()), biased(counts[alone:] / tokens[kinds[alone:]]))

    def numbers(self, text: str | None) -> np.ndarray:
        get = self.words.get
        return np.array([get(w) or min(len(w), LENGTHS - 1) for w in (text or "").lower().split()],
                        dtype=np.int64)

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        hidden = np.ones((around.shape[1], HIDDEN + 1), np.float32)
        np.tanh(sum(w.take(a, axis=0) for w, a in zip(self.inside, around)), out=hidden[:, :-1])
        return hidden

    def _groups(self, number: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """For each shared token: the positions that have it, the rows of
        ``among`` of its words, and which of them stands at each position."""
        at = np.flatnonzero(number >= self.alone)
        at = at[np.argsort(number[at])]
        place = number[at] - self.alone
        starts = _runs(place // self.group)
        for start, end in zip(starts, [*starts[1:], len(at)]):
            first = place[start] // self.group * self.group
            yield at[start:end], slice(first, first + self.group), place[start:end] - first

    def predict(self, around: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Log-probability of the number at each position, given its neighbours."""
        hidden = self._hidden(around)
        found = _likelihood(hidden, self.outside, self.kinds[number])
        for at, rows, own in self._groups(number):
            found[at] += _likelihood(hidden[at], self.among[rows], own)
        return found


class Learner:
    """A copy of a model's weights in training.  Each row of weights has a step
    of its own, which shrinks as its gradients add up, so that rare words learn
    as well as frequent ones."""

    def __init__(self, model: WordModel):
        self.model = replace(model, inside=model.inside.copy(), outside=model.outside.copy(),
                             among=model.among.copy())
        # Views with one row for each sum of squared gradients.
        self.tables = (self.model.inside.reshape(-1, HIDDEN), self.model.outside, self.model.among)
        self.squares = [np.ones(len(t), np.float32) for t in self.tables]
        self.seen = np.zeros(len(model.kinds))

    def _step(self, table: int, rows: slice | np.ndarray, gradient: np.ndarray) -> None:
        squares = self.squares[table][rows] + np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
        self.squares[table][rows] = squares
        weights = self.tables[table][rows] - gradient * (STEP / np.sqrt(squares))[:, None]
        np.clip(weights[:, :HIDDEN], -LARGEST, LARGEST, out=weights[:, :HIDDEN])
        self.tables[table][rows] = weights

    def learn(self, around: np.ndarray, number: np.ndarray) -> None:
        """One step of gradient descent on the log-probability."""
        model, hidden = self.model, self.model._hidden(around)
        wrong = _error(hidden, model.outside, model.kinds[number])
        back = wrong @ model.outside[:, :-1]
        self._step(1, slice(None), wrong.T @ hidden)
        for at, rows, own in model._groups(number):
            near = hidden[at]
            wrong = _error(near, model.among[rows], own)
            back[at] += wrong @ model.among[rows, :-1]
            self._step(2, rows, wrong.T @ near)
        back *= 1 - hidden[:, :-1] ** 2
        places = (around + len(model.kinds) * np.arange(2 * REACH)[:, None]).ravel()
        order = np.argsort(places)
        places, starts = places[order], _runs(places[order])
        self._step(0, places[starts], np.add.reduceat(back[order % len(number)], starts, axis=0))
        self.seen += np.bincount(number, minlength=len(self.seen))

    def weights(self) -> Iterator[tuple[int, bytes, float]]:
        """Place, values and number of training words of each row of weights
        that has learned; places count through ``inside``, ``outside`` and ``among``."""
        model = self.model
        tokens = np.bincount(model.kinds, self.seen)
        inside = np.where(np.arange(len(self.seen)) > 0, self.seen, self.seen.sum())
        rows = [*model.inside.transpose(1, 0, 2), *model.outside, *model.among]
        seen = np.concatenate([inside, np.full(len(tokens), self.seen.sum()), tokens[model.kinds[model.alone:]]])
        return ((k, rows[k].tobytes(), seen[k]) for k in np.flatnonzero(seen).tolist())


def _averaged(model: WordModel, rows: Iterable[tuple[int, bytes]]) -> WordModel:
    """The model with the given rows of weights, numbered as by ``Learner.weights``."""
    new = Learner(model).model
    tables = [*new.inside.transpose(1, 0, 2), *new.outside, *new.among]
    for place, values in rows:
        tables[place][...] = np.frombuffer(values, np.float32).reshape(tables[place].shape)
    return new


def _windows(numbers: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Neighbours, word number and document number of all positions, in blocks."""
    held, size = [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gap = np.zeros(REACH, np.int64)
        line = np.concatenate([gap] + [x for _, t in held for x in (t, gap)])
        number = np.concatenate([np.full(len(t) + REACH, n) for n, t in held])
        at = np.flatnonzero(line[REACH:]) + REACH
        around = np.stack([line[at + k] for k in range(-REACH, REACH + 1) if k])
        return around, line[at], number[at - REACH]

    for n, t in enumerate(numbers):
        if len(t):
            held.append((n, t))
            size += len(t)
        if size >= 16 * AT_ONCE:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def _blocks(windows: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, ...]]:
    for k in range(0, len(windows[1]), AT_ONCE):
        yield tuple(x[..., k:k + AT_ONCE] for x in windows)


def train(docs: DataFrame, text: str = "text", words: int = 64, rounds: int = 1) -> WordModel:
    """Train on all documents.  The ``words`` most frequent words (lower case,
    between white space) have a token of their own.  The vocabulary has every
    word that makes up at least one part in V of the corpus, so V words at most,
    where V grows with the corpus.  NULL and empty texts teach nothing; a corpus
    without words gives an untrained model."""
    texts = packed(in_small_batches(docs), text=text).select("text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter()
            for t in batch["text"]:
                seen.update((t or "").lower().split())
            if seen:
                yield pd.DataFrame({"word": seen.keys(), "n": seen.values()}).astype({"word": object})

    counts = stored(texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    lengths = [tuple(r) for r in counts.groupBy(F.least(F.length("word"), F.lit(LENGTHS - 1))).agg(
        F.sum("n"), F.count(F.lit(1))).collect()]
    total = sum(n for _, n, _ in lengths)
    known = counts.filter(F.col("n") >= total / max(1, VOCABULARY * total ** (1 / 3))).collect()
    known.sort(key=lambda r: (-r["n"], r["word"]))
    model = WordModel.untrained([tuple(r) for r in known], lengths, words)
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = Learner(shared.value)
            for batch in batches:
                for windows in _windows(map(own.model.numbers, batch["text"])):
                    for around, number, _ in _blocks(windows):
                        own.learn(around, number)
            yield pd.DataFrame(own.weights(), columns=["place", "weights", "seen"])

        def mean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, seen = {}, Counter()
            for batch in batches:
                for place, weights, n in zip(batch["place"], batch["weights"], batch["seen"]):
                    total[place] = total.get(place, 0) + n * np.frombuffer(weights, np.float32).astype(float)
                    seen[place] += n
            yield pd.DataFrame([(k, (t / seen[k]).astype(np.float32).tobytes()) for k, t in total.items()],
                               columns=["place", "weights"])

        copies = texts.mapInPandas(fit, "place int, weights binary, seen double")
        model = _averaged(model, copies.repartition("place").mapInPandas(mean, "place int, weights binary").collect())
    return model


def score(docs: DataFrame, model: WordModel, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` (the sum over all words of the whole
    text) and ``mean_log_likelihood`` (NULL for a text without words)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n long, total double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for texts in batches:
            n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts))

            def known() -> Iterator[np.ndarray]:
                for k, text in enumerate(texts):
                    numbers = own.numbers(text)
                    n[k], total[k] = len(numbers), total[k] + own.shares[numbers].sum()
                    yield numbers

            for windows in _windows(known()):
                for around, number, text in _blocks(windows):
                    total += np.bincount(text, own.predict(around, number), len(texts))
            yield pd.DataFrame({"n": n, "total": total})

    found = packed(in_small_batches(docs), text=text).withColumn("found", rate("text"))
    return unpacked(found.select(
        "row", F.col("found.n").alias("n_words"), F.col("found.total").alias("log_likelihood"),
        F.try_divide("found.total", "found.n").alias("mean_log_likelihood")),
        "n_words", "log_likelihood", "mean_log_likelihood")
