"""Document quality from a linear-chain conditional random field over lines.

The field labels each line good or bad from features of the line and its neighbours.  Only
whole documents carry labels, so every line is taught its document's label; lines that occur
in both kinds stay undecided and take the label of the lines around them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valustream.llm.shared import release_memory

#: Labelled documents the field is fitted on, and lines of each that it sees at once.
SAMPLE_DOCUMENTS = 4000
SEGMENT_LINES = 64
SEGMENTS = 4
#: Lines that a task holds features or label chances of at a time, unless one text has more.
LINES_AT_ONCE = 50_000

_NOT_UPPER = bytes(c for c in range(256) if not 65 <= c <= 90)
_NOT_LOWER = bytes(c for c in range(256) if not 97 <= c <= 122)
_NOT_SYMBOL = bytes(c for c in range(256) if chr(c) not in "#*$%&|<>{}[]=_~^\\@+!")
_NOT_DIGIT = bytes(c for c in range(256) if not 48 <= c <= 57)
MEASURES = 10


def _measures(line: bytes) -> tuple[float, ...]:
    words, size = line.split(), len(line)
    n = len(words)
    upper, lower = len(line.translate(None, _NOT_UPPER)), len(line.translate(None, _NOT_LOWER))
    again = sum(map(bytes.__eq__, words, words[1:]))
    return (
        min(n, 40) / 40,
        n < 4,
        min(1.0, 3 * len(line.translate(None, _NOT_SYMBOL)) / size),
        upper / (upper + lower + 1),
        len(line.translate(None, _NOT_DIGIT)) / size,
        again / n,
        1 - len(set(words)) / n,
        min(2.0, size / n / 10),
        words.count(b"|") / n,
        line.rstrip()[-1:] in b".!?:;",
    )


def _lines(text: str | None) -> list[bytes]:
    """The lines that hold a word."""
    return [x for x in (text or "").encode("utf-8", "replace").split(b"\n") if x.strip()]


def _features(lines: list[bytes]) -> np.ndarray:
    own = np.array([_measures(x) for x in lines], np.float32).reshape(-1, MEASURES)
    edge = np.zeros((1, MEASURES), np.float32)
    before, after = np.concatenate((edge, own[:-1])), np.concatenate((own[1:], edge))
    if not len(own):
        before = after = own
    squares = np.minimum(1, 4 * own)  # small amounts of junk count too
    return np.concatenate((np.ones((len(own), 1), np.float32), own, squares, before, after), 1)


def line_features(text: str | None) -> np.ndarray:
    """Features (lines x features) of the lines that hold a word."""
    return _features(_lines(text))


FEATURES = 1 + 4 * MEASURES


@dataclass(frozen=True)
class LineField:
    """Weights of the field: of features for a good line, of label pairs, and the share of good documents."""

    emission: np.ndarray
    transition: np.ndarray
    prior: float

    def line_scores(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Score of label good and length of each line; features exist for LINES_AT_ONCE lines at a time."""
        lines, scores = _lines(text), []
        for at in range(0, len(lines), LINES_AT_ONCE):
            start = max(0, at - 1)  # a line on either side, whose features are known to their neighbours only
            seen = _features(lines[start : at + LINES_AT_ONCE + 1]) @ self.emission
            scores.append(seen[at - start :][:LINES_AT_ONCE])
        return np.concatenate(scores) if scores else np.zeros(0), np.array([len(x) for x in lines], float)

    def quality(self, texts) -> np.ndarray:
        """Mean probability of the lines of each text, weighted by length; the prior for texts without words."""
        seen = [self.line_scores(t) for t in texts]
        out = np.full(len(seen), self.prior)
        for group in _of_similar_length([len(s) for s, _ in seen]):
            good = _forward_backward(*_padded([seen[i][0] for i in group]), self.transition)[0]
            for row, i in enumerate(group):
                size = seen[i][1]
                out[i] = good[row, : len(size)] @ size / size.sum()
        return out


def _of_similar_length(lengths: list[int]) -> Iterator[list[int]]:
    """Documents with lines in groups of at most 256, and of LINES_AT_ONCE places after padding or one document."""
    group: list[int] = []
    for i in sorted((i for i, n in enumerate(lengths) if n), key=lambda i: -lengths[i]):
        if group and (len(group) == 256 or (len(group) + 1) * lengths[group[0]] > LINES_AT_ONCE):
            yield group
            group = []
        group.append(i)
    if group:
        yield group


def _padded(batch: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Scores of label good (documents x lines), and which places hold a line."""
    longest = max(map(len, batch))
    scores, held = np.zeros((len(batch), longest)), np.zeros((len(batch), longest), bool)
    for i, x in enumerate(batch):
        scores[i, : len(x)], held[i, : len(x)] = x, True
    return scores, held


def _forward_backward(scores: np.ndarray, held: np.ndarray, transition: np.ndarray, pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Marginal of label good for each line and, if asked for, the expected number of each label pair."""
    n, steps = scores.shape
    top = np.maximum(scores, 0)
    local = np.stack((np.exp(-top), np.exp(scores - top)), -1)
    pair = np.exp(transition)
    alpha, beta = np.empty((steps, n, 2)), np.ones((steps, n, 2))
    alpha[0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, steps):
        a = alpha[t - 1] @ pair * local[:, t]
        alpha[t] = a / a.sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        b = (beta[t + 1] * local[:, t + 1]) @ pair.T
        beta[t] = np.where(held[:, t + 1, None], b / b.sum(1, keepdims=True), 1)
    both = alpha * beta
    good = (both[..., 1] / both.sum(-1)).T
    if not pairs:
        return good, None
    joint = alpha[:-1, :, :, None] * pair * (beta[1:] * local[:, 1:].transpose(1, 0, 2))[:, :, None, :]
    joint = joint / joint.sum((2, 3), keepdims=True) * held[:, 1:].T[..., None, None]
    return good, joint.sum((0, 1))


def fit_field(segments: list[np.ndarray], labels: np.ndarray, prior: float, passes: int = 30, ridge: float = 1e-3) -> LineField:
    """Fit by Adam on the likelihood of each segment's label repeated over its lines."""
    rng = np.random.default_rng(0)
    weights, moments, second, step = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), 0
    order = np.argsort([len(x) for x in segments], kind="stable")
    groups = [order[i : i + 256] for i in range(0, len(order), 256)]
    for _ in range(passes):
        for g in rng.permutation(len(groups)):
            own = [segments[i] for i in groups[g]]
            scores, held = _padded([x @ weights[:FEATURES] for x in own])
            good, pairs = _forward_backward(scores, held, weights[FEATURES:].reshape(2, 2), pairs=True)
            truth = np.repeat(labels[groups[g], None], scores.shape[1], 1)
            gap = [(truth[i, : len(x)] - good[i, : len(x)]) @ x for i, x in enumerate(own)]
            seen = np.zeros((2, 2))
            steps = held[:, 1:].sum(1)
            seen[0, 0], seen[1, 1] = steps[labels[groups[g]] == 0].sum(), steps[labels[groups[g]] == 1].sum()
            slope = np.concatenate((np.sum(gap, 0), (seen - pairs).ravel())) / held.sum() - ridge * weights
            step += 1
            moments, second = 0.9 * moments + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            weights = weights + 0.1 * (moments / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineField(weights[:FEATURES], weights[FEATURES:].reshape(2, 2), prior)


def learn_field(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LineField:
    """Fit the field on documents labelled 0 or 1 in ``labels`` (doc_id, quality).

    Sees at most ``sample_documents`` of them, chosen by a hash of their ids, and of a long
    document ``SEGMENTS`` evenly spaced runs of lines.  Without any labels all texts score 0.5.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_documents).distinct())

    def segments(batches):
        for batch in batches:
            rows = []
            for label, text in zip(batch["quality"], batch["text"], strict=True):
                x = line_features(text)
                starts = range(0, len(x), SEGMENT_LINES)
                rows += [(label, x[s : s + SEGMENT_LINES].tobytes()) for s in list(starts)[:: max(1, len(starts) // SEGMENTS)]]
            yield pd.DataFrame(rows, columns=["quality", "lines"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInPandas(segments, "quality int, lines binary").toPandas()
    rows = rows.sort_values(["quality", "lines"])  # the same order whatever task answers first
    if not len(rows):
        return LineField(np.zeros(FEATURES), np.zeros((2, 2)), 0.5)
    parts = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["lines"]]
    return fit_field(parts, rows["quality"].to_numpy(), float(rows["quality"].mean()))


def score_quality(docs: DataFrame, field: LineField, output: str = "score") -> DataFrame:
    """``docs`` with the chance of label 1 as ``output``; replaces a column of that name.  No document is dropped."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = pd.Series(field.quality(texts))
        release_memory()
        return found

    return docs.withColumn(output, score("text"))
