"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE, LOWER, UPPER, DIGIT, SYMBOL = range(5)


def _kind(code: int) -> int:
    c = chr(code)
    if c.isspace():
        return SPACE
    if c.isdigit():
        return DIGIT
    if c.isalpha():
        return UPPER if c.isupper() else LOWER
    return SYMBOL


#: Kinds of the first 12,288 characters (up to the ideographic ones); later ones count as letters.
KINDS = np.array([_kind(i) for i in range(0x3000)] + [LOWER], np.uint8)
N_FEATURES = 11
STRETCHES = 4


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line, and the lines' lengths in characters."""
    lines = text.split("\n")
    codes = np.frombuffer((text + "\n").encode("utf-32-le"), np.uint32)
    kinds = KINDS[np.minimum(codes, len(KINDS) - 1)]
    lengths = np.array([len(x) for x in lines], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    shares = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.float64) for k in range(5)], 1)
    shares /= (lengths + 1)[:, None]
    words = np.empty((len(lines), 5))
    seen: set[str] = set()
    for i, line in enumerate(lines):
        w = line.split()
        n = len(w) or 1
        words[i] = (len(set(w)) / n, sum(map(eq, w, w[1:])) / n, min(len(line) / n, 40) / 10,
                    line[-1:] in ".!?:\"'", line in seen)
        seen.add(line)
    return np.column_stack([np.log1p(lengths) / 10, shares, words]), lengths


def with_neighbours(features: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it, and a constant."""
    edge = np.zeros((1, features.shape[1]))
    return np.hstack([features, np.vstack([edge, features[:-1]]), np.vstack([features[1:], edge]),
                      np.ones((len(features), 1))])


class LineCrf(NamedTuple):
    """``weights`` give a line's log-odds of being good, ``stay`` the score of two equal neighbours."""

    weights: np.ndarray
    stay: float

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """Each line's probability of being good, by the forward-backward algorithm."""
        odds = np.exp(np.clip(with_neighbours(features) @ self.weights, -30, 30)).tolist()
        same = float(np.exp(self.stay))
        before, p = [], 0.5
        for o in odds:
            good, bad = (p * same + 1 - p) * o, p + (1 - p) * same
            p = good / (good + bad)
            before.append(p)
        out, b = before, 0.5
        for i in range(len(odds) - 1, -1, -1):
            p, o = before[i], odds[i]
            good = b * o
            out[i] = p * b / (p * b + (1 - p) * (1 - b))
            good, bad = good * same + 1 - b, good + (1 - b) * same
            b = good / (good + bad)
        return np.array(out)

    def quality(self, text: str) -> float:
        """The mean of the lines' marginals, weighted by length."""
        features, lengths = line_features(text)
        return float(np.average(self.marginals(features), weights=lengths + 1e-6))


def fit(documents: list[tuple[np.ndarray, int]], rounds: int = 300, decay: float = 1e-4) -> LineCrf:
    """Fit on rows of ``with_neighbours`` for runs of lines; a document's label stands for each of its lines.

    Gradient ascent on the labels' conditional likelihood, all documents side by side: the expected
    counts come from a forward and a backward pass over padded lines.
    """
    size = N_FEATURES * 3 + 1
    if not documents:
        return LineCrf(np.zeros(size), 0.0)
    length = max(len(f) for f, _ in documents)
    x = np.zeros((len(documents), length, size))
    mask = np.zeros((len(documents), length))
    for i, (features, _) in enumerate(documents):
        x[i, :len(features)], mask[i, :len(features)] = features, 1
    y = np.array([label for _, label in documents], float)
    lines, pairs = mask.sum(), max(1.0, mask[:, 1:].sum())
    theta = np.zeros(size + 1)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        node = np.exp(np.clip(x @ theta[:-1], -30, 30))
        node = np.stack([np.ones_like(node), node], 2)
        node /= node.sum(2, keepdims=True)
        edge = np.exp(np.array([[theta[-1], 0], [0, theta[-1]]]))
        ahead, behind = np.empty_like(node), np.ones_like(node)
        ahead[:, 0] = node[:, 0]
        for t in range(1, length):
            now = (ahead[:, t - 1] @ edge) * node[:, t]
            ahead[:, t] = now / now.sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            now = (behind[:, t + 1] * node[:, t + 1]) @ edge
            now = np.where(mask[:, t + 1:t + 2] > 0, now, 1)
            behind[:, t] = now / now.sum(1, keepdims=True)
        both = ahead * behind
        good = both[:, :, 1] / both.sum(2)
        joint = ahead[:, :-1, :, None] * edge * (node * behind)[:, 1:, None, :]
        equal = (joint[..., 0, 0] + joint[..., 1, 1]) / joint.sum((2, 3))
        gradient = np.append(np.einsum("dl,dlf->f", (y[:, None] - good) * mask, x) / lines,
                             ((1 - equal) * mask[:, 1:]).sum() / pairs) - decay * theta
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineCrf(theta[:-1], float(theta[-1]))


def stretches(rows: np.ndarray, most: int) -> list[np.ndarray]:
    """All rows, or if there are more than ``most``, evenly spread runs of neighbours, ``most`` rows together."""
    if len(rows) <= most:
        return [rows]
    size = -(-most // STRETCHES)
    return [rows[start:start + size] for start in np.linspace(0, len(rows) - size, STRETCHES).astype(int)]


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", documents_per_label: int = 1500, lines_per_document: int = 40) -> LineCrf:
    """Fit on a bounded sample: per label, the documents whose ids have the smallest hashes. Of a document with
    more than ``lines_per_document`` lines, ``STRETCHES`` stretches from its beginning to its end are
    taken, which have so many lines together. Scoring reads whole texts.

    Only the sample's ids are sent to the documents, so no text is shuffled. Rows without id, text or
    label are left out; a document with two labels counts for both.
    """

    @F.arrow_udf("array<binary>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([[part.tobytes() for part in stretches(with_neighbours(line_features(t)[0]), lines_per_document)]
                         for t in texts.to_pylist()], pa.list_(pa.binary()))

    named = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    found = []
    for label in (0, 1):
        sample = named.where(F.col("label") == label).distinct().orderBy(F.xxhash64("id"), "id").limit(documents_per_label)
        found += [(np.frombuffer(part).reshape(-1, 3 * N_FEATURES + 1), label)
                  for r in texts.join(F.broadcast(sample), "id").select(features("text").alias("f")).collect() for part in r.f]
    return fit(found)


def with_quality(docs: DataFrame, model: LineCrf, text_col: str = "text", out_col: str = "quality_score") -> DataFrame:
    """Add the quality of each whole text, from 0 to 1; missing text counts as one empty line."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        crf = LineCrf(*shared.value)
        for texts in batches:
            yield pa.array([crf.quality(t.as_py() or "") for t in texts], pa.float64())

    return docs.withColumn(out_col, score(F.col(text_col)))
