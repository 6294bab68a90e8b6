"""Score documents for quality with attention over their passages.

A document is a bag of passages and only the document is labelled. Every passage is
encoded, a gated attention learned from the document labels says how much it counts, and
the weighted mean of the passage encodings is what the score rests on. One bad passage in
a long text can so decide, if that is what the labels show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 100
MAX_LABELLED = 6_000
SYMBOLS = "#*$%&|<>!?=_~@/\\"
HIDDEN = 12


def passage_features(text: str | None) -> np.ndarray:
    """One row of numbers for each passage of the whole text; an empty text has one of zeros."""
    words = (text or "").split()
    rows = []
    for at in range(0, max(1, len(words)), PASSAGE_WORDS):
        passage = words[at:at + PASSAGE_WORDS]
        n, joined = max(1, len(passage)), "".join(passage)
        chars = max(1, len(joined))
        symbols = [joined.count(s) for s in SYMBOLS]
        again = sum(a == b for a, b in zip(passage, passage[1:]))
        rows.append([
            np.log1p(len(passage)), len(joined) / n / 10, len(set(passage)) / n, again / n,
            sum(map(str.isupper, passage)) / n, sum(map(str.isdigit, joined)) / chars,
            (joined.count(".") + joined.count(",")) / n, sum(symbols) / n, joined.count("|") / n,
            joined.count("!") / n, float(not passage), max(map(len, passage), default=0) / 50])
    return np.array(rows, dtype=np.float64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Gated attention over passages; ``weights`` is None for a constant score."""

    prior: float
    weights: dict[str, np.ndarray] | None = None
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages ``x``, of documents that begin at ``starts``."""
        w = self.weights
        of = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        code = np.tanh(x @ w["encode"] + w["shift"])
        content, gate = np.tanh(code @ w["content"]), _sigmoid(code @ w["gate"])
        energy = (content * gate) @ w["attend"]
        share = np.exp(energy - np.maximum.reduceat(energy, starts)[of])
        share /= np.add.reduceat(share, starts)[of]
        document = np.add.reduceat(code * share[:, None], starts)
        score = _sigmoid(document @ w["score"] + w["bias"])
        return {"of": of, "code": code, "content": content, "gate": gate, "share": share, "document": document, "score": score}

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if self.weights is None or not len(texts):
            return np.full(len(texts), self.prior)
        bags = [passage_features(t) for t in texts]
        starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
        return self.forward((np.concatenate(bags) - self.mean) / self.scale, starts)["score"]


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 400, rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
    """Learn all weights from document labels by Adam; both classes count alike.

    With labels of one class only, the model gives that class's label to every text; with
    none it gives 1.
    """
    labels = np.asarray(labels, dtype=np.float64)
    if len(set(labels.tolist())) < 2:
        return AttentionModel(prior=float(labels.mean()) if len(labels) else 1.0)
    x, starts = np.concatenate(bags), np.cumsum([0, *(len(b) for b in bags[:-1])])
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x = (x - mean) / scale
    draw = np.random.default_rng(0).normal
    shapes = {"encode": (x.shape[1], HIDDEN), "shift": (HIDDEN,), "content": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "attend": (HIDDEN,), "score": (HIDDEN,), "bias": ()}
    w = {k: np.asarray(draw(0, 0.3, s)) for k, s in shapes.items()}
    model = AttentionModel(float(labels.mean()), w, mean, scale)
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    importance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
    for step in range(1, steps + 1):
        f = model.forward(x, starts)
        of, code, share = f["of"], f["code"], f["share"]
        error = (f["score"] - labels) * importance
        to_document = np.outer(error, w["score"])[of]
        to_share = (code * to_document).sum(1)
        to_energy = share * (to_share - np.add.reduceat(share * to_share, starts)[of])
        mixed = np.outer(to_energy, w["attend"])
        to_content = mixed * f["gate"] * (1 - f["content"] ** 2)
        to_gate = mixed * f["content"] * f["gate"] * (1 - f["gate"])
        to_code = (share[:, None] * to_document + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - code ** 2)
        slopes = {"encode": x.T @ to_code, "shift": to_code.sum(0), "content": code.T @ to_content, "gate": code.T @ to_gate,
                  "attend": (f["content"] * f["gate"]).T @ to_energy, "score": f["document"].T @ error, "bias": error.sum()}
        for k, slope in slopes.items():
            slope = slope + decay * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope ** 2
            w[k] = w[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = MAX_LABELLED) -> AttentionModel:
    """Fit on at most ``max_labelled`` rows of ``labels``, those with the smallest hash of their id.

    Only these rows are broadcast and only their passage features reach the driver. Null
    labels and labelled ids without a document are ignored.
    """
    some = (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label")).distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled))

    @F.pandas_udf("binary")  # packed, as the driver gets all passages
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([passage_features(t).tobytes() for t in texts], dtype=object)

    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("doc_id", "label", features("text").alias("bag"))
    rows = sorted(rows.collect(), key=lambda r: (r["doc_id"], r["label"], r["bag"]))
    width = passage_features(None).shape[1]
    return fit([np.frombuffer(r["bag"]).reshape(-1, width) for r in rows], np.array([r["label"] for r in rows]))


def quality_score(model: AttentionModel, text: Column) -> Column:
    """The score of each whole text, from 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))

    return score(text)
