"""A convolutional text classifier for toxic documents, trained with numpy.

A word's embedding is the sum of three rows of one hashed table: the row of the
whole word and those of its first four and five bytes, so that inflected forms of
a known stem are recognised. Filters of one to three words slide over the
embeddings, the largest response of each filter is kept, and a logistic layer
combines them. Thresholds are calibrated for each language, which is told from
the text's own function words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herald.llm.words import PUNCTUATION, Words, split_words, text_bytes, word_chunks

BITS, DEPTH, FILTERS, WIDTHS = 20, 8, 4, (1, 2, 3)
#: Function words that set the languages apart; a text without any is of language 0.
FUNCTION_WORDS = (
    "the of and to is that it for was with",
    "der die und den von das mit sich ist nicht",
    "le et les des du une est dans pour qui",
    "el y los del las por con para una se",
)


def _hashes_of(text: str) -> np.ndarray:
    return split_words(*text_bytes(pa.array([text])), PUNCTUATION).hashes()


_KEYS = [_hashes_of(words) for words in FUNCTION_WORDS]
_LANGUAGE_KEYS, _LANGUAGE_OF = np.concatenate(_KEYS), np.repeat(np.arange(len(_KEYS)) + 1, [len(k) for k in _KEYS])
_BY_KEY = np.argsort(_LANGUAGE_KEYS)
_LANGUAGE_KEYS, _LANGUAGE_OF = _LANGUAGE_KEYS[_BY_KEY], _LANGUAGE_OF[_BY_KEY]


def features(words: Words) -> np.ndarray:
    """Rows of the embedding table for each word."""
    kinds = [words.hashes(), words.hashes(4) + np.uint64(1 << 63), words.hashes(5)]
    return np.stack([(h * np.uint64(2 * i + 3) >> np.uint64(64 - BITS)).astype(np.int32) for i, h in enumerate(kinds)], axis=1)


def languages(words: Words) -> np.ndarray:
    """The language of each text: the one with the most function words."""
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(_LANGUAGE_KEYS, hashes), len(_LANGUAGE_KEYS) - 1)
    hit = np.flatnonzero(_LANGUAGE_KEYS[at] == hashes)
    counts = np.zeros((len(words.offsets) - 1, len(FUNCTION_WORDS) + 1))
    counts[:, 0] = 0.5
    np.add.at(counts, (words.owners()[hit], _LANGUAGE_OF[at[hit]]), 1)
    return counts.argmax(axis=1)


@dataclass
class Classifier:
    table: np.ndarray
    filters: np.ndarray  # depth x (width, word within it, filter)
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def responses(self, rows: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """For each filter width, every word's response as the first word under the filter."""
        embedded = self.table[rows[:, 0]]
        for k in range(1, rows.shape[1]):
            embedded = embedded + self.table[rows[:, k]]
        parts = embedded @ self.filters
        left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(rows))
        out, column = [], 0
        for width in WIDTHS:
            total = parts[:, column : column + FILTERS].copy()
            for j in range(1, width):
                column += FILTERS
                total[:-j] += np.where((left > j)[:-j, None], parts[j:, column : column + FILTERS], 0)
            column += FILTERS
            out.append(total)
        return out

    def pooled(self, responses: list[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """The largest response of each filter in each text, 0 where there are no words."""
        filled = np.flatnonzero(np.diff(offsets))
        out = np.zeros((len(offsets) - 1, len(WIDTHS) * FILTERS), np.float32)
        if len(filled):
            out[filled] = np.concatenate([np.maximum.reduceat(r, offsets[filled]) for r in responses], axis=1)
        return out

    def logits(self, words: Words) -> np.ndarray:
        pooled = self.pooled(self.responses(features(words), words.offsets), words.offsets)
        return np.maximum(pooled + self.bias, 0) @ self.weights + self.offset

    def scores(self, words: Words) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(words) - self.thresholds[languages(words)], -30, 30)))


def _surprise(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For each table row, how far its share of toxic texts lies above chance, in standard deviations."""
    seen, bad = np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32)
    for found, label in zip(rows, toxic):
        found = np.unique(found)
        seen[found] += 1
        bad[found] += label
    expected = seen * toxic.mean()
    return (bad - expected) / np.sqrt(expected + 1)


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> Classifier:
    """Fit a classifier; every fifth text is kept back to calibrate the thresholds.

    Few texts are gone through up to 12 times, many texts 4 times.
    """
    random = np.random.default_rng(seed)
    columns = FILTERS * sum(WIDTHS)
    model = Classifier(
        random.normal(0, 0.05, (1 << BITS, DEPTH)).astype(np.float32), random.normal(0, 0.2, (DEPTH, columns)).astype(np.float32),
        np.zeros(len(WIDTHS) * FILTERS, np.float32), np.full(len(WIDTHS) * FILTERS, 0.3, np.float32), -2.0)
    if not len(texts):
        return model
    chunks = [(features(w), w.offsets, languages(w), toxic[a:b], np.arange(a, b) % 5 > 0) for a, b, w in word_chunks(texts, PUNCTUATION, chunk_texts=100)]
    known = [(rows[o[i] : o[i + 1]], y[i]) for rows, o, _, y, fit in chunks for i in np.flatnonzero(fit)]
    if known:
        model.table[:, 0] = np.clip(_surprise([k[0] for k in known], np.array([k[1] for k in known])), -2, 10) / 5
    model.filters[0] = np.abs(model.filters[0]) + 0.3
    squares = [np.full(p.shape, 1e-6, np.float32) for p in (model.table, model.filters, model.bias, model.weights)]

    def step(which: int, values: np.ndarray, at, gradient: np.ndarray, rate: float = 0.03) -> None:
        squares[which][at] += gradient**2
        values[at] -= rate * gradient / np.sqrt(squares[which][at])

    balance = 1 / np.maximum(np.array([(toxic == 0).mean(), (toxic == 1).mean()]), 0.05)
    for _ in range(min(12, max(4, 16_000 // len(texts)))):
        for k in random.permutation(len(chunks)):
            rows, offsets, _, labels, fit = chunks[k]
            responses = model.responses(rows, offsets)
            raw = model.pooled(responses, offsets) + model.bias
            hidden = np.maximum(raw, 0)
            wrong = 1 / (1 + np.exp(-(hidden @ model.weights + model.offset))) - labels
            wrong = wrong * balance[labels] * fit * (np.diff(offsets) > 0) / len(labels)
            back = (wrong[:, None] * model.weights) * (raw > 0)
            by_filter, by_row = np.zeros_like(model.filters), {}
            column = 0
            for w, width in enumerate(WIDTHS):
                for i in np.flatnonzero(np.abs(back[:, w * FILTERS : (w + 1) * FILTERS]).max(axis=1) > 1e-7):
                    best = offsets[i] + responses[w][offsets[i] : offsets[i + 1]].argmax(axis=0)
                    for f, at in enumerate(best):
                        slope = back[i, w * FILTERS + f]
                        for j in range(min(width, offsets[i + 1] - at)):
                            c = column + j * FILTERS + f
                            by_filter[:, c] += slope * model.table[rows[at + j]].sum(axis=0)
                            for row in rows[at + j]:
                                by_row[row] = by_row.get(row, 0) + slope * model.filters[:, c]
                column += width * FILTERS
            step(3, model.weights, slice(None), hidden.T @ wrong)
            step(2, model.bias, slice(None), back.sum(axis=0))
            step(1, model.filters, slice(None), by_filter)
            model.offset -= 0.3 * float(wrong.sum())
            if by_row:
                step(0, model.table, np.array(list(by_row)), np.array(list(by_row.values()), dtype=np.float32))
    held = [(model.pooled(model.responses(r, o), o), lang, y, fit) for r, o, lang, y, fit in chunks]
    logits = np.concatenate([np.maximum(p + model.bias, 0) @ model.weights + model.offset for p, *_ in held])
    lang, fit = np.concatenate([h[1] for h in held]), np.concatenate([h[3] for h in held])
    overall = _threshold(logits[~fit], toxic[~fit], 0.0)
    for k in range(len(model.thresholds)):
        mine = ~fit & (lang == k)
        model.thresholds[k] = _threshold(logits[mine], toxic[mine], overall)
    return model


def _threshold(logits: np.ndarray, toxic: np.ndarray, otherwise: float) -> float:
    """The middle of the range with the fewest errors, each class counting the same.

    The fewer texts the smaller class has, the nearer the threshold stays to ``otherwise``.
    """
    fewest = min((toxic == 0).sum(), (toxic == 1).sum())
    if not fewest:
        return otherwise
    order = np.argsort(logits)
    values, labels = logits[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(labels) / labels.sum()])
    alarms = 1 - np.concatenate([[0], np.cumsum(1 - labels) / (1 - labels).sum()])
    best = np.flatnonzero(missed + alarms <= (missed + alarms).min() + 1e-9)
    edges = np.concatenate([[values[0]], values, [values[-1]]])
    middle = (edges[best[0]] + edges[best[-1] + 1]) / 2
    return float(otherwise + (middle - otherwise) * fewest / (fewest + 20))


def fit_classifier(documents: DataFrame, labels: DataFrame, sample: int = 2000) -> Classifier:
    """Train on at most ``sample`` toxic and ``sample`` other documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are left out. With
    no labelled document at all, every text scores low.
    """
    usable = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [usable.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    rows = documents.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").toArrow()
    rows = rows.append_column("order", pa.array(np.array(rows["doc_id"].to_numpy() * 0x9E3779B1 % (1 << 32), np.int64))).sort_by(
        [("order", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy().astype(np.int64))


def _scored(batches: Iterator[pa.RecordBatch], model: Classifier) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        scores = [model.scores(words) for _, _, words in word_chunks(pc.utf8_lower(batch.column("text")), PUNCTUATION)]
        yield batch, np.concatenate(scores) if scores else np.zeros(0)


def score_documents(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """All columns of ``documents`` but the text, with ``toxicity`` from 0 to 1; 0.5 and more means toxic.

    Null and empty texts hold no words and get the score of a text that no filter responds to.
    """
    model = documents.sparkSession.sparkContext.broadcast(classifier)
    names = [c for c in documents.columns if c not in ("text", "toxicity")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scored(batches, model.value):
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(scores, pa.float64())], [*names, "toxicity"])

    return documents.select(*names, "text").mapInArrow(run, documents.select(*names, F.lit(0.0).alias("toxicity")).schema)


def without_toxic(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """``documents`` as they are, without those that score 0.5 or more."""
    model = documents.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scored(batches, model.value):
            yield batch.filter(pa.array(scores < 0.5))

    return documents.mapInArrow(run, documents.schema)
