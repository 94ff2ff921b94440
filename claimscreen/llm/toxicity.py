"""Toxic texts, by a convolutional classifier over hashed word embeddings.

A word's embedding is the sum of two hashed ones, for the word and for its first
letters, so that inflected forms share what was learnt.  Filters of several widths slide
over the word sequence, each filter keeps its strongest response in the whole
text (max pooling), and a logistic layer turns the responses into a
probability.  The network is trained here with NumPy, on a bounded sample of
labelled texts; Spark then scores every text of the corpus in parallel.

For scoring, embeddings and filters are multiplied once into one small table
per filter position, so a text costs a few table lookups per word however long
it is.

The fit starts from how words are spread over toxic and clean texts, so that words
that are rare in a long text are looked for at once, in small languages too.

The decision threshold is calibrated per language on all labelled texts that the
fit hasn't seen.  The language chooses only the threshold; it is no input of the
score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscreen.llm import textbytes
from claimscreen.sources.tables import read_table

HASH_BITS = 17
STEM_BYTES = 5
WIDTHS = (1, 2, 3)
FILTERS = 8
EMBEDDING = 8
# At most this many labelled texts train the network, and no further text once they hold this many characters.
TRAINING_TEXTS = 8_000
TRAINING_CHARACTERS = 64_000_000
EPOCHS = 5
DECISION = 0.7
# Steps of the score between which thresholds are chosen.
STEPS = 1_000


def word_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hash buckets of the words of runs of texts: (first text, last, buckets, first word of each text).

    The buckets have a row for the words and a row for their first letters.
    """
    for first, last, data, offsets in textbytes.pieces(texts):
        data = textbytes.LOWER[data]
        starts, ends, firsts = textbytes.spans(data, offsets, textbytes.LETTERS_DIGITS)
        hashes = np.stack([textbytes.span_hashes(data, starts, ends),
                           ~textbytes.span_hashes(data, starts, np.minimum(ends, starts + STEM_BYTES))])
        yield first, last, (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32), firsts


def padded(buckets: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a text's end between texts, wide enough that no filter spans two texts.

    Returns the longer sequence and where each text starts in it.  The bucket
    after the last one stands for "no word", so an empty text has a response too.
    """
    gap = max(WIDTHS)
    texts = len(firsts) - 1
    begin = firsts[:-1] + gap * np.arange(texts)
    words = buckets.shape[1]
    out = np.full((2, words + gap * texts), 1 << HASH_BITS, np.int32)
    out[:, np.arange(words) + gap * np.repeat(np.arange(texts), np.diff(firsts))] = buckets
    return out, begin


def looked_up(table: np.ndarray, sequence: np.ndarray) -> np.ndarray:
    """Sum of a table's rows for every word and for its first letters."""
    return table[sequence[0]] + table[sequence[1]]


class ToxicityModel:
    """The trained network and its decision thresholds."""

    def __init__(self, embeddings: np.ndarray, filters: dict[int, np.ndarray], biases: np.ndarray,
                 output: np.ndarray, intercept: float):
        self.biases, self.output, self.intercept = biases, output, intercept
        self.lookups = {w: [np.ascontiguousarray(embeddings @ part, np.float32) for part in filters[w]]
                        for w in filters}
        self.thresholds: dict[str, float] = {}
        self.threshold = DECISION

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of every text being toxic; null counts as empty."""
        out = np.zeros(len(texts))
        for first, last, buckets, firsts in word_buckets(texts):
            out[first:last] = self.score_words(buckets, firsts)
        return out

    def cuts(self, langs: pa.Array) -> np.ndarray:
        """Decision threshold for each language."""
        return np.array([self.thresholds.get(x, self.threshold) for x in langs.to_pylist()], float)

    def score_words(self, buckets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        sequence, begin = padded(buckets, firsts)
        pooled = []
        for width, parts in self.lookups.items():
            response = looked_up(parts[0], sequence)
            for k in range(1, width):
                response[:-k] += looked_up(parts[k], sequence[:, k:])
            pooled.append(np.maximum.reduceat(response, begin, axis=0))
        active = np.maximum(np.concatenate(pooled, axis=1) + self.biases, 0)
        return 1 / (1 + np.exp(-np.clip(active @ self.output + self.intercept, -30, 30).astype(float)))


class _Adam:
    """Adam steps for a list of small arrays, in place."""

    def __init__(self, arrays: Sequence[np.ndarray], rate: float):
        self.arrays, self.rate, self.steps = arrays, rate, 0
        self.mean = [np.zeros_like(a) for a in arrays]
        self.square = [np.zeros_like(a) for a in arrays]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for a, g, m, v in zip(self.arrays, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            a -= scale * m / (np.sqrt(v) + 1e-8)


def label_evidence(texts: Sequence[np.ndarray], labels: np.ndarray, share: float) -> np.ndarray:
    """Per bucket, half the log-odds by which its texts are toxic more often than all texts."""
    found = np.zeros((2, (1 << HASH_BITS) + 1))
    for words, label in zip(texts, labels, strict=True):
        found[int(label), np.unique(words)] += 1
    rate = (found[1] + 5 * share) / (found.sum(axis=0) + 5)  # a word of few texts says little
    evidence = np.log(rate / (1 - rate) * (1 - share) / share) / 2
    evidence[-1] = 0
    return evidence


def train(texts: Sequence[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 5,
          batch: int = 64) -> ToxicityModel:
    """Fit the network to texts given as word buckets, by back-propagation in mini-batches.

    The gradient of max pooling reaches only the winning window of each filter,
    so a step touches a few words per text.
    """
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.3, ((1 << HASH_BITS) + 1, EMBEDDING)).astype(np.float32)
    embeddings[-1] = 0
    filters = {w: random.normal(0, 0.3, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS}
    count = FILTERS * len(WIDTHS)
    biases = np.zeros(count, np.float32)
    output = np.abs(random.normal(0, 0.3, count)).astype(np.float32)
    share = min(max(float(np.mean(labels)) if len(labels) else 0.0, 1e-3), 1 - 1e-3)
    embeddings[:, 0] = label_evidence(texts, labels, share)
    for weights in filters.values():
        weights[:, 0] = np.abs(weights[:, 0])
    intercept = np.array([np.log(share / (1 - share))], np.float32)
    adam = _Adam([*filters.values(), biases, output, intercept], 0.01)
    seen = np.full(len(embeddings), 1e-6, np.float32)  # squared gradients so far, for the embeddings' step sizes
    for _ in range(epochs if 0 < np.sum(labels) < len(labels) else 0):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            words = np.concatenate([texts[i] for i in chosen], axis=1)
            firsts = np.concatenate([[0], np.cumsum([texts[i].shape[1] for i in chosen])])
            sequence, begin = padded(words, firsts)
            vectors = looked_up(embeddings, sequence)
            ends = np.append(begin[1:], len(vectors))
            pooled, winners = [], []
            for width, weights in filters.items():
                response = vectors @ weights[0]
                for k in range(1, width):
                    response[:-k] += vectors[k:] @ weights[k]
                best = np.stack([a + np.argmax(response[a:b], axis=0) for a, b in zip(begin, ends, strict=True)])
                winners.append(best)
                pooled.append(np.take_along_axis(response, best, axis=0))
            before = np.concatenate(pooled, axis=1) + biases
            active = np.maximum(before, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ output + intercept[0], -30, 30)))
                     - labels[chosen]).astype(np.float32) / len(chosen)
            back = error[:, None] * output * (before > 0)
            touched, d_touched, d_filters = [], [], []
            for n, (width, weights) in enumerate(filters.items()):
                g = back[:, n * FILTERS:(n + 1) * FILTERS]
                d_weights = np.zeros_like(weights)
                for k in range(width):
                    at_word = np.minimum(winners[n] + k, len(vectors) - 1)
                    d_weights[k] = np.einsum("bf,bfe->ef", g, vectors[at_word])
                    touched.append(sequence[:, at_word.ravel()])
                    d_touched.append((g[:, :, None] * weights[k].T[None]).reshape(-1, EMBEDDING))
                d_filters.append(d_weights)
            rows, place = np.unique(np.concatenate(touched, axis=1).ravel(), return_inverse=True)
            gradient = np.zeros((len(rows), EMBEDDING), np.float32)
            np.add.at(gradient, place, np.tile(np.concatenate(d_touched), (2, 1)))
            gradient[rows == len(embeddings) - 1] = 0
            seen[rows] += (gradient ** 2).mean(1)
            embeddings[rows] -= 0.05 * gradient / np.sqrt(seen[rows])[:, None]
            adam.step([*d_filters, back.sum(0), active.T @ error, np.array([error.sum()])])
    return ToxicityModel(embeddings, filters, biases, output, float(intercept[0]))


def best_threshold(toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut with the highest F1, from the number of toxic and of clean texts in each step of the score."""
    found, wrong = (np.cumsum(side[::-1])[::-1] for side in (toxic, clean))
    return int(np.argmax(2 * found / np.maximum(found + wrong + toxic.sum(), 1e-9))) / STEPS


def calibrate(model: ToxicityModel, counts: dict[str | None, np.ndarray]) -> None:
    """Set the thresholds from the toxic and clean texts in each step of the score, by language.

    Before any text is seen, a few imagined ones put the cut at the usual decision.
    A language adds its own texts to those of all languages, which count as much as
    ten toxic texts, so a rare language stays close to the shared threshold.
    """
    usual = np.zeros((2, STEPS + 1))
    cut = int(DECISION * STEPS)
    usual[0, cut:], usual[1, :cut] = 5 / (STEPS + 1 - cut), 20 / cut
    everything = usual + sum(counts.values())
    model.threshold = best_threshold(*everything)
    shared = everything * (10 / everything[0].sum())
    model.thresholds = {lang: best_threshold(*(shared + own)) for lang, own in counts.items() if lang is not None}


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS,
                 max_characters: int = TRAINING_CHARACTERS) -> ToxicityModel:
    """Train on the documents that ``labels`` (doc_id, toxic) marks with 0 or 1.

    Null labels are left out, and a document labelled more than once is toxic if
    any label says so.  Four texts in five may train the network, drawn by a hash of
    the doc_id: at most ``max_texts``, and none after the first ``max_characters``
    characters.  All other labelled texts calibrate the thresholds of their
    languages.  Without any toxic or any clean text the model returns one constant score.
    """
    order = F.xxhash64(F.col("doc_id"))
    marks = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    for_fit = F.pmod(order, F.lit(5)) != 4
    texts = documents.select("doc_id", "text", "lang")
    drawn = marks.where(for_fit).orderBy(order, "doc_id").limit(max_texts)
    before = Window.orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)  # over at most max_texts lengths
    last = (texts.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("size")).join(F.broadcast(drawn), "doc_id")
            .withColumn("place", order).withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .where(F.col("before") < max_characters).agg(F.max("place")).first()[0])
    seen = for_fit & (order <= F.lit(last)) if last is not None else F.lit(False)
    rows = (texts.join(F.broadcast(marks.where(seen)), "doc_id")  # at most max_texts labels
            .mapInArrow(_hashed_words, "doc_id string, label int, words binary").toPandas().sort_values("doc_id"))
    model = train([np.frombuffer(bytes(w), np.int32).reshape(2, -1) for w in rows["words"]], rows["label"].to_numpy(np.float32))
    # Scores meet their labels, not texts, so no text is shuffled.
    scored = score_toxicity(texts, model, ["lang"]).select("doc_id", "lang", "score").join(marks.where(~seen), "doc_id")
    steps = scored.groupBy("lang", "label", F.floor(F.col("score") * STEPS).cast("int").alias("step")).count()
    counts: dict[str | None, np.ndarray] = {}
    for r in steps.collect():  # a number per language and step
        counts.setdefault(r.lang, np.zeros((2, STEPS + 1)))[1 - r.label, r.step] = r["count"]
    calibrate(model, counts)
    return model


def _hashed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [b""] * len(batch)
        for first, last, buckets, firsts in word_buckets(batch["text"]):
            for i in range(last - first):
                out[first + i] = buckets[:, firsts[i]:firsts[i + 1]].tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.string()), batch["label"], pa.array(out, pa.binary())], ["doc_id", "label", "words"])


def score_toxicity(documents: DataFrame, model: ToxicityModel, carried: Sequence[str] = ()) -> DataFrame:
    """Score every whole text: one row per input row, with doc_id, score, threshold and toxic.

    ``toxic`` holds where the score reaches the threshold of the row's language
    (the shared one for a null or unknown language).  Null and empty texts get the
    network's score of no words; other columns are ignored unless ``carried``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # fixed size, a few MB

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, cuts = shared.value.scores(batch["text"]), shared.value.cuts(batch["lang"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.array(cuts), pa.array(scores >= cuts), *(batch[c] for c in carried)],
                ["doc_id", "score", "threshold", "toxic", *carried])

    schema = T.StructType([
        T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("score", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()), T.StructField("toxic", T.BooleanType()),
        *(documents.schema[c] for c in carried)])
    return documents.select("doc_id", "text", *{"lang", *carried}).mapInArrow(score, schema)


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Documents that score below the threshold of their language, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch["text"]) < shared.value.cuts(batch["lang"])))

    return documents.mapInArrow(keep, documents.schema)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a classifier that has seen two thirds of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"),
        "threshold", "toxic")
