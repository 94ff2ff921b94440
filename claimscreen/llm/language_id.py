"""Language identification by a bidirectional gated recurrent network over bytes.

Two gated recurrent units read a text's UTF-8 bytes, one forwards and one
backwards.  Together they label every byte position with language
probabilities, and a text's probabilities are the pooled labels of all its
positions.  The network is trained here with NumPy, by back-propagation through
time on a bounded sample of labelled texts; Spark then labels the whole corpus.

A recurrent network is sequential in time but not across texts: texts are laid
out as windows of 64 bytes, and thousands of windows take each step together.
Windows cover the whole text, so its length changes the number of windows, not
the memory a task needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscreen.llm import textbytes
from claimscreen.sources.tables import read_table

WINDOW = 64
UNITS = 8
# At most this many texts per language train the network, each with this many of its windows.
TRAINING_TEXTS = 400
TRAINING_WINDOWS = 8
EPOCHS = 3
UNKNOWN = "und"
LETTER = r"\p{L}"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut every text into windows of bytes, filled up with zeros.

    Returns the windows, one per column, and the number of windows of each text.
    """
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = offsets[text] + WINDOW * number
    at = begin + np.arange(WINDOW)[:, None]
    inside = at < offsets[text + 1]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0) if len(data) else at.astype(np.uint8), counts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Reader:
    """One gated recurrent unit; ``inputs`` holds what each byte value adds to its three gates."""

    def __init__(self, random: np.random.Generator):
        self.inputs = random.normal(0, 0.4, (256, 3 * UNITS)).astype(np.float32)
        self.gates = random.normal(0, 0.3, (UNITS, 2 * UNITS)).astype(np.float32)
        self.candidate = random.normal(0, 0.3, (UNITS, UNITS)).astype(np.float32)

    def step(self, state: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The new state and, for training, the gates and the candidate state."""
        gates = sigmoid(added[:, :2 * UNITS] + state @ self.gates)
        fresh = np.tanh(added[:, 2 * UNITS:] + (state * gates[:, UNITS:]) @ self.candidate)
        return state + gates[:, :UNITS] * (fresh - state), gates, fresh


class LanguageModel:
    """The trained network; ``languages`` are its labels."""

    def __init__(self, languages: list[str], seed: int = 3):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.readers = (Reader(random), Reader(random))
        self.output = random.normal(0, 0.3, (2 * UNITS, len(languages))).astype(np.float32)
        self.offset = np.zeros(len(languages), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [a for r in self.readers for a in (r.inputs, r.gates, r.candidate)] + [self.output, self.offset]

    def states(self, columns: np.ndarray) -> np.ndarray:
        """States of both readers at every position: (position, window, 2 x units)."""
        out = np.empty((*columns.shape, 2 * UNITS), np.float32)
        for k, reader in enumerate(self.readers):
            state = np.zeros((columns.shape[1], UNITS), np.float32)
            for t in range(len(columns)) if k == 0 else reversed(range(len(columns))):
                state = reader.step(state, reader.inputs[columns[t]])[0]
                out[t, :, k * UNITS:(k + 1) * UNITS] = state
        return out

    def window_evidence(self, columns: np.ndarray) -> np.ndarray:
        """Sum over a window's positions of the log probabilities of each language."""
        scores = self.states(columns) @ self.output + self.offset
        scores -= scores.max(-1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(-1, keepdims=True))
        return (scores * (columns > 0)[:, :, None]).sum(0)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Language probabilities of every text: the labels of all its positions, pooled by geometric mean.

        A mean over positions keeps the result comparable between short and
        long texts.  A text without bytes gets equal probabilities.
        """
        out = np.zeros((len(texts), len(self.languages)))
        for first, last, data, offsets in textbytes.pieces(texts):
            columns, counts = windows(data, offsets)
            if columns.shape[1]:
                evidence = np.concatenate([self.window_evidence(columns[:, k:k + 2048])
                                           for k in range(0, columns.shape[1], 2048)])
                total = np.concatenate([np.zeros((1, out.shape[1])), np.cumsum(evidence, axis=0, dtype=float)])
                ends = np.cumsum(counts)
                out[first:last] = (total[ends] - total[ends - counts]) / np.maximum(np.diff(offsets), 1)[:, None]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)


def gradients(model: LanguageModel, columns: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, back through time in both directions."""
    length, count = columns.shape
    kept = []
    for k, reader in enumerate(model.readers):
        state, steps = np.zeros((count, UNITS), np.float32), []
        for t in range(length) if k == 0 else reversed(range(length)):
            new, gates, fresh = reader.step(state, reader.inputs[columns[t]])
            steps.append((t, state, gates, fresh, new))
            state = new
        kept.append(steps)
    states = np.empty((length, count, 2 * UNITS), np.float32)
    for k, steps in enumerate(kept):
        for t, _, _, _, new in steps:
            states[t, :, k * UNITS:(k + 1) * UNITS] = new
    scores = states @ model.output + model.offset
    error = np.exp(scores - scores.max(-1, keepdims=True))
    error /= error.sum(-1, keepdims=True)
    error[:, np.arange(count), labels] -= 1
    error *= (columns > 0)[:, :, None] / max(1, np.count_nonzero(columns))
    from_output = error @ model.output.T
    found = []
    for k, (reader, steps) in enumerate(zip(model.readers, kept, strict=True)):
        d_inputs, d_gates, d_candidate = map(np.zeros_like, (reader.inputs, reader.gates, reader.candidate))
        back = np.zeros((count, UNITS), np.float32)
        for t, state, gates, fresh, _ in reversed(steps):
            back = back + from_output[t, :, k * UNITS:(k + 1) * UNITS]
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            d_fresh = back * update * (1 - fresh * fresh)
            d_reset_state = d_fresh @ reader.candidate.T
            d_open = np.concatenate([back * (fresh - state), d_reset_state * state], axis=1) * gates * (1 - gates)
            d_candidate += (state * reset).T @ d_fresh
            d_gates += state.T @ d_open
            np.add.at(d_inputs, columns[t], np.concatenate([d_open, d_fresh], axis=1))
            back = back * (1 - update) + d_reset_state * reset + d_open @ reader.gates.T
        found += [d_inputs, d_gates, d_candidate]
    return [*found, np.einsum("tnu,tnl->ul", states, error), error.sum((0, 1))]


def train(columns: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = EPOCHS,
          batch: int = 256, rate: float = 0.01) -> LanguageModel:
    """Fit the network to labelled windows with Adam."""
    model = LanguageModel(languages)
    arrays = model.parameters()
    mean, square = [np.zeros_like(a) for a in arrays], [np.zeros_like(a) for a in arrays]
    random, steps = np.random.default_rng(4), 0
    for _ in range(epochs if len(languages) > 1 else 0):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            steps += 1
            scale = rate * np.sqrt(1 - 0.999 ** steps) / (1 - 0.9 ** steps)
            for a, g, m, v in zip(arrays, gradients(model, columns[:, chosen], labels[chosen]), mean, square,
                                  strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                a -= scale * m / (np.sqrt(v) + 1e-8)
    return model


def _sampled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evenly spread windows of every text, as bytes."""
    for batch in batches:
        out = []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            at = np.linspace(0, max(0, len(text) - WINDOW), min(TRAINING_WINDOWS, -(-len(text) // WINDOW)))
            out.append([text[int(a):int(a) + WINDOW].ljust(WINDOW, b"\0") for a in at])
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(out, pa.list_(pa.binary()))], ["lang", "windows"])


def fit_languages(labelled: DataFrame, max_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn every language of ``labelled`` (doc_id, text, lang).

    About ``max_texts`` texts per language train the network, drawn by a hash of
    the doc_id, so a rare language counts as much as a common one.  Rows
    without a language or without a letter are left out.
    """
    usable = labelled.where(F.col("lang").isNotNull())
    counts = usable.groupBy("lang").count()
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit("language"), F.col("doc_id")), 11) / float(1 << 53)
    rows = (
        usable.join(F.broadcast(counts), "lang")  # a row per language
        .where(drawn < max_texts / F.col("count")).where(F.col("text").rlike(LETTER))
        .select("lang", "text").mapInArrow(_sampled_windows, "lang string, windows array<binary>").toPandas()
    )
    rows = rows.explode("windows").dropna()
    languages = sorted(rows["lang"].unique())
    joined = b"".join(bytes(w) for w in rows["windows"])
    columns = np.frombuffer(joined, np.uint8).reshape(-1, WINDOW).T
    return train(columns, np.searchsorted(languages, rows["lang"].to_numpy()), languages)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every whole text: one row per input row with doc_id, lang_pred and score.

    ``score`` is the probability of the predicted language.  A null text and one
    without any letter get the language ``und`` and the score 0, as does every
    text when the model knows no language.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # fixed size, some KB

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            known = batch["has_letter"].fill_null(False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
            if len(names) > 1 and known.any():
                found = shared.value.probabilities(batch["text"].filter(pa.array(known)))
                best[known], score[known] = found.argmax(1), found.max(1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"])

    schema = T.StructType([
        T.StructField("doc_id", documents.schema["doc_id"].dataType),
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return (documents.select("doc_id", "text", F.col("text").rlike(LETTER).alias("has_letter"))
            .mapInArrow(label, schema))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents by a network that has seen two thirds of them."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
