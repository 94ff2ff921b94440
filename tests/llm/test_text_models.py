"""Held-out accuracy of the trained models, exact token counts, and odd rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from claimscreen.llm import language_id, token_counts, toxicity

SYLLABLES = {"aa": "ka ta ra mi no ".split(), "bb": "sch üb ert ng pf ".split()}


def invented(r, lang, words):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randrange(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    r = random.Random(1)
    rows = [(k, invented(r, lang, 40), lang) for k, lang in enumerate(["aa", "bb"] * 150)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    new = [(k, invented(r, lang, 30), lang) for k, lang in enumerate(["aa", "bb"] * 20)]
    odd = [(100, None, None), (101, "", "aa"), (102, "12 ?!", "aa")]
    docs = spark.createDataFrame(new + odd, "doc_id bigint, text string, lang_pred string")
    found = {x.doc_id: (x.lang_pred, x.score) for x in language_id.identify_languages(docs, model).collect()}
    assert sum(found[k][0] == lang for k, _, lang in new) >= 38
    assert all(found[k] == ("und", 0.0) for k, _, _ in odd)


def test_gradients_match_small_changes():
    r = np.random.default_rng(2)
    columns, labels = r.integers(1, 256, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    model = language_id.LanguageModel(["a", "b", "c"])
    for reader in model.readers:
        for name in ("inputs", "gates", "candidate"):
            setattr(reader, name, getattr(reader, name).astype(float))

    def loss():
        return -model.window_evidence(columns)[np.arange(5), labels].sum() / columns.size

    for array, gradient in zip(model.parameters(), language_id.gradients(model, columns, labels), strict=True):
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        kept, step = array[at], 1e-2
        array[at] = kept + step
        above = loss()
        array[at] = kept - step
        slope = (above - loss()) / (2 * step)
        array[at] = kept
        assert math.isclose(slope, gradient[at], rel_tol=0.05, abs_tol=1e-4)


def test_toxic_words_are_learnt(spark):
    r = random.Random(4)
    row = lambda k, bad: (k, invented(r, "aa", 30) + (" zorgly " if bad else " ") + invented(r, "aa", 30), "aa", 1)
    docs = spark.createDataFrame([row(k, k % 4 == 0) for k in range(800)] + [(900, None, None, 1), (901, "", "aa", 1)],
                                 "doc_id bigint, text string, lang string, score int")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(901, None)],
                                   "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {x.doc_id: x for x in toxicity.score_toxicity(docs, model).collect()}
    assert len(found) == 802
    assert np.mean([found[k].toxic == (k % 4 == 0) for k in range(600, 800)]) > 0.95
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(not x.toxic for x in found.values())


def test_no_labels_give_one_score(spark):
    docs = spark.createDataFrame([(1, "a", "aa"), (2, "b c", None)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert all(0 <= x.score <= 1 and not x.toxic for x in scores)


def test_token_counts_equal_the_tokenizer(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    r = random.Random(1)
    parts = list(" \n\t ▁aéb.1<s>") + ["  ", "the ", "</s>", "\r\n", "中", "\0", "😀", "▁▁"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(12))) for _ in range(3000)] + [None, "x y " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {x.doc_id: (x.n_bytes, x.n_tokens) for x in token_counts.count_tokens(docs, path).collect()}
    assert found == {k: (len((t or "").encode()), len(encoder.encode(t or ""))) for k, t in enumerate(texts)}
