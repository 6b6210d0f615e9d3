"""The trained classifiers: gradients, held-out accuracy and odd texts. All texts are made up."""

import random

import numpy as np
import pyarrow as pa

from corpus_pipeline import keep_known_languages
from probeflow.llm.hashing import utf8_buffer
from probeflow.llm.language import WINDOW, ByteGru, fit_languages, identify_languages, windows_of
from probeflow.llm.quality import fit_quality, score_quality

SYLLABLES = {"aa": ["ka", "mo", "ri", "te"], "bb": ["sch", "ung", "ü", "ver"], "cc": ["eau", "é", "ment", "oi"]}


def words(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5))) for _ in range(n))


def test_gradients_equal_finite_differences():
    model = ByteGru(["x", "y"], hidden=3)
    model.weights = {name: weight.astype(np.float64) for name, weight in model.weights.items()}
    rng = np.random.default_rng(0)
    windows, labels = rng.integers(0, 4, (5, 7)).astype(np.uint8), np.array([0, 1, 1, 0, 1])

    def loss():
        return -np.log(model.label(windows)[:, labels, np.arange(5)]).mean()

    found = model.gradients(windows, labels)
    for name, weight in model.weights.items():
        for place in [(0, 0), (weight.shape[0] - 1, min(2, weight.shape[1] - 1))]:
            weight[place] += 1e-2
            above = loss()
            weight[place] -= 2e-2
            slope = (above - loss()) / 2e-2
            weight[place] += 1e-2
            assert abs(slope - found[name][place]) < 2e-3, name


def test_windows_count_every_byte_once():
    data, bounds = utf8_buffer(pa.array(["a" * (2 * WINDOW + 5), "", "xy", "b" * WINDOW]))
    windows, text, skip = windows_of(data, bounds)
    assert np.bincount(text, weights=WINDOW - skip, minlength=4).tolist() == [2 * WINDOW + 5, 0, 2, WINDOW]
    assert windows[text == 2][0, -2:].tobytes() == b"xy"


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, SYLLABLES[lang], 30), lang) for i, lang in enumerate(rng.choice(list(SYLLABLES)) for _ in range(400))]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 - 7!", None), (902, "", "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, fit_languages(docs.where("doc_id % 4 != 0"))).collect()}
    held = [(found[i].lang_pred, lang) for i, _, lang in rows if i % 4 == 0]
    assert sum(a == b for a, b in held) / len(held) > 0.97
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(docs.where("lang is null"))).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    good = [(i, words(rng, SYLLABLES["aa"], 80)) for i in range(200)]
    bad = [(1000 + i, words(rng, SYLLABLES["aa"], 80).replace(" ", " %%% ")) for i in range(200)]
    docs = spark.createDataFrame([*good, *bad, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels.where("doc_id % 3 != 0"))).collect()}
    held = [(scores[i] > 0.5) == (i < 1000) for i, _ in good + bad if i % 3 == 0]
    assert sum(held) / len(held) > 0.95 and len(scores) == 402
    assert all(0 <= score <= 1 for score in scores.values())
    assert fit_quality(docs, labels.limit(0)).scores([b"x"])[0] == 0.5


def test_texts_with_letters_stay_without_known_languages(spark):
    texts = ["ka mo", "12 - 7!", None, "", "été"]
    for lang in (None, "und"):
        docs = spark.createDataFrame([(i, text, lang) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
        kept = keep_known_languages(spark, docs, "")
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 4]


def test_quality_shown_only_late_in_long_texts(spark):
    rng = random.Random(3)
    late = {1: SYLLABLES["aa"], 0: SYLLABLES["bb"]}
    rows = [(i, words(rng, SYLLABLES["cc"], 700)[:4000] + words(rng, late[i % 2], 700)[:4000], i % 2) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs.select("doc_id", "text"), docs.where("doc_id < 120").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == (label == 1) for i, _, label in rows if i >= 120)
