"""Packing, mixing, neighbour search and fingerprints against plain versions. All rows are made up."""

import hashlib
import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from probeflow.llm import fingerprints
from probeflow.llm.fingerprints import documents_fingerprints, fingerprint_documents, pairs_within, with_edited_texts
from probeflow.llm.mixing import capped_targets, mix_sources, mixed_documents
from probeflow.llm.nearest import nearest_by_inner_product
from probeflow.llm.packing import CACHED_CHARS, TOKENIZER_FILE, WordTokens, pack_best_fit, plan_best_fit, tokenized_pieces

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=25), min_size=1, max_size=5))
def test_word_lookup_equals_the_tokenizer(texts):
    words = test_word_lookup_equals_the_tokenizer.__dict__.setdefault("words", WordTokens(TOKENIZER))
    texts = [*texts, "It's <|endoftext|> DON'T été ǅ 12ab  x"]
    ids, bounds = words.encode(texts)
    for text, low, high in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[low:high].tolist() == [*words.tokenizer.encode(text, add_special_tokens=False).ids, 0]


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(0, 30), max_size=12))
def test_plan_fills_sequences_without_gaps(counts):
    held = defaultdict(list)
    ranks = defaultdict(list)
    for length, rank, pieces, first, offset in plan_best_fit(counts, 20):
        ranks[length] += range(rank, rank + pieces)
        for place in range(pieces):
            held[first + place].append((offset, length))
    assert {length: sorted(r) for length, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items() if c}
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 20


def test_packed_pieces_hold_every_document(spark):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choice(["tide", "mill", "été"]) for _ in range(rng.randrange(90)))) for i in range(120)] + [(500, None), (7, "again"), (7, "again")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    packed = pack_best_fit(tokenized_pieces(frame, TOKENIZER, 32), 32).collect()
    assert sum(r.piece == 0 for r in packed) == len(docs)
    places = defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        assert [o for o, _ in sorted(pieces)] == np.cumsum([0, *[n for _, n in sorted(pieces)]])[:-1].tolist()
    assert len(places) <= 1.05 * sum(r.length for r in packed) / 32 + 1
    assert pack_best_fit(tokenized_pieces(frame.limit(0), TOKENIZER, 32), 32).count() == 0


def test_targets_are_capped_and_reshared():
    assert capped_targets([100, 100, 10], [5, 2, 1], 210) == [131.25, 52.5, 26.25]
    assert capped_targets([1, 100], [1000, 1], 101) == [3.0, 98.0]
    assert capped_targets([0, 5], [5, 2], 5) == [0.0, 5.0]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randrange(1, 4) for _ in range(rng.randrange(1, 40))), rng.choice(["b", "a", "c", None])) for i in range(1500)]
    rows += [(9000, None, "a"), (9001, " \n", "zero")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix, taken = mix_sources(docs).collect(), defaultdict(int)
    for r in mix:
        assert r.taken <= 3 * r.size
        taken[(r.source_size, r.target)] += r.taken
    assert len(mix) == len(rows) and all(abs(words - target) <= 40 for (_, target), words in taken.items())
    assert sorted(mix) == sorted(mix_sources(docs.repartition(7)).collect())
    assert mixed_documents(docs).count() == sum(r.copies for r in mix)
    assert mix_sources(docs.limit(0)).collect() == []


def test_neighbours_equal_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-40, 40, (700, 6))
    vectors[100:300] = vectors[5]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [1, None]), (None, [1, 2])]
    found = defaultdict(list)
    for r in nearest_by_inner_product(spark.createDataFrame(rows, "id long, vector array<long>"), F.expr("id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.id, r.score))
    for query in range(0, 700, 50):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(700) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert found[query] == [(i, scores[i]) for i in best]


def test_edited_texts_and_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART_CHARS", 3000)  # many parts
    rng = random.Random(4)
    docs = [(i * 7, " ".join(rng.choice("tide mill stone lamp wind été".split()) + str(rng.randrange(60)) for _ in range(rng.randrange(3, 60)))) for i in range(90)]
    docs[10] = (70, None)
    frame = spark.createDataFrame(docs[::-1], "doc_id long, text string")
    found = {r.doc_id: r for r in with_edited_texts(frame).collect()}
    assert len(found) == 90
    for (doc_id, text), (_, after) in zip(docs, docs[1:] + docs[:1], strict=True):
        text, after = text or "", after or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id].n_chars == len(text)
    assert np.mean([r.near_edited for r in found.values()]) > np.mean([r.near_next for r in found.values()]) + 0.15


def test_block_tables_find_all_close_fingerprints(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(128) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(128), rng.randrange(1, 6))) for p in prints]
    rows = [(f"{p:032x}",) for p in prints] + [(None,), (f"{prints[0]:032x}",)]
    found = {(r.fingerprint, r.other): r.distance for r in pairs_within(spark.createDataFrame(rows, "fingerprint string"), 3).collect()}
    texts = sorted({f"{p:032x}" for p in prints})
    apart = {(a, b): (int(a, 16) ^ int(b, 16)).bit_count() for a in texts for b in texts if a < b}
    assert found == {pair: d for pair, d in apart.items() if d <= 3}
    docs = spark.createDataFrame([(1, "One two"), (2, "one  two"), (3, None)], "doc_id long, text string")
    same = [r.fingerprint for r in fingerprint_documents(docs).orderBy("doc_id").collect()]
    assert same[0] == same[1] and set(same[2]) == {"0"}


def test_documents_tell_how_many_fingerprints_are_near(spark, scratch):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(900)) for _ in range(6)]
    docs = [*texts, texts[0], None, *(f"{text} {extra}" for text in texts[:3] for extra in ("one", "two", "three"))]
    spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = documents_fingerprints(spark, scratch).collect()
    prints = {int(r.fingerprint, 16) for r in rows}
    near = {own: sum((own ^ other).bit_count() <= 3 for other in prints) - 1 for own in prints}
    assert len(rows) == len(docs) and max(near.values()) > 0 and min(near.values()) == 0
    assert [r.near_prints for r in rows] == [near[int(r.fingerprint, 16)] for r in rows]


def test_word_lookup_holds_little_memory():
    words = WordTokens(TOKENIZER)
    tracemalloc.start()
    try:
        for start in range(0, 500_000, 50_000):
            words.encode([" ".join(f"w{n}" for n in range(start, start + 50_000))])
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 60 << 20


def test_every_plain_character_splits_words_as_the_tokenizer_does():
    words = WordTokens(TOKENIZER)
    texts = [form for code in range(0x260) for form in (f"a{chr(code)}b", f"{chr(code)}'s 7{chr(code)}{chr(code)}.", f"we{chr(code)}\u2019ll \"'ll")]
    ids, bounds = words.encode(texts)
    for text, low, high in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[low:high].tolist() == [*words.tokenizer.encode(text, add_special_tokens=False).ids, 0], text


def test_texts_share_the_work_on_repeated_words(monkeypatch):
    looked_up = []
    monkeypatch.setattr(WordTokens, "__missing__", lambda self, word, look_up=WordTokens.__missing__: looked_up.append(word) or look_up(self, word))
    words = WordTokens(TOKENIZER)
    # made-up words: the same twelve in capitals, with punctuation and plain, again and again
    texts = [" ".join(form(f"{a}{b}") for a in "xyz" for b in "klmn") for form in (str, str.upper, str.title, "{},".format) for _ in range(50)]
    words.encode(texts)
    assert len(looked_up) <= 12 + 12 + 1
    words.encode(["\u6f6e" * 5000])  # a script without spaces
    assert max(map(len, words)) <= CACHED_CHARS
