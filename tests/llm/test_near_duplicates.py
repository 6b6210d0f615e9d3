"""Near-duplicate groups against a comparison of all pairs. All texts are made up."""

import random
import re

import numpy as np
import pytest

from probeflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, super_minhash


def shingles(text, width):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def brute_force(docs, width, percent):
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    component = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while component[x] != x:
            x = component[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {x: (len(sets[x]), root(x), root(x) == x) for x in sets}


def sample_docs(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("river stone Ölberg lamp été wind".split()) + str(rng.randrange(40))
    docs, bases = [], [[word() for _ in range(rng.choice([2, 5, 30, 80, 300]))] for _ in range(25)]
    for base in bases:
        for _ in range(rng.randrange(1, 9)):
            words = list(base)
            for _ in range(rng.randrange(0, max(1, len(words) // 15) + 1)):
                words[rng.randrange(len(words))] = word()
            docs.append(rng.choice([" ", "\n", "  "]).join(words))
    docs += [docs[0].upper().replace("Ö", "ö"), None, "", " \t", "one", "ONE", "one two", "one two"]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_equals_a_comparison_of_all_pairs(spark, width, percent):
    docs = sample_docs(width)
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), width, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == brute_force(docs, width, percent)


def test_links_that_bypass_the_smallest_document(spark):
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(5000)}"
    base = [word() for _ in range(120)]
    longer = [*base, *[word() for _ in range(25)]]
    variants = [longer, base, [*base[:90], *[word() for _ in range(25)]], base[:95]]  # cut short, and with another end
    docs = [" ".join(longer)]
    for variant in variants * 12:
        words = list(variant)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = word()
        docs.append(" ".join(words))
    docs = list(enumerate(docs))
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"), 3, 85)
    expected = brute_force(docs, 3, 85)
    assert len({component for _, component, _ in expected.values()}) > 1
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == expected


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 63, 700, dtype=np.uint64)
    one, other = pool[:500], pool[200:]  # 300 shared of 700
    signature = super_minhash(np.concatenate([one, other]), np.array([0, 500, 1000]), 1024)
    assert abs((signature[0] == signature[1]).mean() - 300 / 700) < 0.06
    few = super_minhash(pool[:3], np.array([0, 3, 3]), 64)
    assert len(np.unique(few[0] >> np.uint64(32))) > 1 and (few[1] == few[1][0]).all()


def test_other_columns_and_odd_rows(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "a b c d e f", None), (None, "a b c d e f", "y"), (3, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [(0, "y"), (1, "x"), (1, "x"), (3, "z")]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
