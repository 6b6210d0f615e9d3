"""Exact round trips of chat examples and web archives. All content is made up."""

import hashlib
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st

from probeflow.llm.chat import conversation_digests, examples_of, prefix_examples, read_turns, unescape
from probeflow.llm.warc import archived_records, read_archives, write_archives

TRICKY = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "\\", "\n", "n", "é", "<", "s>", " "]), max_size=8).map("".join)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), TRICKY), TRICKY), min_size=1, max_size=6))
def test_turns_read_back(turns):
    examples = list(examples_of(turns))
    assert list(read_turns(examples[-1][0])) == turns
    assert [unescape(text[a:b]) for text, a, b in examples if a is not None] == [text for role, text in turns if role == "assistant"]


def test_long_turns_are_read_in_little_memory():
    said = "word </s> \\\\ " * 100_000 + "x" * 9_000_000
    (written, _, _), = examples_of([("assistant", said)])
    tracemalloc.start()
    assert list(read_turns(written)) == [("assistant", said)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * len(written)


def test_only_the_last_reply_is_trained(spark):
    rows = [(1, 2, "assistant", "B"), (1, 0, "user", "a"), (1, 1, "assistant", "A"), (1, 3, "user", None), (2, 0, None, "x"), (None, 0, "assistant", "y")]
    examples = prefix_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "example").collect()
    trained = [(r.conv_id, r.text.count("<s>"), None if r.loss_start is None else r.text[r.loss_start : r.loss_end]) for r in examples]
    assert trained == [(None, 1, "y"), (1, 2, "A"), (1, 3, "B"), (1, 4, None), (2, 1, None)]


def test_digests_of_a_conversation(spark):
    text = "</s>[INST] ok [/INST]"
    rows = [(-1, 0, "user", text), (-1, 1, "assistant", text)]
    (row,) = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert (row.n_turns, row.loss_chars) == (2, len(text))
    assert row.loss_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert row.turns_sha256 == hashlib.sha256(f"user\n{text}\nassistant\n{text}\n".encode()).hexdigest()


def test_archives_round_trip(spark, scratch):
    shared, long = "<p>same</p>" * 200, "ü\r\n\r\nWARC/1.1\r\n" * 200_000
    pages = [(1, "http://a.example/\r\nx", shared), (5, None, shared), (3, "http://b.example/é", shared), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", long)]
    files = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{scratch}/warc")
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archived_records(files).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        kind = ("revisit", 5) if page_id in (1, 3) else ("response", None)
        assert found[page_id] == (len(payload), hashlib.sha1(payload).hexdigest(), *kind)
    chunks = read_archives(files).where("page_id = 8").orderBy("chunk").collect()
    assert len(chunks) > 1 and b"".join(bytes(c.content) for c in chunks) == long.encode()
