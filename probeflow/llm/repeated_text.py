"""Removal of long byte strings that occur earlier in the corpus, by prefix-free parsing.

A string of ``length`` bytes is repeated if it also starts earlier: in a
document with a smaller id, or earlier in the same one. Every byte covered by a
repeated string goes. The corpus is never suffix-sorted as a whole; it is first
parsed into phrases that repeated text shares:

1. *Triggers.* In every ``length``-byte window the 37-byte gram with the
   smallest rolling hash is the trigger. It depends on the window's own bytes
   only, so equal windows have equal triggers, wherever they stand. Windows in
   a row with one trigger form a phrase (about 130 bytes, overlapping the next).
2. *Dictionary.* Phrases are grouped by trigger and content. All but the first
   occurrence of a phrase are repeated text outright. A trigger seen with one
   content only needs no further look: that is nearly all of the corpus.
3. *Suffix order of the dictionary.* Where one trigger has several contents
   (where shared passages begin and end), the suffixes of those phrases are
   ordered by their first ``length`` bytes, through a hash of them; all but the
   first of equal ones, in corpus order, are repeated text.

Phrases and suffixes move as packed columns (tens of bytes per phrase, grouped
in buckets by hash). Each batch of texts sends one entry per trigger and
content at most, and one per trigger to its group, so a passage that a third of
all documents share puts one entry per batch into a bucket, not one per document.
What is settled about a text travels packed to the bucket of that text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.hashing import BATCH_BYTES, SEGMENT_BYTES, bounded_batches, mix, prefix_hashes, range_hashes, send_small_batches, utf8_buffer
from probeflow.sources.shared import stage_table

GRAM = 37
BUCKET_BYTES = 24 << 20  # of text per bucket of phrases

_POSITION = np.uint64((1 << 21) - 1)  # a segment's positions fit below the hash bits
_RUN = 7  # bits for the number of windows in a phrase (64 at most)
_LOCAL, _REPEATED, _UNSURE = 0, 1, 2
_KINDS = {"key": np.uint64, "content": np.uint64, "id": np.int64, "span": np.int64, "mark": np.uint8}
_PHRASES = "bucket int, key binary, content binary, id binary, span binary, mark binary"
_SUFFIXES = "bucket int, key binary, id binary, span binary, mark binary"
_FOUND = "bucket int, id binary, span binary, mark binary"
_SPANS = "id long, repeated array<long>, unsure array<long>"


def _segments(bounds: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Byte ranges of bounded size, with the text ends inside each.

    A long text is cut into overlapping ranges, so each window lies in one.
    """
    text = 0
    while text < len(bounds) - 1:
        until = max(text + 1, int(np.searchsorted(bounds, bounds[text] + SEGMENT_BYTES, side="right")) - 1)
        low, high = int(bounds[text]), int(bounds[until])
        if until == text + 1:
            while high - low > SEGMENT_BYTES + length:
                yield low, low + SEGMENT_BYTES, np.zeros(0, dtype=np.int64)
                low += SEGMENT_BYTES - length + 1
        yield low, high, bounds[text + 1 : until] - low
        text = until


def _parse(data: np.ndarray, cuts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of one segment: trigger hash, content hash, first window, number of windows."""
    sums = prefix_hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = range_hashes(sums, at, at + GRAM)
    least = (grams & ~_POSITION) | at.astype(np.uint64)
    span, grown = length - GRAM + 1, 1
    while grown * 2 <= span:
        least = np.minimum(least[:-grown], least[grown:])
        grown *= 2
    if grown < span:
        least = np.minimum(least[: len(least) - (span - grown)], least[span - grown :])
    trigger = (least & _POSITION).astype(np.int64)
    whole = np.ones(len(trigger), dtype=bool)
    for cut in cuts:  # windows across the end of a text
        whole[max(0, cut - length + 1) : cut] = False
    differs = trigger[1:] != trigger[:-1]
    begins, ends = whole.copy(), whole.copy()
    begins[1:] &= differs | ~whole[:-1]
    ends[:-1] &= differs | ~whole[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    content = range_hashes(sums, first, last + length) ^ mix((trigger[first] - first).astype(np.uint64))
    return grams[trigger[first]], content, first, last - first + 1


def _first_of_equal(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by ``keys`` (most significant first), and which ordered rows differ from the one before in all but the last two keys."""
    order = np.lexsort(keys[::-1])
    fresh = np.zeros(len(order), dtype=bool)
    fresh[:1] = True
    for key in keys[:-2]:
        fresh[1:] |= key[order][1:] != key[order][:-1]
    return order, fresh


def _later(order: np.ndarray, fresh: np.ndarray, ids: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Ordered rows that are another occurrence than the first of their group (a row read twice is not)."""
    leader = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    ids, spans = ids[order], spans[order]
    return (ids != ids[leader]) | (spans != spans[leader])


def _packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket, its entries packed column by column.

    Entries are in text order, and ids and spans are kept as differences, which
    the shuffle's compression makes small.
    """
    order = np.lexsort((columns["span"], columns["id"], bucket))
    full, begins = np.unique(bucket[order], return_index=True)
    ends = np.append(begins[1:], len(order))
    arrays = [pa.array(full.astype(np.int32))]
    for name, column in columns.items():
        column = column[order]
        if name in ("id", "span"):
            first = column[begins]
            column[1:] -= column[:-1].copy()
            column[begins] = first
        arrays.append(pa.array([column[low:high].tobytes() for low, high in zip(begins, ends[: len(begins)], strict=True)], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *columns])


def _unpacked(table: pa.Table) -> list[np.ndarray]:
    columns = []
    for name in table.column_names[1:]:
        parts = [np.frombuffer(part, dtype=_KINDS[name]) for part in table[name].to_pylist()]
        columns.append(np.concatenate([np.cumsum(part) for part in parts] if name in ("id", "span") else parts))
    return columns


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes % np.uint64(buckets)).astype(np.int64)


def _home(ids: np.ndarray) -> np.ndarray:
    """Hashes that send all that is settled about a text to one bucket."""
    return mix(ids.astype(np.uint64))


def _phrases(length: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, bounds = utf8_buffer(batch.column(1))
            found = []
            for low, high, cuts in _segments(bounds, length):
                if high - low >= length:
                    key, content, first, count = _parse(data[low:high], cuts, length)
                    text = np.searchsorted(bounds, first + low, side="right") - 1
                    found.append((key, content, ids[text], ((first + low - bounds[text]) << _RUN) | count))
            if not found:
                continue
            key, content, owner, span = (np.concatenate(column) for column in zip(*found, strict=True))
            if not len(key):  # every window crosses the end of a text
                continue
            order, fresh = _first_of_equal(key, content, owner, span)
            later = _later(order, fresh, owner, span)
            key, content, owner, span = key[order], content[order], owner[order], span[order]
            group = np.cumsum(np.concatenate([[True], key[1:] != key[:-1]])) - 1
            several = np.bincount(group, weights=fresh)[group] > 1
            mark = np.where(later, _REPEATED, np.where(several, _UNSURE, _LOCAL)).astype(np.uint8)
            told = fresh | later  # not the copies of a row
            # phrases of a trigger with several contents are settled already: they go to their
            # text's bucket, and one entry without windows tells the trigger's bucket about them
            heads = np.flatnonzero(several & np.concatenate([[True], group[1:] != group[:-1]]))
            local = mark == _LOCAL
            bucket = np.where(local, key, _home(owner))
            none = np.zeros(len(heads), dtype=np.int64)
            columns = {
                "key": (np.where(local, key, 0), key[heads]),
                "content": (np.where(local, content, 0), none.astype(np.uint64)),
                "id": (owner, owner[heads]),
                "span": (span, none),
                "mark": (mark, none.astype(np.uint8)),
            }
            yield _packed(
                _bucket_of(np.concatenate([bucket[told], key[heads]]), buckets),
                {name: np.concatenate([phrases[told], notes]) for name, (phrases, notes) in columns.items()},
            )

    return run


def _settled(owner: np.ndarray, span: np.ndarray, mark: np.ndarray, buckets: int) -> pa.Table:
    """What one bucket has found out, packed for the buckets of the texts."""
    known = mark != _LOCAL
    owner = owner[known]
    return pa.Table.from_batches([_packed(_bucket_of(_home(owner), buckets), {"id": owner, "span": span[known], "mark": mark[known]})])


def _by_text(table: pa.Table) -> pa.Table:
    """Of one bucket of texts: a row per text, with its repeated and its unsure spans."""
    owner, span, mark = _unpacked(table)
    texts, lists = np.unique(owner), []
    for kind in (_REPEATED, _UNSURE):
        chosen = np.flatnonzero(mark == kind)
        chosen = chosen[np.argsort(owner[chosen], kind="stable")]
        edges = np.append(np.searchsorted(owner[chosen], texts), len(chosen))
        lists.append(pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(span[chosen])))
    return pa.table([pa.array(texts), *lists], names=["id", "repeated", "unsure"])


def _dictionary(buckets: int):
    """Of one bucket: later occurrences of phrases, and first ones whose trigger has other contents."""

    def run(table: pa.Table) -> pa.Table:
        key, content, owner, span, mark = _unpacked(table)
        open_ = np.flatnonzero(mark == _LOCAL)
        order, fresh = _first_of_equal(key[open_], content[open_], owner[open_], span[open_])
        later = _later(order, fresh, owner[open_], span[open_])
        order = open_[order]
        group = np.cumsum(np.concatenate([[True], key[order][1:] != key[order][:-1]])[: len(order)]) - 1
        contents = np.bincount(group, weights=fresh)
        real = span[order] > 0  # the others only tell that the trigger has several contents
        mark[order[later & real]] = _REPEATED
        mark[order[fresh & real & (contents[group] > 1)]] = _UNSURE
        return _settled(owner, span, mark, buckets)

    return run


def _suffixes(length: int, buckets: int):
    """Hashes of the windows that unsure phrases hold, the first of equal ones per batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, size=BATCH_BYTES // 4):  # of compressed text
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, bounds = utf8_buffer(_decompressed(batch.column(1)))
            lists = batch.column(2)
            found = []
            for text in range(batch.num_rows):
                spans = np.sort(lists[text].values.to_numpy())
                first, count = spans >> _RUN, spans & ((1 << _RUN) - 1)
                low = 0
                while low < len(spans):  # long texts in ranges of bounded length
                    high = max(low + 1, int(np.searchsorted(first, first[low] + SEGMENT_BYTES)))
                    base = int(first[low])
                    sums = prefix_hashes(data[bounds[text] + base : bounds[text] + first[high - 1] + count[high - 1] + length - 1])
                    counts = count[low:high]
                    starts = np.repeat(first[low:high] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                    found.append((range_hashes(sums, starts - base, starts - base + length), np.full(len(starts), ids[text]), (starts << _RUN) | 1))
                    low = high
            if not found:
                continue
            key, owner, span = (np.concatenate(column) for column in zip(*found, strict=True))
            order, fresh = _first_of_equal(key, owner, span)
            later = _later(order, fresh, owner, span)
            key, owner, span = key[order], owner[order], span[order]
            told = fresh | later
            bucket = _bucket_of(np.where(later, _home(owner), key)[told], buckets)
            mark = np.where(later, _REPEATED, _LOCAL).astype(np.uint8)
            yield _packed(bucket, {"key": np.where(later, 0, key)[told], "id": owner[told], "span": span[told], "mark": mark[told]})

    return run


def _ranked(buckets: int):
    """Of one bucket of suffixes: those equal to an earlier one."""

    def run(table: pa.Table) -> pa.Table:
        key, owner, span, mark = _unpacked(table)
        open_ = np.flatnonzero(mark == _LOCAL)
        order, fresh = _first_of_equal(key[open_], owner[open_], span[open_])
        mark[open_[order][_later(order, fresh, owner[open_], span[open_])]] = _REPEATED
        return _settled(owner, span, mark, buckets)

    return run


def _covered(spans: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal byte runs that the windows cover."""
    spans = np.sort(spans)
    starts = spans >> _RUN
    ends = np.maximum.accumulate(starts + (spans & ((1 << _RUN) - 1)) + length - 1)
    apart = np.ones(len(spans), dtype=bool)
    apart[1:] = starts[1:] > ends[:-1]
    return starts[apart], ends[np.append(np.flatnonzero(apart)[1:] - 1, len(spans) - 1)]


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_buffer(batch.column(1))
            removed, runs, kept = [], [], []
            for text in range(batch.num_rows):
                own = data[bounds[text] : bounds[text + 1]]
                spans = batch.column(2)[text].values
                if spans is None or not len(spans):
                    removed.append(0), runs.append([]), kept.append(own.tobytes())
                    continue
                starts, ends = _covered(spans.to_numpy(), length)
                removed.append(int((ends - starts).sum()))
                runs.append(np.stack([starts, ends], 1).tolist())
                keeps = zip(np.append(0, ends), np.append(starts, len(own)), strict=True)
                kept.append(b"".join(own[low:high].tobytes() for low, high in keeps))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(runs, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "runs", "kept"],
            )

    return run


def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """The repeated windows of each text (``id``, ``text``), as ``id`` and ``repeated``."""
    if not GRAM < length <= GRAM + 63:
        raise ValueError(f"length must be from {GRAM + 1} to {GRAM + 63}")
    send_small_batches(texts.sparkSession)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1
    named = texts.where("id is not null")
    phrases = named.mapInArrow(_phrases(length, buckets), _PHRASES).groupBy("bucket").applyInArrow(_dictionary(buckets), _FOUND)
    spans = stage_table(phrases.groupBy("bucket").applyInArrow(_by_text, _SPANS), "phrases")
    suffixes = (
        _compressed(named).join(spans.where(F.size("unsure") > 0), "id").select("id", "frame", "unsure")
        .mapInArrow(_suffixes(length, buckets), _SUFFIXES)
        .groupBy("bucket").applyInArrow(_ranked(buckets), _FOUND)
        .groupBy("bucket").applyInArrow(_by_text, _SPANS)
    )
    repeated = spans.select("id", "repeated").union(suffixes.select("id", "repeated")).where(F.size("repeated") > 0)
    return repeated.groupBy("id").agg(F.flatten(F.collect_list("repeated")).alias("repeated"))


def _compressed(texts: DataFrame) -> DataFrame:
    """Texts as zstandard frames, to be shuffled at half their size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            data, bounds = utf8_buffer(batch.column(1))
            frames = [compress(data[low:high]) for low, high in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(frames, pa.binary())], names=["id", "frame"])

    return texts.mapInArrow(run, "id long, frame binary")


def _decompressed(frames: pa.Array) -> pa.Array:
    expand = zstandard.ZstdDecompressor().decompress
    return pa.array([expand(frame) for frame in frames.to_pylist()], pa.binary())


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))


def remove_repeated_text(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut every byte of ``docs.text`` that a string of ``length`` bytes seen earlier covers.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8 length), ``n_removed``,
    ``runs`` (start and end of each maximal removed run) and ``kept`` (the
    remaining bytes, which may cut through a character).

    A null text is empty. Rows that repeat both id and text count as one
    document. Rows with a null ``doc_id`` are returned whole and hide nothing.
    """
    texts = _texts(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "text", "repeated"]
        parts = bounded_batches(batches, size=BATCH_BYTES // 4)  # of compressed text
        return _cut(length)(pa.RecordBatch.from_arrays([b.column(0), _decompressed(b.column(1)), b.column(2)], names=names) for b in parts)

    return _compressed(texts).join(_repeated_spans(texts, length), "id", "left").select("id", "frame", "repeated").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, runs array<array<long>>, kept binary"
    )


def without_repeated_text(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with repeated text cut from ``text``, all rows and other columns as they are.

    Characters that a cut would halve are removed too. See
    :func:`remove_repeated_text` for what counts as repeated.
    """

    names = docs.columns
    at_text = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = _cut(length)
        for batch in bounded_batches(batches, text=at_text):
            whole = [len(names), at_text, len(names) + 1]
            (done,) = cut(iter([pa.RecordBatch.from_arrays([batch.column(at) for at in whole], names=["id", "text", "repeated"])]))
            texts = [kept.decode(errors="ignore") if removed else text for text, removed, kept in zip(
                batch.column(whole[1]).to_pylist(), done.column(2).to_pylist(), done.column(4).to_pylist(), strict=True
            )]
            columns = [pa.array(texts, pa.string()) if at == at_text else batch.column(at) for at in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    keyed = docs.withColumn("text", F.col("text").cast("string"))
    spans = _repeated_spans(_texts(docs), length)
    joined = keyed.join(spans, keyed["doc_id"].cast("long") == spans["id"], "left")
    numbered = [keyed[f"`{name}`"].alias(f"c{at}") for at, name in enumerate(names)]
    return joined.select(*numbered, spans["id"], spans["repeated"]).mapInArrow(run, keyed.schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of ``documents``, as counts and a digest of the remaining bytes."""
    cut = remove_repeated_text(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("runs").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
