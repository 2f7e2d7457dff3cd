"""Remove passages that an earlier document already holds, word for word.

Every run of ``window`` words is compared with all others. Consecutive windows
that share a minimiser (the smallest hash of any three words in them) travel
together as one packed string to the minimiser's bucket. Word triples that a sample
shows to be common are minimisers only of windows without any other, or a line with
one varying word, found in very many documents, would fill a single bucket. Equal windows
have equal minimisers, so they meet there, and sorting finds the earliest document of
each exactly. A bucket is compared in rounds, by hash, so that a large one needs little more
memory than its packed words.

Each task first compares the windows of its own texts. A window that it has seen
in an earlier document is settled at once and doesn't travel, so a passage shared
by very many documents reaches its bucket once per batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, functions as F

from statline.llm.batches import parts
from statline.session import stage_table

BYTES_AT_ONCE = 8_000_000
BUCKET_CHARS = 12_000_000
#: Windows that a bucket compares at once.
WINDOWS_AT_ONCE = 500_000
ANCHOR = 3
#: Documents from which common triples are taken, and the share of them that makes a triple common.
SAMPLE_DOCUMENTS = 5000
COMMON = 0.002
MOST_COMMON = 200_000
#: Spans are sent to every task up to this size; a row takes so many bytes besides them.
BROADCAST_BYTES = 64_000_000
SPAN_ROW = 40
NO_ID = (1 << 63) - 1
PRIME = 0x9E3779B97F4A7C15


class Words:
    """The words of several texts as one array of codes, with a 64-bit hash for each code."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        flat = split.flatten()
        filled = pc.greater(pc.binary_length(flat), 0)
        upto = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        self.ends = upto[offsets[1:]]
        self.starts = upto[offsets[:-1]]
        coded = flat.filter(filled).dictionary_encode()
        if isinstance(coded, pa.ChunkedArray):
            coded = coded.combine_chunks()
        self.codes = coded.indices.to_numpy()
        self.dictionary = [w.encode() for w in coded.dictionary.to_pylist()]
        self.hashes = word_hashes(self.dictionary)[self.codes]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every run of ``width`` words, built by doubling."""
    total = max(0, len(words) - width + 1)
    done, out, power, level, span = 0, np.zeros(total, np.uint64), PRIME, words, 1
    while done < width:
        if width & span:
            out = out * np.uint64(power) + level[done:done + total]
            done += span
        if span * 2 <= width and len(level) > span:
            level = level[:-span] * np.uint64(power) + level[span:]
        power = power * power % (1 << 64)
        span *= 2
    return out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def _seen_earlier(words: np.ndarray, at: np.ndarray, ids: np.ndarray, width: int, hashes: np.ndarray | None = None) -> np.ndarray:
    """Which windows (starting at ``at``) occur among these under a smaller id too."""
    hashes = window_hashes(words, width)[at] if hashes is None else hashes
    order = np.lexsort((ids, hashes))
    sorted_hashes = hashes[order]
    new = np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]]) if len(at) else np.zeros(0, bool)
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(at) else order
    later = ids[order] > ids[first]
    rows, firsts = order[later], first[later]
    same = np.ones(len(rows), bool)
    for k in range(width):
        same &= words[at[rows] + k] == words[at[firsts] + k]
    earlier = np.zeros(len(at), bool)
    earlier[rows[same]] = True
    if not same.all():  # different windows under one hash: compare them by their words
        least: dict[bytes, int] = {}
        clash = np.flatnonzero(np.isin(hashes, hashes[rows[~same]]))
        text = {i: words[at[i]:at[i] + width].tobytes() for i in clash}
        for i in clash:
            least[text[i]] = min(least.get(text[i], NO_ID), int(ids[i]))
        for i in clash:
            earlier[i] = ids[i] > least[text[i]]
    return earlier


def _spans(owner: np.ndarray, at: np.ndarray, width: int) -> dict[int, bytes]:
    """Word ranges covered by windows, per owner, as pairs of 32-bit numbers."""
    if not len(at):
        return {}
    order = np.lexsort((at, owner))
    owner, at = owner[order], at[order]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (at[1:] > at[:-1] + width)])
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(at)) - 1
    pairs = np.stack([at[start], at[end] + width], 1).astype("<u4")
    cuts = np.flatnonzero(np.concatenate([[True], owner[start][1:] != owner[start][:-1]]))
    return {int(owner[start[a]]): pairs[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(start)])}


SENT = "bucket long, id long, tag int, spans binary, packed binary"


def _sent(bucket, id=(), tag=(), spans=(), packed=()) -> pa.RecordBatch:
    n = len(bucket)
    fill = lambda x, kind: pa.array(x if len(x) else [None] * n, kind)
    return pa.RecordBatch.from_arrays(
        [fill(bucket, pa.int64()), fill(id, pa.int64()), fill(tag, pa.int32()), fill(spans, pa.binary()), fill(packed, pa.binary())],
        names=["bucket", "id", "tag", "spans", "packed"])


def _pack(words: Words, runs: np.ndarray, ids: np.ndarray, tags: np.ndarray) -> bytes:
    """One packed string: distinct words, documents, and each run's document, place and word codes."""
    size = runs["size"].astype(np.int64)
    where = np.repeat(runs["word"] - np.cumsum(size) + size, size) + np.arange(size.sum())
    used, codes = np.unique(words.codes[where], return_inverse=True)
    docs, doc = np.unique(runs["doc"], return_inverse=True)
    vocabulary = b" ".join([words.dictionary[c] for c in used.tolist()])
    code = "<u2" if len(used) <= 1 << 16 else "<u4"
    head = np.array([len(vocabulary), len(docs), len(runs), len(used)], "<i8")
    return zstandard.compress(b"".join([
        head.tobytes(), vocabulary, ids[docs].astype("<i8").tobytes(), tags[docs].astype("<i4").tobytes(),
        doc.astype("<u4").tobytes(), runs["at"].astype("<u4").tobytes(), size.astype("<u4").tobytes(),
        codes.astype(code).tobytes()]), 3)


def _unpack(packed: bytes):
    data = zstandard.decompress(packed)
    letters, docs, runs, used = np.frombuffer(data, "<i8", 4)
    at = 32 + letters
    hashes = word_hashes(data[32:at].split(b" "))
    take = lambda kind, n: np.frombuffer(data, kind, n, at)
    ids, at = take("<i8", docs), at + 8 * docs
    tags, at = take("<i4", docs), at + 4 * docs
    doc, at = take("<u4", runs), at + 4 * runs
    place, at = take("<u4", runs), at + 4 * runs
    size, at = take("<u4", runs), at + 4 * runs
    codes = take("<u2" if used <= 1 << 16 else "<u4", int(size.sum()))
    return ids, tags, doc.astype(np.int64), place.astype(np.int64), size.astype(np.int64), hashes[codes]


def _anchors(words: np.ndarray) -> np.ndarray:
    """A hash of 63 bits for every run of ``ANCHOR`` words."""
    anchors = window_hashes(words, ANCHOR) * np.uint64(PRIME)
    return (anchors ^ anchors >> np.uint64(32)) >> np.uint64(1)


def common_anchors(texts: DataFrame, documents: int) -> np.ndarray:
    """Anchors, in order, that many of a bounded sample of texts hold. They balance buckets and don't change results."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", BYTES_AT_ONCE):
            words = Words(batch["text"])
            anchors = _anchors(words.hashes)
            found = [np.unique(anchors[a:max(a, b - ANCHOR + 1)]) for a, b in zip(words.starts.tolist(), words.ends.tolist())]
            anchor, n = np.unique(np.concatenate(found), return_counts=True) if found else (anchors, anchors)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.astype(np.int64)), pa.array(n.astype(np.int64))], names=["anchor", "n"])
    one_in = 1 + documents // SAMPLE_DOCUMENTS
    least = max(10, int(COMMON * documents / one_in))
    counted = texts.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).select("text").mapInArrow(run, "anchor long, n long") \
        .groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(counted.orderBy(F.desc("n"), "anchor").limit(MOST_COMMON).toArrow()["anchor"].to_numpy().astype(np.uint64))


def _split_texts(width: int, buckets: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", BYTES_AT_ONCE):
            yield from send(batch)

    def send(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words(batch["text"])
        ids, tags = batch["id"].to_numpy(), batch["tag"].to_numpy()
        lengths = words.ends - words.starts
        doc = np.repeat(np.arange(len(ids)), np.maximum(0, lengths - width + 1))
        if not len(doc):
            return
        counts = np.bincount(doc, minlength=len(ids))
        place = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = words.starts[doc] + place
        earlier = _seen_earlier(words.hashes, at, ids[doc], width)
        spans = _spans(doc[earlier], place[earlier], width)
        if spans:
            settled = list(spans)
            yield _sent(bucket=ids[settled] % buckets, id=ids[settled], tag=tags[settled], spans=list(spans.values()))
        anchors = _anchors(words.hashes)
        if len(common):
            known = common[np.minimum(np.searchsorted(common, anchors), len(common) - 1)] == anchors
            anchors[known] += np.uint64(1 << 63)
        least = _smallest(anchors, width - ANCHOR + 1)[at[~earlier]]
        doc, place, at = doc[~earlier], place[~earlier], at[~earlier]
        if not len(at):
            return
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(doc) != 0) | (least[1:] != least[:-1])]))
        runs = np.rec.fromarrays([doc[new], place[new], at[new], np.diff([*new, len(at)]) + width - 1], names="doc,at,word,size")
        bucket = (least[new] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        runs, bucket = runs[order], bucket[order]
        cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        yield _sent(bucket=bucket[cuts], packed=[
            _pack(words, runs[a:b], ids, tags) for a, b in zip(cuts, [*cuts[1:], len(runs)])])
    return run


FOUND = "shard long, ids binary, tags binary, sizes binary, spans binary"


def _by_shard(ids: np.ndarray, tags: np.ndarray, spans: list[bytes], shards: int) -> pa.Table:
    """Spans of many documents, in one row per shard of documents."""
    shard = ids % shards
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1)).tolist()
    rows = []
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        own = order[a:b]
        texts = [spans[k] for k in own.tolist()]
        rows.append((int(shard[own[0]]), ids[own].astype("<i8").tobytes(), tags[own].astype("<i4").tobytes(),
                     np.array([len(t) for t in texts], "<i8").tobytes(), b"".join(texts)))
    kinds = (pa.int64(), *[pa.binary()] * 4)
    columns = zip(*rows) if rows else [()] * 5
    return pa.table([pa.array(list(c), kind) for c, kind in zip(columns, kinds)], names=["shard", "ids", "tags", "sizes", "spans"])


def _per_document(table: pa.Table) -> pa.Table:
    """All spans of each document of a shard."""
    spans: dict[tuple[int, int], list[bytes]] = {}
    for row in table.to_pylist():
        at = 0
        for id_, tag, size in zip(*(np.frombuffer(row[c], kind).tolist() for c, kind in (("ids", "<i8"), ("tags", "<i4"), ("sizes", "<i8")))):
            spans.setdefault((id_, tag), []).append(row["spans"][at:at + size])
            at += size
    return pa.table({"id": pa.array([k[0] for k in spans], pa.int64()), "tag": pa.array([k[1] for k in spans], pa.int32()),
                     "spans": pa.array([b"".join(s) for s in spans.values()], pa.binary())})


def _compare(width: int, shards: int):
    def run(table: pa.Table) -> pa.Table:
        given = table.filter(pc.is_valid(table["spans"]))
        settled = _by_shard(given["id"].to_numpy(), given["tag"].to_numpy(), given["spans"].to_pylist(), shards)
        packed = [_unpack(x) for x in table["packed"].drop_null().to_pylist()]
        if not packed:
            return settled
        before = np.cumsum([0, *[len(x[0]) for x in packed]])
        ids, tags, doc, place, size, words = (np.concatenate(x) for x in zip(*packed))
        doc += np.repeat(before[:-1], [len(x[2]) for x in packed])
        del packed
        begin = np.cumsum(size) - size
        starts = np.ones(len(words), bool)  # windows that lie within one run
        for k in range(1, width):
            starts[begin + size - k] = False
        hashes = window_hashes(words, width)
        starts = starts[:len(hashes)]
        rounds = np.uint64(1 + len(hashes) // WINDOWS_AT_ONCE)
        found = []
        for k in range(int(rounds)):
            at = np.flatnonzero(starts & (hashes % rounds == k))
            run_of = np.searchsorted(begin, at, side="right") - 1
            earlier = _seen_earlier(words, at, ids[doc[run_of]], width, hashes[at])
            at, run_of = at[earlier], run_of[earlier]
            found.append(np.stack([doc[run_of], place[run_of] + at - begin[run_of]]))
        del words, hashes, starts
        spans = _spans(*np.concatenate(found, axis=1), width)
        found = np.array(list(spans), np.int64)
        return pa.concat_tables([settled, _by_shard(ids[found], tags[found], list(spans.values()), shards)])
    return run


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches, "text", BYTES_AT_ONCE):
        texts, total, removed = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            words = (text or "").encode().split()
            total.append(len(words))
            if spans:
                keep = np.ones(len(words), bool)
                for start, end in np.frombuffer(spans, "<u4").reshape(-1, 2).tolist():
                    keep[start:end] = False
                words = [w for w, k in zip(words, keep.tolist()) if k]
            removed.append(total[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            names=["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """The documents without words covered by windows that an earlier document holds.

    Takes (doc_id, text) and returns doc_id, text (kept words joined by one blank),
    n_words and n_removed. Earlier means a smaller doc_id; a null id comes after all
    others. Windows are judged on the texts as given. Rows with equal ids don't affect
    each other, so a row repeated in full stays. Null texts have no words; texts shorter
    than a window are kept. An empty table gives an empty result.
    """
    chars, documents = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)), F.count("*")).first()
    buckets = 1 + chars // BUCKET_CHARS
    keyed = docs.select("doc_id", "text", F.hash("text").alias("tag"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"))
    split = _split_texts(window, buckets, common_anchors(keyed, documents))
    spans = (
        keyed.select("id", "tag", "text").mapInArrow(split, SENT)
        .groupBy("bucket").applyInArrow(_compare(window, buckets), FOUND)
        .groupBy("shard").applyInArrow(_per_document, "id long, tag int, spans binary"))
    # Few spans go to the texts; otherwise both are shuffled.
    spans = stage_table(spans, "repeated-spans")
    size = spans.agg(F.coalesce(F.sum(F.length("spans") + SPAN_ROW), F.lit(0))).first()[0]
    spans = F.broadcast(spans) if size <= BROADCAST_BYTES else spans
    return keyed.join(spans, ["id", "tag"], "left").select("doc_id", "text", "spans").mapInArrow(
        _keep_words, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_removed long")
