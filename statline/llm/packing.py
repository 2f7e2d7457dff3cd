"""Pack tokenised documents into fixed windows that all hold the same mixture.

Sources are queues of tokens. Every window is filled by deficit round-robin: it
is dealt in slots of ``quantum`` tokens, each to the queue that lags its target
share most, and what a queue lacks in one window is carried to the next. Since a
queue's k-th slot falls due at a known point of the whole run, a slot's place is
the number of slots due before it. It follows from the queues' lengths alone, so
every task lays out its own documents and deficits carry across partitions
without a sequential pass or a shuffle of tokens.
"""

from __future__ import annotations

import functools
import os
import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from statline.llm.batches import parts
from statline.session import stage_table

ID = np.dtype("<u4")
BYTES_AT_ONCE = 1_000_000
CACHED_WORDS = 120_000
LATIN = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
SIGNS = string.punctuation
PLAIN_WORD = re.compile(f"([{LATIN}]+)([{re.escape(SIGNS)}]*)")
#: Sources with less than this share of all tokens and no weight of their own take turns in one queue.
LEAST_SHARE = 0.001
TURNS = 1024


class WordEncoder:
    """Encodes whole texts word by word, remembering the words seen.

    Right for tokenizers that never join characters across blanks and line feeds. If the
    tokenizer also lowers Latin letters and keeps them together, apart from the signs after
    them, the letters of a new word go straight to its model, as what it makes of each letter.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.ids = [i.to_bytes(ID.itemsize, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.letters = {ord(c): "".join(self._prepared(c)) for c in LATIN}
        together = ["".join(self.letters.values())]
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.direct = (self._prepared(LATIN) == self._prepared(LATIN.lower()) == together
                       and all(self._prepared(LATIN + sign)[:-1] == together for sign in SIGNS)
                       and not any(PLAIN_WORD.fullmatch("a" + token) for token in added))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        new = set(chain.from_iterable(split)).difference(self.known)
        self._learn([w for w in new if not self._recall(w)])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _recall(self, word: str) -> bool:
        """Whether the word is known now, from before or by its letters and signs."""
        known = self.known
        if word in self.older:
            known[word] = self.older[word]
        elif self.direct and (match := PLAIN_WORD.fullmatch(word)):
            letters, signs = match[1].lower(), match[2]
            if letters not in known:
                known[letters] = self.older.get(letters) or self._letters_ids(letters)
            if signs and not self._recall(signs):
                self._learn([signs])
            known[word] = known[letters] + known[signs] if signs else known[letters]
        return word in known

    def _letters_ids(self, letters: str) -> bytes:
        return b"".join([self.ids[token.id] for token in self.model.tokenize(letters.translate(self.letters))])

    def _learn(self, words: list[str]) -> None:
        for word, encoded in zip(words, self.tokenizer.encode_batch(words, add_special_tokens=False)):
            self.known[word] = np.array(encoded.ids, ID).tobytes()

    def _prepared(self, text: str) -> list[str]:
        """The strings that the tokenizer's model gets for a text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]


@functools.cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Documents' ids, each followed by ``end_id``, with their place in the task's queue of their source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, queued = TaskContext.get().partitionId(), {}
        end = np.array([end_id], ID).tobytes()
        for batch in parts(batches, "text", BYTES_AT_ONCE):
            ids = [x + end for x in _encoder(tokenizer_file).encode([t or "" for t in batch["text"].to_pylist()])]
            starts = []
            for source, x in zip(batch["source"].to_pylist(), ids):
                starts.append(queued.get(source, 0))
                queued[source] = starts[-1] + len(x) // ID.itemsize
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(x) // ID.itemsize for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())],
                names=["doc_id", "source", "part", "start", "doc_tokens", "ids"])
    return docs.select("doc_id", "text", F.col("source").cast("string").alias("source")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, part int, start long, doc_tokens long, ids binary")


def slots_before(slot: np.ndarray, queue: np.ndarray, slots: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """How many slots of all queues are dealt before the given slots.

    Slot k of a queue falls due at (2 k + 1) / rate; equal dues go by queue. The
    quotient is estimated in floating point and made exact by its remainder, which is
    right even where the products wrap around.
    """
    due, own = 2 * slot + 1, 2 * rates[queue]
    before = np.zeros(len(slot), np.int64)
    with np.errstate(over="ignore"):
        for q in range(len(slots)):
            top = due * rates[q] - rates[queue] - (q >= queue)
            count = np.floor((due.astype(float) * rates[q] - rates[queue]) / own).astype(np.int64)
            for _ in range(2):
                rest = top - count * own
                count += (rest >= own).astype(np.int64) - (rest < 0)
            before += np.clip(count + 1, 0, slots[q])
    return before


class Layout:
    """Where each position of each queue goes, given the queues' lengths in tokens."""

    def __init__(self, lengths: list[int], window: int, quantum: int, rates: list[int] | None = None):
        self.window, self.quantum = window, quantum
        lengths = np.array(lengths, np.int64)
        self.slots = lengths // quantum
        self.rates = np.maximum(np.array(rates, np.int64) if rates else self.slots, 1)
        dealt = int(self.slots.sum()) * quantum
        self.rests = dealt + np.cumsum(lengths % quantum) - lengths % quantum
        total = int(lengths.sum())
        # What doesn't fill a window is cut at powers of two, which need no padding.
        self.full = total // window
        sizes = [1 << b for b in reversed(range(window.bit_length())) if (total % window) >> b & 1]
        self.edges = self.full * window + np.cumsum([0, *sizes])

    def pieces(self, queue: np.ndarray, first: np.ndarray, length: np.ndarray):
        """Cut runs of queue positions: (run, start in run, length, sequence, offset)."""
        quantum = self.quantum
        slot = first // quantum
        count = np.where(length > 0, (first + length - 1) // quantum - slot + 1, 0)
        run = np.repeat(np.arange(len(first)), count)
        slot = slot[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        begin = np.maximum(slot * quantum, first[run])
        size = np.minimum((slot + 1) * quantum, first[run] + length[run]) - begin
        q = queue[run]
        whole = slot < self.slots[q]
        place = self.rests[q] + begin - self.slots[q] * quantum
        place[whole] = (slots_before(slot[whole], q[whole], self.slots, self.rates) * quantum
                        + begin[whole] % quantum)
        start = begin - first[run]
        cut = [(run, start, size, place)]
        while True:  # rests may cross the end of a sequence
            run, start, size, place = cut[-1]
            fits = np.minimum(size, self._end(place) - place)
            cut[-1] = (run, start, fits, place)
            over = size > fits
            if not over.any():
                break
            cut.append((run[over], (start + fits)[over], (size - fits)[over], (place + fits)[over]))
        run, start, size, place = (np.concatenate(x) for x in zip(*cut))
        sequence, offset = self._sequence(place)
        return run, start, size, sequence, offset

    def _sequence(self, place):
        late = np.searchsorted(self.edges, place, "right") - 1
        whole = place < self.full * self.window
        late = np.maximum(late, 0)
        return (np.where(whole, place // self.window, self.full + late),
                np.where(whole, place % self.window, place - self.edges[late]))

    def _end(self, place):
        late = np.minimum(np.searchsorted(self.edges, place, "right"), len(self.edges) - 1)
        return np.where(place < self.full * self.window, (place // self.window + 1) * self.window, self.edges[late])


def pack(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 1, window: int = 2048,
         quantum: int = 256, targets: dict[str | None, int] | None = None) -> DataFrame:
    """Pieces of documents in packed sequences, with their ids.

    Takes (doc_id, text, source) and returns doc_id, start, length, ids (little-endian
    32-bit numbers), doc_tokens, sequence_id and offset. ``targets`` are whole-number
    weights of sources; without them each source is spread evenly over all windows,
    and a source that they don't name has weight 1. Each window holds a source's share to
    within a slot or two. Sources too small for that, unless ``targets`` names them, share
    a queue in which the documents of each are spread evenly. ``quantum`` must divide
    ``window``, a power of two.

    Null texts count as empty and leave their end id. Null is a source of its own.
    Repeated rows are packed as often as they occur; an empty table gives no pieces.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = stage_table(tokenize(docs, tokenizer_file, end_id), "tokens")
    stretches = tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    total = stretches.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("all")).first()["all"]
    source = Window.partitionBy("source")
    weighted = F.when(F.col("source").isNull(), F.lit(None in (targets or {}))) \
        .otherwise(F.col("source").isin([s for s in targets or {} if s is not None]))
    stretches = stretches.withColumn("source_tokens", F.sum("tokens").over(source)) \
        .withColumn("base", F.sum("tokens").over(source.orderBy("part")) - F.col("tokens")) \
        .withColumn("rare", (F.col("source_tokens") < LEAST_SHARE * total) & ~weighted) \
        .withColumn("queue", F.when(~F.col("rare"), F.col("source")))
    stretches = stage_table(stretches, "queue-parts")
    # At most 1 / LEAST_SHARE queues, those with weights, and the one for rare sources.
    queues = stretches.groupBy("rare", "queue").agg(
        F.sum("tokens").alias("tokens"), F.count_if(F.col("base") == 0).alias("sources")).collect()
    queues.sort(key=lambda r: (r["rare"], r["queue"] is None, r["queue"] or ""))
    numbers = {(r["rare"], r["queue"]): i for i, r in enumerate(queues)}
    rates = [r["sources"] if r["rare"] else targets.get(r["queue"], 1) for r in queues] if targets else None
    layout = Layout([r["tokens"] for r in queues], window, quantum, rates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "ids", 2 * BYTES_AT_ONCE):
            queue = np.array([numbers[k] for k in zip(batch["rare"].to_pylist(), batch["queue"].to_pylist())], np.int64)
            row, start, length, sequence, offset = layout.pieces(
                queue, batch["place"].to_numpy(), batch["doc_tokens"].to_numpy())
            ids = batch["ids"].to_pylist()
            cut = [ids[r][ID.itemsize * a:ID.itemsize * (a + n)] for r, a, n in zip(row.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(start), pa.array(length), pa.array(cut, pa.binary()),
                 batch["doc_tokens"].take(pa.array(row)), pa.array(sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    placed = tokens.join(
        stretches.select(F.col("source").alias("s"), F.col("part").alias("p"), "source_tokens", "rare", "queue", "base"),
        F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).withColumn("place", F.col("base") + F.col("start"))
    columns = ["doc_id", "rare", "queue", "place", "doc_tokens", "ids"]
    if (True, None) in numbers:
        placed = placed.where(~F.col("rare")).select(columns).union(_take_turns(placed.where("rare")).select(columns))
    return placed.select(columns).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _take_turns(docs: DataFrame) -> DataFrame:
    """Change ``place`` from a document's place in its source to one in a queue of all these sources.

    A source's documents fall into ``TURNS`` turns by how much of the source stands before
    them. Each source begins at a turn of its own, or those with one document would all
    come first.
    """
    docs = docs.withColumn("turn", F.expr(f"place * {TURNS} div source_tokens + pmod(xxhash64(source), {TURNS})"))
    runs = docs.groupBy(F.col("source").alias("of"), F.col("turn").alias("at")).agg(
        F.sum("doc_tokens").alias("tokens"), F.min("place").alias("first")).withColumn("round", F.col("at") % TURNS)
    runs = stage_table(runs, "turns")
    rounds = runs.groupBy("round").agg(F.sum("tokens").alias("size"))
    rounds = rounds.select("round", (F.sum("size").over(Window.orderBy("round")) - F.col("size")).alias("earlier"))
    runs = runs.withColumn("ahead", F.sum("tokens").over(Window.partitionBy("round").orderBy("of", "at")) - F.col("tokens")) \
        .join(F.broadcast(rounds), "round")  # at most TURNS rows
    return docs.join(runs, F.col("source").eqNullSafe(F.col("of")) & (F.col("turn") == F.col("at"))) \
        .withColumn("place", F.col("earlier") + F.col("ahead") + F.col("place") - F.col("first"))
