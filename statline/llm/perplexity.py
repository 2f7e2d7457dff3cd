"""Judge text quality by its perplexity under a Kneser-Ney model of word pairs.

The model is an interpolated modified Kneser-Ney model trained on trusted text. Words
are runs of letters and digits; other signs, and characters of scripts that set no
blanks, count one by one. Half of the texts (by a hash) are judged by the trusted
texts of the other half, so that no text is judged by itself or by its copies.

The logarithm of a text's probability is a sum of one weight for each word and pair in
it, with nothing for pairs that the model lacks. So the model is one table of weights
that grows with the trusted text. The most frequent weights are sent to every task; the
others are joined, in shards, to the words and pairs of each text.

Text is doubtful if it is less likely than nearly all trusted text of its language,
or more, or if much of it repeats what stands just before: a repeated word is easy to
predict, but not for a model that doesn't know the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from statline.llm.batches import parts
from statline.llm.joins import broadcast_if_small
from statline.llm.passages import Words
from statline.session import free_table, stage_table

BYTES_AT_ONCE = 8_000_000
SHARD_CHARS = 16_000_000
#: Weights that every task gets; 16 bytes each.
FREQUENT = 1_000_000
#: Bytes of a key within its shard. A shard has some million weights, so one look-up in a million finds another's.
KEY_BYTES = 5
#: Words whose statistics every task gets while pairs are weighed; some 50 bytes each.
COMMON_WORDS = 500_000
#: Stand before the first and after the last word. The lowest bit of a word tells whose model it belongs to.
START, END = 2, 4
#: A pair is a repetition if it is among so many before it; a text may have this share of them.
NEAR = 8
MOST_REPEATED = 0.3
ALONE = r"([^\p{L}\p{M}\p{N}\s]|[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def word_pairs(texts: pa.Array, half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, previous word, word) for every word and the end of each text, words as numbers."""
    words = Words(pc.replace_substring_regex(texts, ALONE, r" \1 "))
    sizes = words.ends - words.starts + 1
    text = np.repeat(np.arange(len(sizes)), sizes)
    last = np.cumsum(sizes) - 1
    inner = np.ones(len(text), bool)
    inner[last] = False
    word = np.full(len(text), END, np.uint64)
    word[inner] = np.maximum(words.hashes, np.uint64(8))
    previous = np.roll(word, 1)
    previous[last - sizes + 1] = START
    mark = half.astype(np.uint64)[text]
    own = lambda x: (x & ~np.uint64(1) | mark).view(np.int64)
    return text, own(previous), own(word)


def pair_keys(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for each pair; words are hashes already."""
    turned = previous.view(np.uint64)
    turned = turned << np.uint64(1) | turned >> np.uint64(63)
    return (turned ^ word.view(np.uint64)).view(np.int64)


def pair_key(previous: str, word: str) -> Column:
    """The same number as a column, so that pairs needn't carry it."""
    return F.shiftleft(previous, 1).bitwiseOR(F.shiftrightunsigned(previous, 63)).bitwiseXOR(F.col(word))


def repetitions(text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which pairs are also among the ``NEAR`` before them in the same text."""
    out = np.zeros(len(keys), bool)
    for k in range(1, NEAR + 1):
        out[k:] |= (keys[k:] == keys[:-k]) & (text[k:] == text[:-k])
    return out


def count_pairs(trusted: DataFrame) -> DataFrame:
    """(previous, word, n) over trusted texts, for the model that judges the other half.

    Each batch gives its pairs in the order of previous words, which makes them compress well.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", BYTES_AT_ONCE):
            _, previous, word = word_pairs(batch["text"], 1 - (batch["hash"].to_numpy() & 1))
            _, first, n = np.unique(pair_keys(previous, word), return_index=True, return_counts=True)
            order = np.argsort(previous[first])
            first = first[order]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (previous[first], word[first], n[order])],
                                             names=["previous", "word", "n"])
    return trusted.select("hash", "text").mapInArrow(run, "previous long, word long, n long") \
        .groupBy("previous", "word").agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame) -> Column:
    """What to take from counts of one, two and more, from how many there are of each."""
    seen = counts.agg(*[F.count(F.when(F.col("n") == k, 1)).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(1, x) for x in seen)
    y = n1 / (n1 + 2 * n2)
    once, twice, more = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)


def _least_count(rows: DataFrame, most: int) -> int:
    """A count ``n`` that at most ``most`` rows reach, found from rows per size class."""
    classes = rows.groupBy(F.floor(F.log2("n") * 4).alias("size")).agg(F.min("n").alias("n"), F.count("*").alias("rows"))
    least = 2**63 - 1
    for row in sorted(classes.collect(), key=lambda r: -r["size"]):
        most -= row["rows"]
        if most < 0:
            break
        least = row["n"]
    return least


def model_weights(pairs: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """(key, gain, left, n) of words and pairs, and the log probability of an unknown word in each model.

    A word's own probability follows from how many different words precede it. ``gain``
    is what knowing the word adds to the log probability of an unknown one, and what knowing
    the pair adds to that of the word; ``left`` is the log of the share that a word leaves,
    as the previous one, to the words' own probabilities.
    """
    discount = _discount(pairs)
    contexts = pairs.groupBy(F.col("previous").alias("context")).agg(
        F.sum("n").alias("total"), F.sum(discount).alias("spread"))
    contexts = stage_table(contexts, "contexts")
    counted = words = stage_table(pairs.groupBy("word").agg(F.count("*").alias("n")), "words")
    own = _discount(words)
    half = F.col("word").bitwiseAND(F.lit(1))
    sums = {r["half"]: r for r in words.groupBy(half.alias("half")).agg(
        F.sum("n").alias("total"), F.sum(own).alias("spread"), F.count("*").alias("words")).collect()}
    unknown = {h: r["spread"] / r["total"] / (r["words"] + 1) for h, r in sums.items()}
    of_half = lambda values: F.when(half == 1, F.lit(float(values.get(1, 1)))).otherwise(F.lit(float(values.get(0, 1))))
    rest = of_half(unknown)
    words = words.select("word", F.col("n").alias("before"), ((F.col("n") - own) / of_half({h: r["total"] for h, r in sums.items()}) + rest).alias("p"),
                         rest.alias("rest"))
    known = stage_table(words.join(contexts, F.col("word") == F.col("context"), "full").select(
        F.coalesce("word", "context").alias("key"), F.coalesce("total", "before").alias("n"), "p", "rest", "spread", "total"), "known-words")
    free_table(contexts)
    free_table(counted)
    single = known.select(
        "key", F.coalesce(F.log(F.col("p") / F.col("rest")), F.lit(0.0)).alias("gain"),
        F.coalesce(F.log(F.col("spread") / F.col("total")), F.lit(0.0)).alias("left"), "n")
    double = _with_statistics(pairs.withColumn("kept", F.col("n") - discount), known) \
        .select(pair_key("previous", "word").alias("key"), F.log1p(F.col("kept") / (F.col("spread") * F.col("p"))).alias("gain"),
                F.lit(0.0).alias("left"), "n")
    return single.union(double), {h: float(np.log(p)) for h, p in unknown.items()}


def _with_statistics(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Add the ``spread`` of each pair's previous word and the ``p`` of its word.

    Most pairs consist of common words, whose statistics go to every task. Only pairs
    with another word are shuffled.
    """
    common = stage_table(known.where(F.col("n") >= _least_count(known, COMMON_WORDS)).select("key", "spread", "p"), "common-words")
    before = lambda words: words.select(F.col("key").alias("context"), "spread")
    own = lambda words: words.select(F.col("key").alias("own"), "p")
    is_context, is_own = F.col("previous") == F.col("context"), F.col("word") == F.col("own")
    marked = pairs.join(F.broadcast(before(common)), is_context, "left").join(F.broadcast(own(common)), is_own, "left")
    both = F.col("context").isNotNull() & F.col("own").isNotNull()
    others = marked.where(~both).select(*pairs.columns).join(before(known), is_context).join(own(known), is_own)
    return marked.where(both).select(*pairs.columns, "spread", "p").union(others.select(*pairs.columns, "spread", "p"))


def _look_up(keys: np.ndarray, table: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in the sorted table, and its weight or 0."""
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    found = table[at] == keys
    return found, np.where(found, weights[at], 0.0)


def _in_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """What tells keys of one shard apart, as rows of ``KEY_BYTES`` bytes."""
    return (keys.view(np.uint64) // np.uint64(shards)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]


def _as_numbers(rows: np.ndarray) -> np.ndarray:
    """Rows of ``KEY_BYTES`` bytes as numbers."""
    return np.pad(rows, ((0, 0), (0, 8 - KEY_BYTES))).view("<i8")[:, 0]


#: Sums over some texts of one batch, packed: hashes, log probabilities, words and repetitions.
SUMS = {"texts": np.int64, "totals": np.float64, "words": np.int64, "repeated": np.int64}


def _packed(batch: int, *sums: np.ndarray) -> dict:
    return {"batch": batch, **{name: np.asarray(x, kind).tobytes() for x, (name, kind) in zip(sums, SUMS.items())}}


def _add_up(sums: pa.Table) -> pa.Table:
    """One row per text of a batch, from its packed sums."""
    texts, *others = (np.frombuffer(b"".join(sums[name].to_pylist()), kind) for name, kind in SUMS.items())
    texts, at = np.unique(texts, return_inverse=True)
    total, words, repeated = (np.bincount(at, x, len(texts)) for x in others)
    return pa.table({"hash": texts, "total": total, "words": words.astype(np.int64), "repeated": repeated.astype(np.int64)})


def perplexities(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """(hash, perplexity, repeated) of all non-empty texts, given as (hash, text), by a model of the trusted ones.

    ``repeated`` is the share of words that repeat what stands just before them.
    """
    spark = texts.sparkSession
    pairs = stage_table(count_pairs(trusted).sortWithinPartitions("previous"), "word-pairs")
    weights, unknown = model_weights(pairs)
    weights = stage_table(weights.select("key", (F.col("gain") + F.col("left")).cast("float").alias("weight"), "n"), "weights")
    free_table(pairs)
    is_frequent = F.col("n") >= _least_count(weights, FREQUENT)
    frequent = weights.where(is_frequent).select("key", "weight").toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast((frequent["key"].to_numpy(), frequent["weight"].to_numpy()))
    shards = 1 + texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // SHARD_CHARS

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("shard", pa.int64()), ("batch", pa.int64()), *[(name, pa.binary()) for name in (*SUMS, "keys", "owners")]])
        for number, batch in enumerate(parts(batches, "text", BYTES_AT_ONCE), TaskContext.get().partitionId() << 32):
            hashes = batch["hash"].to_numpy()
            text, previous, word = word_pairs(batch["text"], hashes & 1)
            first = np.flatnonzero(np.diff(text, prepend=-1))
            pairs = pair_keys(previous, word)
            keys = np.concatenate([word, pairs, previous[first]])
            owner = np.concatenate([text, text, text[first]])
            found, weight = _look_up(keys, *shared.value)
            totals = np.bincount(owner, weight, len(hashes))
            n = len(hashes)
            rows = [{"shard": number % shards, **_packed(
                number, hashes, totals, np.bincount(text, minlength=n), np.bincount(text[repetitions(text, pairs)], minlength=n))}]
            keys, owner = keys[~found], owner[~found].astype("<u4")
            shard = keys.view(np.uint64) % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            keys, owner, shard = keys[order], owner[order], shard[order]
            cuts = [*np.flatnonzero(np.diff(shard.astype(np.int64), prepend=-1)).tolist(), len(shard)]
            for a, b in zip(cuts, cuts[1:]):
                used, own = np.unique(owner[a:b], return_inverse=True)
                rows.append({"shard": int(shard[a]), "batch": number, "texts": hashes[used].tobytes(),
                             "keys": _in_shard(keys[a:b], shards).tobytes(), "owners": own.astype("<u4").tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    def add(sent: pa.Table, model: pa.Table) -> pa.Table:
        table = _as_numbers(_in_shard(model["key"].to_numpy(), shards))
        order = np.argsort(table)
        table, weight = table[order], model["weight"].to_numpy()[order]
        out = []
        for row in sent.select(["batch", *SUMS, "keys", "owners"]).to_pylist():
            keys, owners = row.pop("keys"), row.pop("owners")
            if keys is not None:
                _, found = _look_up(_as_numbers(np.frombuffer(keys, np.uint8).reshape(-1, KEY_BYTES)), table, weight)
                hashes = np.frombuffer(row["texts"], np.int64)
                totals = np.bincount(np.frombuffer(owners, "<u4"), found, len(hashes))
                some = totals != 0
                none = np.zeros(some.sum())
                row = _packed(row["batch"], hashes[some], totals[some], none, none)
            out.append(row)
        return pa.Table.from_pylist(out, pa.schema([("batch", pa.int64()), *[(name, pa.binary()) for name in SUMS]]))

    shard = F.expr(f"CAST(CAST(key AS DECIMAL(20)) + IF(key < 0, 18446744073709551616BD, 0BD) AS DECIMAL(20)) % {shards}").cast("long")
    packed = "batch long, " + ", ".join(f"{name} binary" for name in SUMS)
    # Sums stay packed until those of a batch are together: a text has words in most shards, and there are more shards the more text there is.
    sums = texts.where("text <> ''").mapInArrow(send, f"shard long, {packed}, keys binary, owners binary").groupBy("shard").cogroup(
        weights.where(~is_frequent).select(shard.alias("shard"), "key", "weight").groupBy("shard")).applyInArrow(add, packed) \
        .groupBy("batch").applyInArrow(_add_up, "hash long, total double, words long, repeated long")
    # A text that occurs several times has its sums as often.
    half = F.col("hash").bitwiseAND(F.lit(1))
    rest = F.when(half == 1, F.lit(unknown.get(1))).otherwise(F.lit(unknown.get(0))).cast("double")
    return sums.groupBy("hash").agg(*[F.sum(c).alias(c) for c in ("total", "words", "repeated")]) \
        .select("hash", F.exp(-F.col("total") / F.col("words") - rest).alias("perplexity"),
                (F.col("repeated") / F.col("words")).alias("repeated"))


def judge_by_perplexity(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995, margin: float = 2.0,
                        least_documents: int = 200) -> DataFrame:
    """The columns of ``docs`` as struct ``doc`` with ``perplexity``, ``excess`` and ``kept``.

    ``trusted_ids`` has the doc_id of trusted documents. ``excess`` is how far the log
    perplexity lies from the median of trusted text in the same language, over the spread
    expected at the text's length: documents differ in topic and style at any length, and
    short ones also vary by chance. A document is kept while its excess is within
    ``margin`` times the upper and lower ``quantile`` of trusted text in its language, and
    no more than ``MOST_REPEATED`` of its words are repetitions. Languages that
    are null or have fewer than ``least_documents`` trusted documents take the limits of all.

    Null and empty texts have no perplexity and are rejected. Without trusted documents
    there is no perplexity to judge by. Repeated rows are judged alike; an empty table gives an empty result.
    """
    trusted = stage_table(trusted_ids.select(F.col("doc_id").alias("trusted_id")).where("trusted_id IS NOT NULL").distinct(), "trusted-ids")
    trusted = broadcast_if_small(trusted)
    is_trusted = F.col("doc_id") == F.col("trusted_id")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    found = stage_table(perplexities(
        texts.select("hash", "text"), texts.where("text <> ''").join(trusted, is_trusted, "left_semi")), "perplexities")
    found = broadcast_if_small(found)
    scored = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "lang", F.length("text").alias("length"),
                         F.xxhash64("text").alias("hash")).join(found, "hash", "left")

    distance = F.log("perplexity") - F.col("median")
    excess = distance / F.sqrt(F.col("spread")[0] + F.col("spread")[1] / F.greatest("length", F.lit(1)))
    sample = stage_table(scored.join(trusted, is_trusted, "left_semi").where("perplexity IS NOT NULL")
                         .select("lang", "length", "perplexity"), "trusted-perplexities")
    medians = _per_language(sample, F.percentile_approx(F.log("perplexity"), F.lit(0.5)).alias("median"), least_documents)
    sample = _with_language(sample, medians)
    # The squared distance times the length is a line over the length: it rises by what documents
    # differ and starts at what chance adds. Copies of trusted text lie below the median and are left out.
    square = F.when(distance > 0, distance * distance * F.col("length"))
    spreads = _per_language(sample, F.array(
        F.greatest(F.regr_slope(square, F.col("length")), F.lit(0.0)),
        F.greatest(F.regr_intercept(square, F.col("length")), F.lit(1.0))).alias("spread"), least_documents)
    sample = _with_language(sample, spreads)
    limits = _per_language(
        sample.withColumn("excess", excess),
        F.percentile_approx("excess", F.array(F.lit(1 - quantile), F.lit(quantile))).alias("limits"), least_documents)

    judged = _with_language(_with_language(_with_language(scored, medians), spreads), limits).withColumn("excess", excess)
    inside = F.col("excess").between(margin * F.col("limits")[0], margin * F.col("limits")[1])
    return judged.select("doc", "perplexity", "excess", (
        F.coalesce(F.col("length") > 0, F.lit(False)) & (F.coalesce("repeated", F.lit(0.0)) <= MOST_REPEATED) & F.coalesce(inside, F.lit(True))).alias("kept"))


def _per_language(rows: DataFrame, measure: Column, least_documents: int) -> DataFrame:
    """A measure per language with enough rows, and over all rows under a null ``language``."""
    own = rows.where("lang IS NOT NULL").groupBy(F.col("lang").alias("language")).agg(measure, F.count("*").alias("rows"))
    every = rows.agg(measure, F.count("*").alias("rows")).select(F.lit(None).cast("string").alias("language"), "*")
    return stage_table(own.where(F.col("rows") >= least_documents).union(every).drop("rows"), "language-measures")


def _with_language(rows: DataFrame, measures: DataFrame) -> DataFrame:
    """Add the measure of each row's language, or else that of all."""
    name = measures.columns[1]
    general = measures.where("language IS NULL").select(F.col(name).alias("general"))
    return rows.join(measures.where("language IS NOT NULL"), F.col("lang") == F.col("language"), "left").join(general) \
        .withColumn(name, F.coalesce(name, "general")).drop("language", "general")
