"""Operators on texts against plain brute-force versions."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statline.llm import divergence, joins, mixing, packing, passages, perplexity, simhash, surrogates, templates, toxicity
from tests.llm.rows import SCHEMA, VOCABULARY, odd_documents, prose, row

SPACE = re.compile(r"[\x20\x09-\x0D]+")
WORDS = lambda text: [w for w in SPACE.split(text or "") if w]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 4 > 0), int(i % 5 == 0)) for i in range(10, 40)] + [(None, 1, None)],
                                 "doc_id long, quality int, toxic int")


def test_empty_tables(spark, labels):
    none = spark.createDataFrame([], SCHEMA)
    for result in (passages.remove_repeated_passages(none), simhash.near_duplicate_groups(none), simhash.keep_one_per_group(none), packing.pack(none),
                   divergence.judge_by_divergence(none), mixing.mix_sources(none), mixing.mixed_documents(none),
                   templates.drop_recurring_lines(none), surrogates.replace_personal_data(none, "k"),
                   toxicity.score_toxicity(none, labels, F.lit(True)),
                   perplexity.judge_by_perplexity(none, labels.where("quality = 1"))):
        assert result.count() == 0


def test_passages_go_where_an_earlier_document_has_them(odd):
    rows = [(r.doc_id, WORDS(r.text)) for r in odd.collect()]
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, words in rows:
        for k in range(len(words) - 4):
            first[tuple(words[k:k + 5])] = min(order(i), first.get(tuple(words[k:k + 5]), float("inf")))
    expected = []
    for i, words in rows:
        keep = [True] * len(words)
        for k in range(len(words) - 4):
            if first[tuple(words[k:k + 5])] < order(i):
                keep[k:k + 5] = [False] * 5
        expected.append((i, len(words), " ".join(w for w, k in zip(words, keep) if k)))
    found = [(r.doc_id, r.n_words, r.text) for r in passages.remove_repeated_passages(odd, window=5).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_windows_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(passages, "window_hashes", lambda words, width: np.zeros(len(words) - width + 1, np.uint64))
    words = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3], np.uint64)
    seen = passages._seen_earlier(words, np.array([0, 3, 6]), np.array([5, 6, 7]), 3)
    assert seen.tolist() == [False, False, True]


def test_fingerprints_and_groups(spark):
    base = prose(3, 400)
    texts = [base, base, base.replace("kota", "xxx", 1), None, " ", prose(4, 400), base.upper()] + [
        prose(5, 300) + f" {i}" for i in range(40)]
    docs = spark.createDataFrame([row(i, t) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}

    def fingerprint(text):
        words = WORDS("".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == group


def test_one_document_of_each_group_stays(spark, odd):
    other, copied = prose(71, 50), prose(72, 50)
    docs = spark.createDataFrame([row(1, copied), row(1, other), row(2, copied), row(3, other), row(None, prose(73, 50)),
                                  row(None, prose(74, 50)), row(None, copied), row(9, None), row(8, " "), row(9, "")], SCHEMA)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(1, copied), (1, other), (0, prose(73, 50)), (0, prose(74, 50)), (8, " ")])
    groups = simhash.near_duplicate_groups(odd).where("doc_id IS NOT NULL")
    firsts = {r.component_id for r in groups.collect()}
    assert {r.doc_id for r in simhash.keep_one_per_group(odd).collect()} == firsts


@pytest.mark.parametrize("segments", [2, 3, 5])
def test_crowded_table_entries_keep_all_connections(spark, segments):
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 1 << 62, 4)
    values = {int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False)) for c in centres for _ in range(150)}
    values = sorted(values)
    links = simhash.linked_fingerprints(spark.createDataFrame([(v, 1) for v in values], "fp long, copies long"), 4, segments)
    roots = {v: v for v in values} | {r.node: r.root for r in simhash.connected_components(links).collect()}
    group = {v: v for v in values}
    while True:
        new = {v: min(group[w] for w in values if (v ^ w).bit_count() <= 4) for v in values}
        if new == group:
            break
        group = new
    assert roots == group


def test_packing_holds_every_id_once(odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack(odd, window=512, quantum=64).collect()
    expected = Counter(np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
                       for r in odd.collect())
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        by_sequence[p.sequence_id] = p.offset + p.length
    assert all(n <= 512 and n & (n - 1) == 0 for n in by_sequence.values())
    assert sum(n for n in by_sequence.values()) == sum(len(k) // 4 * n for k, n in expected.items())
    single = Counter(r.doc_id for r in odd.collect())
    for doc_id in (i for i, n in single.items() if n == 1):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) in expected


def test_word_encoder_equals_whole_texts(monkeypatch):
    """Also for words that were forgotten, and without a full run of the tokenizer for new words of letters."""
    monkeypatch.setattr(packing, "CACHED_WORDS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = packing.WordEncoder(path), Tokenizer.from_file(path)
    rng = random.Random(5)
    signs = [*"abISTsdÀéßÿ÷×ªµº'’.,#<|> \n\t\xa0\u0301ſİς漢1", "'ll", "<|endoftext|>"]
    for _ in range(30):
        texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(20)]
        assert encoder.encode(texts) == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    encoder.encode(["###"])
    fully = []
    monkeypatch.setattr(encoder, "_learn", fully.extend)
    assert encoder.encode(["Überstone###"]) == [np.array(tokenizer.encode("Überstone###").ids, "<u4").tobytes()]
    assert not fully


def test_packing_spreads_many_small_sources(spark):
    docs = spark.createDataFrame([row(4 * i + k, prose(i, 30), source=f"s{i:04}") for i in range(2000) for k in range(4)], SCHEMA)
    pieces = packing.pack(docs, window=512, quantum=64).select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset").collect()
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
    last = max(p.sequence_id for p in pieces) + 1
    quarters = {}
    for p in pieces:
        if p.start == 0:
            quarters.setdefault(p.doc_id // 4, set()).add(4 * p.sequence_id // last)
    assert len(quarters) == 2000 and min(map(len, quarters.values())) >= 3


def test_packing_keeps_the_weight_of_a_small_source(spark):
    docs = spark.createDataFrame([row(i, prose(i, 400), source="big") for i in range(1000)] + [row(5000, prose(1, 200), source="small")], SCHEMA)
    found = packing.pack(docs, window=512, quantum=64, targets={"big": 1, "small": 1}).where("doc_id = 5000").collect()
    # Half of the first sequence is its own, to within a slot.
    assert sum(p.length for p in found if p.sequence_id == 0) >= 192


def test_packing_windows_hold_the_mixture(spark):
    docs = spark.createDataFrame([row(i, prose(i, 150), source="aaab"[i % 4]) for i in range(400)], SCHEMA)
    source = {i: "aaab"[i % 4] for i in range(400)}
    share = Counter()
    for p in packing.pack(docs, window=512, quantum=64).collect():
        share[p.sequence_id, source[p.doc_id]] += p.length
    full = [s for s in {k[0] for k in share} if share[s, "a"] + share[s, "b"] == 512]
    assert len(full) > 50 and all(64 <= share[s, "b"] <= 192 for s in full)


def test_slot_order_is_exact_for_large_rates():
    slots, rates = np.array([3, 5, 2]), np.array([3 * 10**11, 5 * 10**11, 2 * 10**11])
    due = sorted(((2 * k + 1) / rates[q], q, k) for q in range(3) for k in range(slots[q]))
    place = packing.slots_before(np.array([d[2] for d in due]), np.array([d[1] for d in due]), slots, rates)
    assert place.tolist() == list(range(10))


def test_divergence_counts_and_verdicts(odd):
    rows = odd.collect()
    found = {(r.doc_id, r.n_words, r.word_chars): r for r in divergence.judge_by_divergence(odd, least_documents=5).collect()}
    for r in rows:
        words = WORDS(r.text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [x for x in (r.text or "").split("\n") if WORDS(x)]
        got = found[r.doc_id, len(words), sum(map(len, words))]
        assert (got.n_dup_lines, got.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert got.n_symbols == sum((r.text or "").count(c) for c in "#*$%&|<>")
        assert got.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (got.base_failed and got.kept)


def test_divergence_rejects_noise_and_keeps_prose(spark):
    clean = [row(i, " the ".join(prose(i * 9 + k, 4) for k in range(30))) for i in range(60)]
    noise = [row(100 + i, " ".join(w.upper() + "&&%" for w in prose(i, 90).split())) for i in range(5)]
    found = divergence.judge_by_divergence(spark.createDataFrame(clean + noise, SCHEMA)).collect()
    assert {r.doc_id for r in found if not r.kept} == {r[0] for r in noise}


def test_mixture_meets_targets(odd):
    found = mixing.mix_sources(odd).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, mixing.mix_sources(odd).collect()))
    sizes, weights = Counter(), {}
    for r in odd.collect():
        sizes[r.source] += len(WORDS(r.text))
    for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        weights[s] = (5, 2, 1)[i % 3]
    left, capped = 1.5 * sum(sizes.values()), set()
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in capped)
        target = {s: 2 * sizes[s] if s in capped else left * weights[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in capped and target[s] > 2 * sizes[s]}
        if not over:
            break
        capped |= over
        left -= sum(2 * sizes[s] for s in over)
    assert sorted({round(r.target, 6) for r in found}) == sorted({round(t, 6) for t in target.values()})
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    assert abs(sum(r.taken for r in found) - sum(target.values())) <= 2 * len(sizes)


def test_mixed_documents_have_the_planned_words(odd):
    planned = sum(r.taken for r in mixing.mix_sources(odd).collect())
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns
    assert sum(len(WORDS(r.text)) for r in mixed.collect()) == planned


def test_recurring_templates_go_except_the_first(spark, odd):
    docs = spark.createDataFrame([row(i, f"{prose(i, 12)}\nLicensed to user{i} under the common public terms\nPage ends here.")
                                  for i in range(20)], SCHEMA).union(odd)
    found = {r["doc"]["doc_id"]: r["doc"]["text"] for r in templates.drop_recurring_lines(docs).collect() if r["doc"]["doc_id"] is not None}
    assert found[0].count("\n") == 2
    assert all("\n" not in found[i] and found[i] for i in range(10, 20))


@pytest.mark.parametrize("names", [12, 200])
def test_templates_go_however_frequent_their_values_are(spark, names):
    # Made-up names: of 12 by 11, each is in many documents and each pair in few.
    line = lambda i: f"Thanks to our reader First{chr(97 + i % names % 26)}{chr(97 + i % names // 26)} Last{chr(97 + i // 3 % 11)} for sending in this story"
    docs = spark.createDataFrame([row(i, f"{prose(i, 12)}\n{line(i)}") for i in range(200)], SCHEMA)
    found = [r["doc"]["text"] for r in templates.drop_recurring_lines(docs).collect()]
    assert sum("Thanks" in t for t in found) == 1


def test_long_lines_go_from_the_second_document_and_short_ones_later(spark):
    long, menu, chinese = prose(99, 60), "Home", "版权所有未经许可不得转载"
    text = lambda i: "\n".join([prose(i, 12), *[long] * (i < 2), *[menu, chinese] * (i < 8), *["Rare"] * (i < 3)])
    docs = spark.createDataFrame([row(i, text(i)) for i in range(12)], SCHEMA)
    found = "\n".join(r["doc"]["text"] for r in templates.drop_recurring_lines(docs).collect()).split("\n")
    assert [found.count(x) for x in (long, menu, chinese, "Rare")] == [1, 1, 1, 3]


def test_texts_are_not_shuffled_to_few_dropped_lines(spark, monkeypatch):
    docs = spark.createDataFrame([row(i, f"{prose(i, 12)}\nPage ends here.") for i in range(20)], SCHEMA)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = templates.drop_recurring_lines(docs)
        assert "BroadcastHashJoin" in plan(few) and "SortMergeJoin" not in plan(few)
        monkeypatch.setattr(joins, "MOST_ROWS", 18)  # 19 lines go
        many = templates.drop_recurring_lines(docs)
        assert "SortMergeJoin" in plan(many)
        assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))
        assert few.agg(F.sum("n_dropped")).first()[0] == 19
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_surrogates_are_distinct_consistent_and_alike():
    # Invented data.
    emails = [f"{w}.{i}@mail{i % 3}.example.com" for i, w in enumerate(prose(1, 200).replace(".", "").split())]
    changed = [surrogates.surrogate("email", e, b"k") for e in emails]
    assert len(set(changed)) == len(set(emails)) and not set(changed) & set(emails)
    assert len({c.split("@")[1] for c in changed}) == 3
    text, kinds = surrogates.replace_entities(
        "Mrs. Anna Kolm (+1 (555) 555-0101, 10.20.30.40) wrote to Mr Иван Петров; Mrs. Anna Kolm paid 4111 1111 1111 1111.", b"k")
    assert kinds == ["name", "phone", "address", "name", "name", "account"]
    people = re.findall(r"Mrs\. (\w+ \w+)", text)
    assert people[0] == people[1] and people[0].split()[0] in surrogates.FEMALE and "Anna" not in text
    assert re.search(r"Mr [А-Я][а-я]{3} [А-Я][а-я]{5}", text) and "Иван" not in text
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", text).group()
    assert surrogates._checks_out(card) and card != "4111 1111 1111 1111"


@pytest.mark.parametrize("text, private", [
    # Invented people and numbers.
    ("Mrs. Anna Maria Schmidt came. Later Schmidt left.", ["Anna", "Maria", "Schmidt"]),
    ("Herr Dr. Müller und Frau Prof. von der Leuwen", ["Müller", "Leuwen"]),
    ("We met Peter Kolmar; Kolmar waved.", ["Peter", "Kolmar"]),
    ("Mr 王伟 and Dr. محمد and Ms דנה", ["王伟", "محمد", "דנה"]),
    ("Call (030) 1234567 or 5551234567.", ["1234567"])])
def test_no_part_of_personal_data_stays(text, private):
    changed, kinds = surrogates.replace_entities(text, b"k")
    assert kinds and not any(p in changed for p in private)
    assert all(title in changed for title in ("Dr.", "Prof.", "Herr", "Frau") if title in text)


def test_short_names_never_stay():
    names = [a + b for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"]
    changed = [surrogates.surrogate("name", n, b"k") for n in names]
    assert sorted(changed) == sorted(names) and all(a != b for a, b in zip(names, changed))


def test_later_mentions_keep_their_surrogate():
    changed, _ = surrogates.replace_entities("Mrs. Anna Maria Schmidt came. Later Schmidt left.", b"k")  # Invented.
    assert re.fullmatch(r"Mrs\. \w+ \w+ (\w+) came\. Later \1 left\.", changed)


def test_permutation_is_one_to_one():
    cells = {tuple(surrogates.permute([a, b, c], [3, 5, 7], b"k")) for a in range(3) for b in range(5) for c in range(7)}
    assert len(cells) == 105


def test_texts_without_personal_data_stay(odd):
    texts = {r.doc_id: r.text for r in odd.collect() if r.doc_id is not None}
    for r in surrogates.replace_personal_data(odd, "k").collect():
        if r.doc_id is not None:
            assert r.text == texts[r.doc_id] and r.kinds == []


def test_toxicity_on_held_out_texts(spark, odd, labels):
    # Invented insults stand for toxic words.
    toxic = lambda i: i % 3 == 0
    text = lambda i: prose(i, 60) + (f" grubfink {prose(i + 1, 9)} you snarlwort " if toxic(i) else " ") + prose(-i, 30)
    docs = spark.createDataFrame([row(i, text(i)) for i in range(300)], SCHEMA)
    marks = spark.createDataFrame([(i, int(toxic(i))) for i in range(300)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, marks, F.col("doc_id") < 200).where("doc_id >= 200").collect()
    assert sum(r.predicted == toxic(r.doc_id) for r in found) >= 95
    scored = toxicity.score_toxicity(odd, labels, F.lit(True)).collect()
    assert len(scored) == odd.count() and all(0 <= r.score <= 1 for r in scored)


def test_perplexity_model_sums_to_one_and_separates(spark, odd, labels):
    docs = spark.createDataFrame([row(i, prose(i, 80)) for i in range(60)] + [row(90, "&% $$ XQ " * 30)], SCHEMA)
    trusted = spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    judged = perplexity.judge_by_perplexity(docs, trusted, least_documents=5).collect()
    assert [r["doc"]["doc_id"] for r in judged if not r.kept] == [90]
    pairs = perplexity.count_pairs(docs.select("text", F.lit(0).cast("long").alias("hash"))).cache()
    weights, unknown = perplexity.model_weights(pairs)
    weights = {r.key: r for r in weights.collect()}
    words = {r.word for r in pairs.select("word").distinct().collect()}
    context = pairs.groupBy("previous").count().orderBy(F.desc("count")).first()["previous"]
    keys = perplexity.pair_keys(np.full(len(words), context), np.array(list(words)))
    gains = [weights[w].gain + (weights[int(k)].gain if int(k) in weights else 0) for w, k in zip(words, keys)]
    assert np.exp(unknown[1] + weights[context].left + np.array([0, *gains])).sum() == pytest.approx(1)
    assert len(perplexity.judge_by_perplexity(odd, labels.where("quality = 1")).collect()) == odd.count()


def test_perplexity_sees_the_order_of_words_in_any_script(spark):
    # Made-up Cyrillic words, each followed by one of three others; shuffled ones are the bad texts.
    words = [a + b for a in "бвгджзклмнпрст" for b in ("ано", "ели", "ору", "ыша", "юме")]

    def text(seed):
        rng, at, out = random.Random(seed), seed % len(words), []
        for _ in range(200):
            at = (at * 3 + rng.randrange(3)) % len(words)
            out.append(words[at])
        return out
    shuffled = [random.Random(i).sample(text(i), 200) for i in range(300, 310)]
    docs = spark.createDataFrame([row(i, " ".join(t), "ru") for i, t in enumerate([text(i) for i in range(300)] + shuffled)], SCHEMA)
    judged = perplexity.judge_by_perplexity(docs, spark.range(250).withColumnRenamed("id", "doc_id")).collect()
    assert {r["doc"]["doc_id"] for r in judged if not r.kept} == set(range(300, 310))


def test_perplexity_sums_stay_packed_however_many_shards_there_are(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "FREQUENT", 20)
    monkeypatch.setattr(perplexity, "SHARD_CHARS", 2000)
    docs = spark.range(100).select(F.col("id").alias("hash"), F.concat_ws(" ", F.transform(
        F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", i), F.lit(300))))).alias("text")).coalesce(2)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = perplexity.perplexities(docs, docs)
        assert len(found.collect()) == 100
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    node = found._jdf.queryExecution().executedPlan()
    while "FlatMapCoGroups" not in node.nodeName():
        node = node.children().head()
    # Each text has words in all of some 14 shards.
    assert 0 < node.metrics().apply("pythonNumRowsReceived").value() < 100


def test_perplexity_is_the_same_however_the_model_is_spread(spark, monkeypatch):
    docs = spark.createDataFrame([row(i, prose(i, 80)) for i in range(60)], SCHEMA).select("text", F.xxhash64("text").alias("hash"))

    def found():
        return {r.hash: (r.perplexity, r.repeated) for r in perplexity.perplexities(docs, docs.limit(40)).collect()}
    at_hand = found()
    monkeypatch.setattr(perplexity, "FREQUENT", 20)
    monkeypatch.setattr(perplexity, "COMMON_WORDS", 10)
    monkeypatch.setattr(perplexity, "SHARD_CHARS", 5000)
    joined = found()
    assert at_hand.keys() == joined.keys()
    for text, values in at_hand.items():
        assert joined[text] == pytest.approx(values)


def test_long_clean_documents_of_any_style_stay(spark):
    # Each made-up document prefers rare or frequent words to its own degree.
    def text(seed, words):
        rng = random.Random(seed)
        weights = [1 / (1 + i) ** (0.6 + 0.8 * (seed % 11) / 10) for i in range(len(VOCABULARY))]
        return " ".join(rng.choices(VOCABULARY, weights, k=words))
    docs = [row(i, text(i, 30 + i % 7 * 60)) for i in range(300)] + [row(300 + i, text(i, 40_000)) for i in range(11)]
    judged = perplexity.judge_by_perplexity(
        spark.createDataFrame(docs, SCHEMA), spark.range(300).withColumnRenamed("id", "doc_id")).collect()
    assert all(r.kept for r in judged if r["doc"]["doc_id"] >= 300)


def test_a_common_line_with_one_varying_word_is_spread_over_buckets(spark):
    line = VOCABULARY[:14]
    texts = [" ".join([prose(i, 30), *line[:7], f"value{i}", *line[7:], prose(-i, 30)]) for i in range(1, 900)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    common = passages.common_anchors(docs, len(texts))
    assert 10 <= len(common) <= 200
    batch = pa.record_batch({"id": pa.array(range(len(texts)), pa.int64()), "tag": pa.array([0] * len(texts), pa.int32()), "text": texts})

    def largest(known):
        """Windows of the fullest bucket, and of all."""
        sizes = Counter()
        for sent in passages._split_texts(13, 64, known)([batch]):
            for bucket, packed in zip(sent["bucket"].to_pylist(), sent["packed"].to_pylist()):
                if packed:
                    sizes[bucket] += int((passages._unpack(packed)[4] - 12).sum())
        return max(sizes.values()), sum(sizes.values())
    before, after = largest(common[:0]), largest(common)
    assert before[1] == after[1] and after[0] < 0.6 * before[0] and after[0] < 0.1 * after[1]


def test_lines_of_a_template_share_a_run_of_words(spark):
    # Of 11 words 3 may vary, here at any place behind the leading two.
    words, rng = [f"part{c}" for c in "abcdefghijk"], random.Random(1)
    places = [rng.sample(range(2, 11), 3) for _ in range(50)]
    lines = [[f"odd{j}" if j in varying else w for j, w in enumerate(words)] for varying in places]
    rows = [(0, i, x) for i, x in enumerate([words, *lines, ["one"], ["one", "two"]])]
    runs = {i: set() for _, i, _ in rows}
    for r in templates._runs(spark.createDataFrame(rows, "leaf long, line long, words array<string>"), 0.7).collect():
        runs[r.line].add(r.run)
    assert [len(runs[i]) for i in (0, 51, 52)] == [4, 1, 1]
    assert all(runs[0] & runs[i + 1] for i in range(50))
