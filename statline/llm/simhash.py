"""Near-duplicate documents by SimHash and multi-index hashing.

Two fingerprints that differ in at most ``max_bits`` bits agree, up to a few
bits, in one of several segments. Each segment has a table from its value to
the fingerprints that hold it. A search enumerates the small Hamming ball
around its own value in each segment, fetches the table's matches and compares
whole fingerprints.

Copies share a fingerprint and are searched once. Edited copies of one text can
fill a table entry with very many fingerprints of which all pairs would match,
while their component needs only enough links to hold together. So the search
runs twice: first against a few pivots of every entry, then, for the
fingerprints which that has not joined to the entry's first pivot, against all.
"""

from __future__ import annotations

import pandas as pd
import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from statline.llm.components import connected_components
from statline.session import stage_table

BITS = 64
HASHES_AT_ONCE = 50_000


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text: a bit is set where over half its shingles' hashes set it.

    A-Z are lowered; shingles are joined by single spaces and hashed by XXH64 with
    seed 42. A shorter text is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        digests = b"".join([xxhash.xxh64_digest(b" ".join(words[i:i + shingle_words]), 42)
                            for i in range(at, min(n, at + HASHES_AT_ONCE))])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, BITS // 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a signed long."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return hashed(text)


def _segments(max_bits: int, count: int) -> list[tuple[int, int, int]]:
    """(first bit, width, ball radius) per segment.

    With ``max_bits = count * r + rest`` differing bits, either one of the first
    ``rest + 1`` segments differs in at most r bits or a later one in at most r - 1.
    """
    radius, rest = divmod(max_bits, count)
    out, first = [], 0
    for i in range(count):
        width = (BITS - first) // (count - i)
        out.append((first, width, radius if i <= rest else radius - 1))
        first += width
    return [s for s in out if s[2] >= 0]


def _key(fp: Column, i: int, first: int, width: int) -> Column:
    """Segment i's value, tagged with the segment."""
    return F.shiftrightunsigned(fp, first).bitwiseAND((1 << width) - 1).bitwiseOR(F.lit(i << 40))


def _ball(width: int, radius: int) -> list[int]:
    masks = {0}
    for _ in range(radius):
        masks |= {m ^ (1 << b) for m in masks for b in range(width)}
    return sorted(masks)


def linked_fingerprints(fps: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` bits of each other.

    ``fps`` has distinct longs ``fp`` and the number of documents ``copies``. Not
    every close pair is returned, but the links connect whatever such pairs connect.
    """
    parts = _segments(max_bits, segments)
    entry_keys = F.array(*[_key(F.col("fp"), i, f, w) for i, (f, w, _) in enumerate(parts)])
    probe_keys = F.array(*[_key(F.col("fp"), i, f, w).bitwiseXOR(F.lit(m))
                           for i, (f, w, r) in enumerate(parts) for m in _ball(w, r)])
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits

    entries = fps.select("fp", "copies", F.explode(entry_keys).alias("key"))
    pivots = stage_table(entries.groupBy("key").agg(
        F.max_by("fp", F.struct("copies", "fp")).alias("p0"), F.min("fp").alias("p1"), F.max("fp").alias("p2")), "pivots")
    # The planner takes these for as few as the fingerprints; they must not be broadcast.
    probes = fps.select("fp", F.explode(probe_keys).alias("key")).hint("merge")
    stars = (
        probes.join(pivots, "key").where(near("fp", "p0") | near("fp", "p1") | near("fp", "p2"))
        .select("fp", F.explode(F.array("p0", "p1", "p2")).alias("pivot"))
        .where(near("fp", "pivot") & (F.col("fp") != F.col("pivot")))
        .select(F.col("fp").alias("a"), F.col("pivot").alias("b")))
    stars = stage_table(stars.distinct(), "stars")

    # Entries of one or two fingerprints consist of pivots only and are done.
    roots = stage_table(connected_components(stars), "star-roots")
    rooted = lambda df, fp, root: df.join(
        roots.select(F.col("node").alias("n"), F.col("root").alias(root)), F.col(fp) == F.col("n"), "left") \
        .drop("n").withColumn(root, F.coalesce(root, fp))
    crowded = entries.join(pivots.where("p1 <> p2"), "key").where("fp <> p0 AND fp <> p1 AND fp <> p2") \
        .select("key", "p0", F.col("fp").alias("member"))
    crowded = stage_table(rooted(rooted(crowded, "member", "member_root"), "p0", "main_root"), "crowded")
    mains = crowded.groupBy("key").agg(F.first("main_root").alias("main_root"))
    searching = stage_table(rooted(probes.join(mains, "key"), "fp", "root"), "searching").hint("merge")
    every = crowded.select("key", "member", "member_root")
    apart = crowded.where("member_root <> main_root").select("key", "member", "member_root")
    found = (searching.where("root <> main_root").join(every, "key")
             .where((F.col("root") != F.col("member_root")) & near("fp", "member")).select("fp", "member")
             .union(searching.where("root = main_root").join(apart, "key")
                    .where((F.col("root") != F.col("member_root")) & near("fp", "member")).select("fp", "member")))
    return stars.union(found)


def _rooted_fingerprints(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Distinct fingerprints with their group's ``root`` and the ``first`` of their documents."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    fps = stage_table(prints.groupBy("fp").agg(first.alias("first"), F.count("*").alias("copies")), "distinct-fingerprints")
    roots = stage_table(connected_components(linked_fingerprints(fps.select("fp", "copies"), max_bits, segments)), "fingerprint-roots")
    return fps.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))


def _fingerprinted(docs: DataFrame, shingle_words: int) -> DataFrame:
    return stage_table(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(F.col("text"), shingle_words).alias("fp")), "fingerprints")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id it is linked to, directly or not.

    Takes (doc_id, text) and returns doc_id, fingerprint (16 hexadecimal digits) and
    component_id. Null, empty and blank texts have fingerprint 0 and are linked to one
    another. Rows repeated in full stay. Null ids never name a component unless it has
    no other id. An empty table gives an empty result.
    """
    prints = _fingerprinted(docs, shingle_words)
    rooted = _rooted_fingerprints(prints, max_bits, segments)
    named = rooted.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    groups = stage_table(rooted.join(named, "root").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest doc_id stays.

    Returns the columns of ``docs``. Groups are those of ``near_duplicate_groups``. Null ids
    come last. Different texts under one id, or without an id, are different documents: a
    group that has several under its smallest id keeps one of them. Of rows repeated in full
    one stays, as does one of all texts without words. An empty table gives an empty result.
    """
    rooted = _rooted_fingerprints(_fingerprinted(docs, shingle_words), max_bits, segments)
    first = stage_table(rooted.groupBy("root").agg(F.min("first").alias("first"))
                        .select(F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash")), "first-documents")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    return rows.join(first, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_hash")), "left_semi") \
        .dropDuplicates(["id", "hash"]).select("doc.*")
