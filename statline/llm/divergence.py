"""Keep documents whose character and word use is close to that of their language.

Each text gives two histograms: characters by class and common words by word.
A language's reference is the mean histogram of its documents that pass the
plain checks (length and repetition). Documents farther from it than a limit, by
Jensen-Shannon distance, are rejected. Texts too short for a steady histogram
are judged by the plain checks alone.

Everything here is a DataFrame expression. One pass measures the texts; what it
writes is small, and references and verdicts are taken from that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from statline.llm.words import word_list
from statline.session import stage_table

SYMBOLS = "#*$%&|<>"

#: Characters by class. Letters outside these count as lower case, being most of any text.
CLASSES = {
    "upper": r"[^\p{Lu}]+",
    "digit": r"[^\p{Nd}]+",
    "symbol": r"[^#*$%&|<>]+",
    "stop": r"[^.,;:!?]+",
    "other": r"[\p{L}\p{Nd}#*$%&|<>.,;:!?\s]+",
}
PLAIN = r"[\p{Ll} ]+"

#: The most frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it was with "
    "der die und den von zu das mit ist nicht "
    "le la les des et un une que pour dans "
    "de el en los las se por con para no").split()

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _windows(hashes: Column) -> Column:
    """A hash for every run of eight words."""
    starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in windows that the text holds twice or more.

    Most texts repeat nothing, which comparing sizes settles. Otherwise windows are
    sorted by hash, those equal to a neighbour keep their place, and overlapping
    places are counted once.
    """
    df = df.withColumn("windows", _windows(F.col("hashes")))
    df = df.withColumn("by_hash", F.when(
        F.size("windows") > F.size(F.array_distinct("windows")),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    equal = lambda x, other: F.coalesce(F.get("by_hash", other)["h"] == x["h"], F.lit(False))
    df = df.withColumn("places", F.sort_array(F.transform(F.filter(
        "by_hash", lambda x, i: equal(x, i - 1) | equal(x, i + 1)), lambda x: x["i"])))
    covered = F.transform("places", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get("places", j + 1) - p, F.lit(WINDOW))))
    return df.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """Per document: the plain counts and both histograms, as arrays of counts."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    df = docs.select("doc_id", "lang", text.alias("text")).withColumn("words", word_list(F.col("text")))
    df = df.withColumn("lines", lines) \
        .withColumn("common", F.filter("words", lambda w: w.isin(COMMON_WORDS + [w.title() for w in COMMON_WORDS]))) \
        .withColumn("common", F.split(F.lower(F.array_join("common", " ")), " ")) \
        .withColumn("marks", F.regexp_replace("text", PLAIN, "")) \
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    df = _with_repeat_words(df)
    kept = {name: F.length(F.regexp_replace("marks", others, "")) for name, others in CLASSES.items()}
    df = df.select(
        "doc_id", "lang", "n_repeat_words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.array(*kept.values()).alias("classes"),
        F.array(*[F.size("common") - F.size(F.array_remove("common", w)) for w in COMMON_WORDS]).alias("common"))
    total = lambda a: F.aggregate(a, F.lit(0), lambda x, y: x + y)
    return df.select(
        "doc_id", "lang", "n_words", "word_chars", F.get("classes", F.lit(list(CLASSES).index("symbol"))).cast("long").alias("n_symbols"),
        "n_dup_lines", "n_repeat_words",
        F.concat("classes", F.array(F.greatest(F.lit(0), F.col("word_chars").cast("int") - total("classes")))).alias("classes"),
        F.concat("common", F.array(F.greatest(F.lit(0), F.col("n_words").cast("int") - total("common")))).alias("common"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0), lambda x, y: x + y)
    return F.transform(counts, lambda n: F.when(total > 0, n / total).otherwise(0.0))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two distributions: 0 if equal, 1 if they share nothing."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(
        F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2), F.lit(0.0), lambda x, y: x + y)))


def language_references(measured: DataFrame, least_documents: int) -> DataFrame:
    """Mean shares per language, and over all documents under a null ``language``.

    A language with fewer documents than ``least_documents`` has none of its own.
    """
    sizes = {"classes": len(CLASSES) + 1, "common": len(COMMON_WORDS) + 1}
    means = [F.array(*[F.avg(F.get(c, F.lit(i))) for i in range(n)]).alias(f"{c}_reference") for c, n in sizes.items()]
    means.append(F.count("*").alias("documents"))
    shares = measured.select("lang", _shares(F.col("classes")).alias("classes"), _shares(F.col("common")).alias("common"))
    own = shares.where("lang IS NOT NULL").groupBy(F.col("lang").alias("language")).agg(*means)
    return own.where(F.col("documents") >= least_documents).union(
        shares.agg(*means).select(F.lit(None).cast("string").alias("language"), "*")).drop("documents")


def judge_by_divergence(docs: DataFrame, max_class_distance: float = 0.13, max_word_distance: float = 0.18,
                        steady_words: int = 40, least_documents: int = 30) -> DataFrame:
    """Counts, distances and the verdict for every document.

    Takes (doc_id, text, lang). Null texts count as empty and fail the length check.
    Documents of null or rare languages are compared with all documents. A histogram of
    few words strays by chance, so each limit is widened by one over the square root of
    the number of words. Distances are null where a text has fewer than ``steady_words`` words. Repeated rows are judged
    alike; an empty table gives an empty result.
    """
    measured = stage_table(measure(docs), "text-measures").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    references = stage_table(language_references(
        measured.where(~F.col("base_failed") & (F.col("n_words") >= steady_words)), least_documents), "references")
    general = references.where("language IS NULL").select(
        F.col("classes_reference").alias("classes_general"), F.col("common_reference").alias("common_general"))
    compared = measured.join(references.where("language IS NOT NULL"), F.col("lang") == F.col("language"), "left").join(general)
    steady = F.col("n_words") >= steady_words
    slack = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))
    distance = lambda c: F.when(steady, jensen_shannon(
        _shares(F.col(c)), F.coalesce(f"{c}_reference", f"{c}_general")))
    return compared.withColumn("class_distance", distance("classes")).withColumn("word_distance", distance("common")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("class_distance") <= max_class_distance + slack, F.lit(True))
         & F.coalesce(F.col("word_distance") <= max_word_distance + slack, F.lit(True))).alias("kept"),
        "class_distance", "word_distance")
