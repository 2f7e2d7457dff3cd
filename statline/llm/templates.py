"""Drop lines that repeat across documents, also when parts of them vary.

Lines are parsed like log messages by a tree of fixed depth: the number of
words, then the leading words, lead to a leaf. Words with digits are variable
from the start. Within a leaf, a word that few documents hold at its position is
a variable field; the rest is the line's template. In a large corpus the values of a
field are frequent too, so words much rarer than most of their line are also tried as
fields; that counts if the other words mostly occur together. Templates found in many
documents are boilerplate: their lines go, except the very first one, so that no
text is lost from the corpus as a whole. Long lines go from the second document on if
they are equal word for word.

Everything here is a DataFrame expression. Lines travel as hashes. Each is cut into
one run of words more than it may have variable fields, so one run at least holds none
and is the same in all lines of the template. Only lines with a run that recurs travel
as words, which leaves out nearly all prose however large the leaves grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from statline.llm.joins import broadcast_if_small
from statline.llm.words import SPACES
from statline.session import stage_table

FIELD = "<*>"
#: A word is tried as a field if it is rarer than this share of what most words of its line have.
RARER = 0.5
#: The words of such a template must occur together in this share of the documents of its rarest one,
TOGETHER = 0.2
#: and besides the leading words there must be so many.
LEAST_OTHERS = 3
#: A line this long is boilerplate from the second document on; characters count where it has no blanks.
LONG_WORDS = 20
LONG_CHARS = 40
WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*"


def _masked(line: Column) -> Column:
    """The line without outer blanks, words with digits as fields."""
    line = F.btrim(line, F.lit(SPACES))
    return F.when(F.rlike(line, F.lit(r"\d")), F.regexp_replace(line, WITH_DIGIT, FIELD)).otherwise(line)


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with (doc, id, at, line): whose, where, and what."""
    return docs.select(_row_key().alias("doc"), F.col("doc_id").alias("id"), F.posexplode(F.split("text", "\n")).alias("at", "line"))


def _leaves(docs: DataFrame, leading: int, min_words: int) -> DataFrame:
    """Lines by the hash of their leaf in the tree and of their words; ``exact`` is a hash of long lines as they are."""
    n = F.size("words")
    long = (n >= LONG_WORDS) | ((n == 1) & (F.length("masked") >= LONG_CHARS))
    # Filters aren't pushed below a generator, where they would mask each line anew.
    lines = _lines(docs).select("doc", "id", "at", "line", F.explode(F.array(_masked(F.col("line")))).alias("masked"))
    return lines.select("*", F.explode(F.array(F.split("masked", " "))).alias("words")) \
        .where((n >= min_words) | F.rlike("masked", F.lit(r"\p{L}"))) \
        .select("doc", "id", "at", F.when(long, F.xxhash64(F.btrim("line", F.lit(SPACES)))).alias("exact"),
                F.xxhash64(n, F.slice("words", 1, leading)).alias("leaf"), F.xxhash64("masked").alias("line"), "words")


def _runs(lines: DataFrame, min_fixed: float) -> DataFrame:
    """(leaf, line, words, run): hashes of the runs of words that lines are cut into, with their leaf and place."""
    counted = lines.select("leaf", "line", "words", F.size("words").cast("long").alias("n")) \
        .withColumn("runs", F.col("n") - F.ceil(F.col("n") * F.lit(min_fixed)) + 1)
    return counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("runs") - 1)).alias("i")).select(
        "leaf", "line", "words", F.xxhash64("leaf", "i", F.expr(
            "slice(words, int(i * n div runs) + 1, int((i + 1) * n div runs - i * n div runs))")).alias("run"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _earliest() -> Column:
    """The first place by document id, null last, and line number."""
    return F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "at"))


def recurring_lines(docs: DataFrame, min_documents: int, min_words: int, leading: int, min_fixed: float) -> tuple[DataFrame, DataFrame]:
    """All lines (doc, id, at, exact, leaf, line), and those of recurring templates with their ``first`` place."""
    lines = _leaves(docs, leading, min_words)
    runs = _runs(lines, min_fixed)
    recurring = stage_table(runs.groupBy("run").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("run"), "recurring-runs")
    alike = stage_table(runs.join(broadcast_if_small(recurring), "run", "left_semi")
                        .select("leaf", "line", "words").dropDuplicates(["leaf", "line"]), "alike-lines")
    lines = stage_table(lines.drop("words"), "lines")
    distinct = stage_table(
        lines.groupBy("leaf", "line", "doc").agg(_earliest().alias("first"))
        .groupBy("leaf", "line").agg(F.count("*").alias("docs"), F.min("first").alias("first")),
        "distinct-lines")
    leaves = distinct.groupBy("leaf").agg(F.sum("docs").alias("total"), F.count("*").alias("kinds")) \
        .where(F.col("total") >= min_documents)
    shared = stage_table(distinct.join(leaves, "leaf"), "shared-leaves")
    alone = shared.where("kinds = 1").select("leaf", "line", "first")

    words = stage_table(
        shared.where("kinds > 1").join(alike, ["leaf", "line"])
        .select("leaf", "line", "docs", "first", F.posexplode("words").alias("place", "word"))
        .withColumn("word", F.xxhash64("word")), "leaf-words")
    fixed = words.groupBy("leaf", "place", "word").agg(F.sum("docs").alias("d")).where(F.col("d") >= min_documents)
    found = words.join(fixed, ["leaf", "place", "word"], "left").groupBy("leaf", "line").agg(
        F.first("docs").alias("docs"), F.first("first").alias("first"), F.count("*").alias("n"),
        F.sort_array(F.collect_list(F.when(F.col("d").isNotNull(), F.struct("place", "word", "d")))).alias("fixed"))
    most = F.ceil(min_fixed * F.col("n")).cast("int")
    usual = F.get(F.sort_array(F.transform("fixed", lambda w: w["d"]), asc=False), most - 1)
    # Behind a generator it is found once a line; as a plain column it would be put into the filter and sorted anew for each word.
    found = found.where(F.size("fixed") >= most).select("*", F.explode(F.array(usual)).alias("usual")) \
        .withColumn("frequent", F.filter("fixed", lambda w: w["d"] >= RARER * F.col("usual")))
    template = lambda c: F.xxhash64(F.transform(c, lambda w: F.struct(w["place"], w["word"])))
    rarest = F.array_min(F.transform("frequent", lambda w: w["d"]))
    same = F.size("fixed") == F.size("frequent")
    strict = F.struct(template("fixed").alias("template"), F.lit(True).alias("strict"), F.when(same, rarest).alias("rarest"))
    loose = F.struct(template("frequent").alias("template"), F.lit(False).alias("strict"), rarest.alias("rarest"))
    both = F.when(same | (F.size("frequent") < leading + LEAST_OTHERS), F.array(strict)).otherwise(F.array(strict, loose))
    templates = stage_table(found.select("leaf", "line", "docs", "first", F.inline(both)), "templates")
    common = templates.groupBy("leaf", "template").agg(
        F.sum("docs").alias("d"), F.min("first").alias("first_of_all"), F.max("rarest").alias("r"),
        F.sum(F.when(F.col("strict"), F.col("docs"))).alias("strict_d"), F.min(F.when(F.col("strict"), F.col("first"))).alias("first_strict")) \
        .withColumn("all", (F.col("d") >= min_documents) & F.coalesce(F.col("d") >= TOGETHER * F.col("r"), F.lit(False))) \
        .where(F.col("all") | (F.col("strict_d") >= min_documents)) \
        .select("leaf", "template", "all", F.when(F.col("all"), F.col("first_of_all")).otherwise(F.col("first_strict")).alias("first"))
    varied = templates.drop("first").join(common, ["leaf", "template"]).where("strict OR all") \
        .groupBy("leaf", "line").agg(F.min("first").alias("first"))
    return lines, alone.union(varied)


def drop_recurring_lines(docs: DataFrame, min_documents: int = 5, min_words: int = 3, leading: int = 2,
                         min_fixed: float = 0.7) -> DataFrame:
    """The documents without lines whose template at least ``min_documents`` of them hold.

    Returns the columns of ``docs`` (``n_chars`` follows the text) as struct ``doc``, with
    ``n_lines`` and ``n_dropped``. Every document stays, possibly with an empty text. Long lines
    go if two documents hold them word for word. Lines of fewer than ``min_words`` words
    count only if they hold a letter. The first line of each
    template, by doc_id (null last) and position, stays too. Null texts stay null. Rows
    repeated in full are one document and treated alike; an empty table gives an empty result.
    """
    lines, recurring = recurring_lines(docs, min_documents, min_words, leading, min_fixed)
    recurring = stage_table(recurring, "recurring-lines")
    long = lines.where("exact IS NOT NULL")
    repeated = long.groupBy("exact").agg(_earliest().alias("first"), F.min("doc").alias("least"), F.max("doc").alias("most")) \
        .where("least <> most").select("exact", "first")
    later = ~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("at") == F.col("first.at")))
    dropped = (
        lines.join(recurring, ["leaf", "line"]).where(later).select("doc", "at")
        .union(long.join(repeated, "exact").where(later).select("doc", "at"))
        .groupBy("doc").agg(F.collect_set("at").alias("dropped")))
    # Texts are by far the largest rows here. They stay where they are as long as the line numbers can go to them.
    dropped = broadcast_if_small(stage_table(dropped, "dropped-lines").withColumnRenamed("doc", "key"), F.size("dropped"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _row_key().alias("key")).join(dropped, "key", "left")
    kept = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(F.array_join(
        F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("dropped", i)), "\n"))
    rows = rows.select("doc", kept.alias("text"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
    given = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(
        F.struct(*[given.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]).alias("doc"),
        F.coalesce(F.size(F.split("doc.text", "\n")), F.lit(0)).cast("long").alias("n_lines"), "n_dropped")
