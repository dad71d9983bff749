"""Recurring lines by template: headers, licences and notices that differ only in variable fields.

Lines go through a parse tree of fixed depth: the number of their words, then their first LEADING words, with
words that hold a digit taken as fields. The words after those fall into four quarters, and a line's templates
leave one or two quarters open, so that lines agree on a template wherever one or two of their fields vary. A template depends on its line alone. Other lines can only add documents to those that share it, so a
growing corpus never brings back what was dropped from a smaller one.

Everything is built-in column functions. Texts are read once to hash their lines, and once more to drop lines;
what lies between works on hashes.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushlens.llm.storage import stored

#: White space within a line, besides the space itself.
RARE_SPACES = "\t\x0b\x0c\r"
FIELD = "<*>"
LEADING = 3
QUARTERS = 4
#: Lines with so many words after the leading ones may have a quarter open, and with twice as many, two.
OPEN_FROM = 4
#: Documents that a template must occur in to be dropped.
MIN_DOCUMENTS = 10
#: Lines of so many words do not recur by chance: two documents that are no copies of each other are enough.
LONG = 20
#: A document is a copy where so many percent of it, recurring lines of other origin aside, lie in one other document.
COPY_PERCENT = 80


def words_of(line: Column) -> Column:
    """The line's words; splitting at a plain space spares most lines a regular expression."""
    spaced = F.when(line.rlike(f"[{RARE_SPACES}]"), F.translate(line, RARE_SPACES, " " * len(RARE_SPACES))).otherwise(line)
    return F.array_remove(F.split(spaced, " "), "")


def document() -> Column:
    return F.xxhash64("doc_id", F.xxhash64("text"))


def quarter(words: Column, k: int) -> Column:
    """A hash of the words in one quarter of those after the leading ones."""
    rest = F.greatest(F.size(words) - LEADING, F.lit(0))
    start, end = (F.floor(i * rest / QUARTERS).cast("int") for i in (k, k + 1))
    return F.xxhash64(F.slice(words, start + (LEADING + 1), end - start))


def templates(leaf: Column, quarters: Column, rest: Column) -> Column:
    """The hashes of a line's templates: its leaf with all quarters, or with one or two left open."""
    def fixed(*kept: int) -> Column:
        return F.xxhash64(leaf, F.lit(str(kept)), *[quarters[k] for k in kept])

    def leaving(n: int) -> Column:
        return F.array(*[fixed(*kept) for kept in combinations(range(QUARTERS), QUARTERS - n)])

    return F.when(rest < OPEN_FROM, leaving(0)).when(rest < 2 * OPEN_FROM, leaving(1)).otherwise(leaving(2))


def parsed_lines(docs: DataFrame) -> DataFrame:
    """`document`, `place`, `length`, `long`, `leaf` and `templates` of every line with a word.

    Lines in which fields outnumber the other words have no templates, so that tables of figures never count as equal.
    """
    lines = docs.select(document().alias("document"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    masked = F.transform("words", lambda w: F.when(w.rlike("[0-9]"), FIELD).otherwise(w))
    words = lines.withColumn("words", words_of(F.col("line"))).where(F.size("words") > 0).withColumn(
        "words", F.when(F.col("line").rlike("[0-9]"), masked).otherwise(F.col("words")))
    size = F.size("words")
    later = F.slice("words", LEADING + 1, F.greatest(size - LEADING, F.lit(0)))
    sound = F.lit(True)
    for part in (F.col("words"), later):
        sound = sound & (2 * F.size(F.array_remove(part, FIELD)) >= F.size(part))
    hashed = words.select("document", "place", F.length("line").alias("length"), (size >= LONG).alias("long"), (size - LEADING).alias("rest"),
                          F.when(sound, F.xxhash64(size, F.slice("words", 1, LEADING))).alias("leaf"), F.array(*[quarter(F.col("words"), k) for k in range(QUARTERS)]).alias("quarters"))
    return hashed.select("document", "place", "length", "long", "leaf", F.when(
        F.col("leaf").isNotNull(), templates(F.col("leaf"), F.col("quarters"), F.col("rest"))).alias("templates"))


def shared(lines: DataFrame, column: str) -> DataFrame:
    """The column's values found in several documents, with the `first` and the `last` of these by hash."""
    ends = lines.groupBy(column).agg(F.min("document").alias("first"), F.max("document").alias("last"))
    return ends.where("first < last")


def copies(lines: DataFrame, recurring: DataFrame) -> DataFrame:
    """The documents that are copies of another one but for some lines.

    Copies of one text share nearly all lines with the first and with the last of them, whatever their number, so each
    line is held against these two alone.
    """
    lengths = lines.groupBy("document").agg(F.sum("length").alias("length"))
    held = recurring.groupBy("document", "place").agg(F.max("length").alias("length"), F.array_distinct(F.flatten(
        F.collect_set(F.array("first", "last")))).alias("others"))
    held_in_all = held.groupBy("document").agg(F.sum("length").alias("held"))
    common = held.select("document", "length", F.explode("others").alias("other")).where("other != document").groupBy(
        "document", "other").agg(F.sum("length").alias("common"))
    pairs = common.join(lengths, "document").join(held_in_all, "document").where(
        100 * F.col("common") >= COPY_PERCENT * (F.col("length") - F.col("held") + F.col("common")))
    other = lengths.select(F.col("document").alias("other"), F.col("length").alias("other_length"))
    return pairs.join(other, "other").where(2 * F.col("common") > F.col("other_length")).select("document").distinct()


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """`document` and `places` of the lines with a template that `min_documents` documents share.

    Long lines count from two documents on. Copies neither count nor lose lines.
    """
    lines = stored(parsed_lines(docs), "lines")
    known = lines.where(F.col("leaf").isNotNull())
    each = known.join(shared(known, "leaf").select("leaf"), "leaf", "left_semi").select(
        "document", "place", "length", "long", F.explode("templates").alias("template"))
    recurring = stored(each.join(shared(each, "template"), "template"), "shared-lines")
    own = recurring.join(copies(lines, recurring), "document", "left_anti")
    counts = own.groupBy("template", "long").agg(F.count_distinct("document").alias("documents"))
    dropped = counts.where((F.col("documents") >= min_documents) | F.col("long") & (F.col("documents") > 1)).select("template")
    return own.join(dropped, "template", "left_semi").groupBy("document").agg(F.collect_set("place").alias("places"))


def without_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents, in their columns, without the lines whose template recurs.

    A document whose lines all recur, or that is a copy of another but for some lines, stays whole, for
    document-level deduplication to judge: else the text would be lost from all copies. Repeated rows count as one
    document and stay repeated. A null text stays null, and an empty or blank one as it is. An empty table gives none.
    """
    places = recurring_lines(docs, min_documents)
    rows = docs.select(F.struct(*docs.columns).alias("row"), document().alias("document")).join(places, "document", "left")
    shorter = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("places", i)), "\n")
    rows = rows.withColumn("shorter", F.when(F.col("places").isNotNull(), shorter))
    text = F.when(F.col("shorter").rlike(r"[^\x20\x09-\x0D]"), F.col("shorter")).otherwise(F.col("row.text"))
    return rows.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
