"""I-Match fingerprints: texts that use the same informative terms get equal hashes.

Only terms of middling document frequency count: very rare ones change with every
edit, very common ones are in every text.  A text's distinct lexicon terms are
sorted and hashed, once for each of several random subsets of the lexicon, so that
an edit changes only the hashes whose subset it touches.  Every term is in one subset.  All steps are DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import documents, parts_for

# Shares of all documents that have a lexicon term.  A text with n distinct terms adds n / (share * documents)
# terms at most, so the lexicon has no more than 50 times the mean number of distinct terms.
RARE, COMMON = 0.02, 0.5
SUBSETS = 32
SPACES = r"[\x20\x09-\x0D]+"


def lexicon(docs: DataFrame, rare: float = RARE, common: float = COMMON) -> list[str]:
    """The terms that between ``rare`` and ``common`` of all documents have."""
    terms = docs.select(F.explode(F.array_distinct(F.split("text", SPACES))).alias("term"))
    total = docs.count()
    counted = terms.groupBy("term").agg(F.count("*").alias("n"))
    chosen = counted.filter((F.col("n") >= rare * total) & (F.col("n") <= common * total) & (F.col("term") != ""))
    return sorted(row["term"] for row in chosen.select("term").collect())


def subset_hashes(text: str, terms: list[str], subsets: int = SUBSETS) -> Column:
    """One hash per lexicon subset, null where the text has none of its terms.

    A text without any lexicon term gets the hash of all its terms everywhere, so
    that it equals only texts with the same terms.
    """
    known = F.split(F.lit("\n".join(terms)), "\n")

    def of_subset(found: Column, k: Column) -> Column:
        own = F.filter(found, lambda h: F.pmod(F.shiftrightunsigned(h, 20), F.lit(subsets)) == k)
        return _with(own, lambda own: F.when(F.size(own) > 0, F.xxhash64(own, k)))

    def of_words(words: Column) -> Column:
        found = F.transform(F.array_sort(F.array_intersect(words, known)), lambda term: F.xxhash64(term))
        numbers = F.sequence(F.lit(0).cast("long"), F.lit(subsets - 1).cast("long"))
        hashes = _with(found, lambda found: F.transform(numbers, lambda k: of_subset(found, k)))
        whole = F.array_repeat(F.xxhash64(F.array_sort(F.array_distinct(words))), subsets)
        return _with(hashes, lambda hashes: F.when(F.exists(hashes, lambda h: h.isNotNull()), hashes).otherwise(whole))

    return _with(F.split(F.coalesce(F.col(text), F.lit("")), SPACES), of_words)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def likeness(a: str, b: str) -> Column:
    """The share of equal hashes among the subsets of which either text has terms."""
    pairs = F.zip_with(a, b, lambda x, y: F.when(x.eqNullSafe(y) & x.isNotNull(), 1).when(x.isNotNull() | y.isNotNull(), 0))
    told = F.filter(pairs, lambda same: same.isNotNull())
    return F.aggregate(told, F.lit(0.0), lambda total, same: total + same) / F.size(told)


def fingerprint_text(hashes: str) -> Column:
    """The hashes as one string, with ``-`` for a subset without terms."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.lower(F.hex(h)), F.lit("-"))), " ")


def with_next(docs: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """Add ``next_<column>``: the values of the next row by ``doc_id``, the first row's after the last.

    Rows are dealt into ranges of ids, and each range finds its neighbours alone; only
    the first row of every range is looked up from the range before.
    """
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    place = F.width_bucket("doc_id", F.lit(float(low or 0)), F.lit(float(high or 0) + 1), F.lit(parts_for(rows)))
    dealt = docs.withColumn("range", F.coalesce(place, F.lit(0)))
    order = Window.partitionBy("range").orderBy(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    values = F.struct(*columns)
    inside = dealt.withColumn("next", F.lead(values).over(order))

    by_range = Window.orderBy("range")
    firsts = (
        dealt.withColumn("number", F.row_number().over(order)).filter("number = 1").select("range", values.alias("first"))
    )
    following = firsts.select(
        F.col("range"),
        F.coalesce(F.lead("first").over(by_range), F.first("first").over(by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("first"),
    )
    joined = inside.join(following, "range").withColumn("next", F.coalesce("next", "first"))
    return joined.select(*docs.columns, *[F.col("next")[c].alias(f"next_{c}") for c in columns])


def run_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, of an edited form of each, and how alike they and the next document are.

    The edit replaces the last quarter of a text by the beginning of the next document.
    """
    docs = documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    terms = lexicon(docs)
    n = F.col("n_chars")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    return (
        with_next(docs.withColumn("hashes", subset_hashes("text", terms)), ["text", "hashes"], docs.count())
        .withColumn("n_chars", F.length("text"))
        .withColumn("edited", edited)
        .withColumn("edited_hashes", subset_hashes("edited", terms))
        .select(
            "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint_text("hashes").alias("fingerprint"), fingerprint_text("edited_hashes").alias("edited_fingerprint"),
            likeness("hashes", "edited_hashes").alias("near_edited"), likeness("hashes", "next_hashes").alias("near_next"),
        )
    )
