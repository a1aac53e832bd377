"""Document fingerprints: a Merkle tree over paragraphs and sections.

A text's sections are separated by blank lines and consist of lines, its
paragraphs. Paragraphs are cut into pieces of ``PIECE`` characters, whose hashes
make the paragraph's hash; these make the section's, and these the root. The
fingerprint is the root followed by a short code of every piece, in the tree's
shape::

    root/code code,code;code        (" " between pieces, "," paragraphs, ";" sections)

Equal roots mean equal texts. Where roots differ, the branches whose codes differ
show where the texts do.

Edge cases: a missing text counts as empty; two empty texts are alike (1.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.session import written

PIECE = 32
CODE_DIGITS = 6
ROWS_IN_RANGE = 2_000
MOST_RANGES = 4_096


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text."""
    def pieces(paragraph: Column) -> Column:
        cut = F.regexp_extract_all(paragraph, F.lit(rf"(?s).{{1,{PIECE}}}"), F.lit(0))
        return F.array_join(F.transform(cut, lambda p: F.lpad(F.hex(F.xxhash64(p)), 16, "0")), " ")

    sections = F.split(F.coalesce(text, F.lit("")), "\n\n", -1)
    tree = F.transform(sections, lambda s: F.transform(F.split(s, "\n", -1), pieces))

    def digest(parts: Column) -> Column:
        return F.sha2(F.array_join(parts, ",").cast("binary"), 256)

    def listed(t: Column) -> Column:
        root = digest(F.transform(t, lambda s: digest(F.transform(s, lambda p: F.sha2(p.cast("binary"), 256)))))
        shape = F.array_join(F.transform(t, lambda s: F.array_join(s, ",")), ";")
        short = rf"([0-9A-F]{{{CODE_DIGITS}}})[0-9A-F]{{{16 - CODE_DIGITS}}}"
        return F.concat(root, F.lit("/"), F.lower(F.regexp_replace(shape, short, "$1")))

    # As an array's only element the tree is built once for both of its uses.
    return F.transform(F.array(tree), listed)[0]


def likeness(a: Column, b: Column) -> Column:
    """Share of pieces that two fingerprints have in common, from 0 to 1."""
    def codes(value: Column) -> Column:
        return F.array_distinct(F.filter(F.split(F.substring(value, 66, 1 << 30), "[ ,;]", -1), lambda c: c != ""))

    mine, theirs = codes(a), codes(b)
    total = F.size(mine) + F.size(theirs)
    return F.when(a == b, 1.0).when(total == 0, 0.0).otherwise(
        F.size(F.array_intersect(mine, theirs)) * 2.0 / total)


def with_next(rows: DataFrame, order: str, tie: str) -> tuple[DataFrame, Window]:
    """Spread the rows over ranges of ``order`` and add to each range a copy of the
    first row of the next one (of the first range to the last), marked ``_copy``.

    Over the returned window, ``lead`` finds the next row of the whole table, and the
    last row is followed by the first. Equal keys are ordered by ``tie``.
    """
    n = min(MOST_RANGES, rows.count() // ROWS_IN_RANGE + 1)
    cuts = rows.agg(F.percentile_approx(order, [i / n for i in range(1, n)], 100 * n)).first()[0] if n > 1 else []
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<long>")
    ranged = rows.withColumn("_range", F.size(F.filter(bounds, lambda b: b < F.col(order))))
    firsts = ranged.groupBy("_range").agg(F.min(F.struct(order, tie)).alias("_first"))
    # At most MOST_RANGES rows.
    one = Window.orderBy("_range")
    last = F.max("_range").over(one.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = written(firsts.select("_range", "_first", F.coalesce(F.lag("_range").over(one), last).alias("_before")),
                     "ranges")
    copies = ranged.join(F.broadcast(firsts), "_range").filter(
        F.col(order).eqNullSafe(F.col(f"_first.{order}")) & F.col(tie).eqNullSafe(F.col(f"_first.{tie}")))
    copies = copies.withColumn("_range", F.col("_before")).select(*ranged.columns, F.lit(True).alias("_copy"))
    return (ranged.withColumn("_copy", F.lit(False)).unionByName(copies),
            Window.partitionBy("_range").orderBy("_copy", F.col(order).asc_nulls_first(), tie))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document (doc_id, text) and an edited version of it, whose last
    quarter is replaced with the beginning of the next document, and compare
    the document with both."""
    text = F.coalesce("text", F.lit(""))
    rows, following = with_next(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("_tie")),
                                "doc_id", "_tie")
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("_next"), F.lit(1), cut))
    marked = (rows.withColumn("_next", F.lead("text").over(following))
              .select("doc_id", "_tie", "_range", "_copy", n.cast("long").alias("n_chars"),
                      fingerprint(F.col("text")).alias("fingerprint"), edited.alias("_edited"))
              .withColumn("_following", F.lead("fingerprint").over(following)).filter("not _copy")
              .withColumn("edited_fingerprint", fingerprint(F.col("_edited"))))
    return marked.select(
        "doc_id", "n_chars", F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_following")).alias("near_next"))
