"""Removal of repeated and nearly repeated lines.

Lines are compared as sets of ``SHINGLE``-character shingles. As a signature, each
line keeps the ``LEAST`` smallest hashes of longer shingles that start at its words.
Every two of them make a band, so two lines meet in a bucket if they share any two.
Candidates are confirmed by the exact Jaccard similarity of their full sets, links
are joined to components by distributed union-find, and the first line of each
component stays.

The first member of a bucket leads it. A line meets the leaders of its buckets and,
where it is not linked with one, a few other lines under that leader. What is then not
yet in one component meets all other lines there, in blocks of bounded size. A parity
map of each set rules out most pairs without their texts, and never a link. Everything
runs as DataFrame operations.

Edge cases: blank lines always stay; a missing text has no lines; equal lines, also
those of repeated rows, are one component however short they are; an empty table
gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.session import written

SHINGLE = 5
THRESHOLD = 0.8
LEAST = 4
# Characters in a signature's shingles; lines up to SHORT characters also have
# bands of shorter ones, of which an edit touches fewer.
LONG_SHINGLE, SHORT_SHINGLE, SHORT = 12, 7, 120
LINES_IN_BLOCK = 5_000
# About so many lines under a leader are met before all others. They only save work.
MET_FIRST = 8
MAPS = [f"map{i}" for i in range(16)]
# A key with so large a share of the rows is joined by broadcast; there are at most 1,000.
HOT_SHARE = 0.001


def _bind(value: Column, use) -> Column:
    """use(value), with value computed once."""
    return F.transform(F.array(value), use)[0]


def _bands(line: Column, length: int) -> Column:
    # From the start of each word on, and every 16 characters in longer ones, such as
    # text without spaces.
    starts = F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{{length}}}))(?:\S{{1,16}}+|.)\s*+"), F.lit(1))

    def pairs(least: Column) -> Column:
        return F.array_compact(F.array(*[
            F.when(F.size(least) > j, F.xxhash64(F.get(least, F.lit(i)), F.get(least, F.lit(j))))
            for i, j in combinations(range(LEAST), 2)]))

    hashes = F.transform(starts, lambda s: F.xxhash64(s))
    return _bind(F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST), pairs)


def band_keys(line: Column) -> Column:
    """The buckets of a line."""
    return F.when(F.length(line) > SHORT, _bands(line, LONG_SHINGLE)).otherwise(
        F.concat(_bands(line, LONG_SHINGLE), _bands(line, SHORT_SHINGLE)))


def character_set(line: Column) -> Column:
    """Hashes of the distinct character shingles; a shorter line is one shingle."""
    cut = F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{{SHINGLE}}}))"), F.lit(1))
    return F.array_distinct(F.transform(F.when(F.length(line) < SHINGLE, F.array(line)).otherwise(cut),
                                        lambda s: F.xxhash64(s)))


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lines' character sets."""
    def jaccard(sets: Column) -> Column:
        total = F.size(sets["a"]) + F.size(sets["b"])
        return _bind(F.size(F.array_intersect(sets["a"], sets["b"])), lambda common: common / (total - common))
    return _bind(F.struct(character_set(a).alias("a"), character_set(b).alias("b")), jaccard)


def _lines(docs: DataFrame) -> DataFrame:
    """row, doc_id, place, line and its id; blank lines have no id."""
    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .select("row", "doc_id", F.posexplode_outer(F.split("text", "\n", -1)).alias("place", "line"))
            .withColumn("id", F.when(F.col("line").rlike(r"\S"), F.xxhash64("line"))))


def parity_maps(line: Column) -> Column:
    """The number of a line's shingles, and 16 maps of 64 bits that tell of how many
    shingles, odd or even, each bit stands for. A bit that differs between two lines
    stands for at least one shingle that only one of them has."""
    def flip(bits: Column, h: Column) -> Column:
        place = F.shiftright(h, 4).bitwiseAND(F.lit(63)).cast("int")
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))

    def part(hashes: Column, mask: int, value: int) -> Column:
        return F.filter(hashes, lambda h: h.bitwiseAND(F.lit(mask)) == value)

    # The hashes are dealt by their last four bits, in two steps of two.
    def quarter(hashes: Column, i: int) -> Column:
        return _bind(part(hashes, 3, i), lambda some: F.struct(*[
            F.aggregate(part(some, 12, 4 * j), F.lit(0).cast("long"), flip).alias(f"map{i + 4 * j}") for j in range(4)]))

    return _bind(_bind(character_set(line), lambda hashes: F.struct(
        F.size(hashes).alias("size"), *[quarter(hashes, i).alias(f"quarter{i}") for i in range(4)])),
        lambda all_: F.struct(all_["size"].alias("size"), *[
            all_[f"quarter{i % 4}"][name].alias(name) for i, name in enumerate(MAPS)]))


def _members(compared: DataFrame, texts: DataFrame) -> DataFrame:
    """The lines under leaders that are not linked with all of them, with their maps;
    ``part`` of ``parts`` is a line's block."""
    open_ = compared.groupBy("leader").agg(F.count_if(~F.col("linked")).alias("failed"), F.count("*").alias("n")).filter(
        "n > 1 and failed > 0").select("leader", "n", F.ceil(F.col("n") / LINES_IN_BLOCK).cast("int").alias("parts"))
    members = written(compared.join(open_, "leader"), "members")
    maps = texts.join(members.select("id").distinct(), "id", "left_semi").select(
        "id", parity_maps(F.col("line")).alias("_maps")).select("id", "_maps.*")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    return written(members.join(maps, "id").withColumn("part", part), "mapped-members")


def _possible(asking: DataFrame, asked: DataFrame, blocks: list[str], other: Column, threshold: float) -> DataFrame:
    """Pairs (a, b) of lines x and y in the same block whose maps allow a link."""
    differing = sum((F.bit_count(F.col(f"x.{m}").bitwiseXOR(F.col(f"y.{m}"))) for m in MAPS), F.lit(0))
    most = (F.col("x.size") + F.col("y.size")) * F.lit((1 - threshold) / (1 + threshold)) + F.lit(1e-6)
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("leader", *blocks)]
    return asking.alias("x").join(asked.alias("y"), [*same, other, differing <= most]).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def line_links(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of ids (a, b) of different lines that are similar enough; they connect
    all similar lines that share a bucket."""
    lines = _lines(docs).filter("id is not null")
    banded = written(lines.select("id", band_keys(F.col("line")).alias("bands")).dropDuplicates(["id"]), "bands")
    buckets = banded.select("id", F.explode("bands").alias("bucket"))
    leaders = buckets.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last")).filter("leader < last")
    met = written(buckets.join(leaders, "bucket").filter("leader < id").select("leader", "id").distinct(), "met")
    ids = met.select("id").unionByName(met.select(F.col("leader").alias("id"))).distinct()
    texts = written(lines.select("id", "line").join(ids, "id", "left_semi").dropDuplicates(["id"]), "line-texts")

    def compare(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("_a")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("line").alias("_b")), "b"))
        return both.select("a", "b", (similarity(F.col("_a"), F.col("_b")) >= threshold - 1e-9).alias("linked"))

    compared = written(compare(met.select(F.col("leader").alias("a"), F.col("id").alias("b"))).select(
        F.col("a").alias("leader"), F.col("b").alias("id"), "linked"), "compared")
    links = compared.filter("linked").select(F.col("leader").alias("a"), F.col("id").alias("b"))
    members = _members(compared, texts)
    row, column = (F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(name) for name in ("row", "column"))
    first = members.filter(F.pmod(F.xxhash64("id", "leader"), F.ceil(F.col("n") / MET_FIRST)) == 0)
    pairs = _possible(members.filter("not linked").withColumn("row", F.col("part")), first.select("*", row), ["row"],
                      F.col("x.id") != F.col("y.id"), threshold)
    links = links.unionByName(written(compare(pairs).filter("linked").select("a", "b"), "first-links"))

    components = written(connected_components(links), "line-components")
    placed = members.join(components.withColumnRenamed("node", "id"), "id", "left").join(
        components.select(F.col("node").alias("leader"), F.col("component").alias("theirs")), "leader", "left")
    placed = written(placed.withColumn("component", F.coalesce("component", "id")).withColumn(
        "apart", F.col("component") != F.coalesce("theirs", "leader")), "placed-members")
    once = (F.col("x.component") != F.col("y.component")) & (~F.col("y.apart") | (F.col("x.id") < F.col("y.id")))
    pairs = _possible(placed.filter("apart").select("*", F.col("part").alias("row"), column),
                      placed.select("*", row, F.col("part").alias("column")), ["row", "column"], once, threshold)
    return links.unionByName(compare(pairs).filter("linked").select("a", "b"))


def _with_first(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """The rows of the groups with their group's ``first``. ``share`` is how many rows each
    group has; the few largest ones are broadcast, so their rows stay where they are."""
    groups = written(groups.select(key, "first", "share"), "groups")
    hot = F.col("share") >= F.lit(max(rows.count() * HOT_SHARE, 1.0))
    found = rows.join(F.broadcast(groups.filter(hot).select(key, F.col("first").alias("_hot"))), key, "left")
    # Rows that have their group are spread by a key that no group bears.
    spread = found.withColumn("_key", F.when(F.col("_hot").isNull(), F.col(key)).otherwise(F.xxhash64(*rows.columns)))
    rest = groups.filter(~hot).select(F.col(key).alias("_key"), F.col("first").alias("_first"))
    return (spread.join(rest, "_key", "left").withColumn("first", F.coalesce("_hot", "_first"))
            .filter("first is not null").drop("_hot", "_first", "_key"))


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, n_lines, and the places (from 0) of the lines to
    remove, because a similar line comes earlier in the corpus."""
    places = written(_lines(docs).select("row", "doc_id", "place", "id"), "lines")
    components = connected_components(line_links(docs, threshold)).withColumnRenamed("node", "id")
    here = F.struct("doc_id", "row", "place")
    # First per distinct line, then per component.
    lines = places.filter("id is not null").groupBy("id").agg(F.min(here).alias("own_first"), F.count("*").alias("copies"))
    lines = written(lines.join(components, "id", "left").withColumn("component", F.coalesce("component", "id")), "first-lines")
    groups = lines.groupBy("component").agg(F.min("own_first").alias("first"), F.sum("copies").alias("n"),
                                            F.count("*").alias("lines")).filter("n > 1")
    firsts = _with_first(lines, groups.withColumn("share", F.col("lines")), "component").select("id", "first", "copies")
    removed = (_with_first(places.filter("id is not null"), firsts.withColumn("share", F.col("copies")), "id")
               .filter(here != F.col("first")).groupBy("row").agg(F.sort_array(F.collect_list("place")).alias("removed")))
    documents = places.groupBy("row", "doc_id").agg(F.count("place").alias("n_lines"))
    return documents.join(removed, "row", "left").select(
        "doc_id", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def drop_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The documents without their repeated lines; needs one row per doc_id."""
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("_removed", i))
    return (docs.join(repeated.select("doc_id", F.col("removed").alias("_removed")), "doc_id").withColumn("text", F.array_join(kept, "\n"))
            .select(*docs.columns))
