"""Row repairs: known-bad values, hand patches, integer extraction, range
blanking, hot-deck imputation, missing-row filters and exact seeded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.draws import seeded_hash, seeded_index

# A well-formed ISBN: 10 or 13 digits, or 9 or 12 digits then an upper-case X.
ISBN_PATTERN = r"^(?:[0-9]{10}|[0-9]{13}|[0-9]{9}X|[0-9]{12}X)\z"
# An integer after trimming spaces: optional minus sign, then digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def isbn_ok(col: Column) -> Column:
    return F.coalesce(col.rlike(ISBN_PATTERN), F.lit(False))


def is_integer_text(col: Column) -> Column:
    return F.coalesce(F.trim(col).rlike(INTEGER_PATTERN), F.lit(False))


def integer_or_null(col: Column) -> Column:
    """The trimmed text read as an int when it is an integer that fits one, else NULL."""
    return F.when(is_integer_text(col), F.trim(col).try_cast("int"))


def out_of_range(col: Column, lo: int, hi: int) -> Column:
    """Whether the text is an integer below ``lo`` or above ``hi``, however long it is."""
    value = F.trim(col).try_cast("double")
    return is_integer_text(col) & ((value < lo) | (value > hi))


def remap_values(df: DataFrame, mapping: DataFrame, col: str = "isbn",
                 old: str = "old_value", new: str = "new_value",
                 flag: str | None = "was_fixed") -> DataFrame:
    """Replace values equal to ``mapping.old`` (exactly) by ``mapping.new``.

    One lookup per row, not chained. The join strategy is left to the
    planner: the mapping grows with the data, so it is not forced to
    broadcast; adaptive execution broadcasts it while it is measured small.
    """
    m = mapping.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    out = df.join(m, df[col] == m["_old"], "left")
    cols = {col: F.coalesce(F.col("_new"), F.col(col))}
    if flag:
        cols[flag] = F.col("_new").isNotNull()
    return out.withColumns(cols).drop("_old", "_new")


def apply_patches(df: DataFrame, patches: DataFrame, key: str, cols: list[str],
                  flag: str | None = "patched") -> DataFrame:
    """Overwrite cells from a corrections table keyed by ``key`` (unique)."""
    p = patches.select(F.col(key).alias("_pkey"), *[F.col(c).alias(f"_p_{c}") for c in cols])
    out = df.join(p, df[key] == p["_pkey"], "left")
    new = {c: F.when(F.col("_pkey").isNotNull(), F.col(f"_p_{c}")).otherwise(F.col(c)) for c in cols}
    if flag:
        new[flag] = F.col("_pkey").isNotNull()
    return out.withColumns(new).drop("_pkey", *[f"_p_{c}" for c in cols])


def extract_integer(col: Column, drop_final_zero_decimal: bool = True) -> Column:
    """Delete every non-digit and read the rest as an int (none left: NULL).

    A final ".0" is removed first, so "25.0" reads as 25, not 250.
    """
    text = F.regexp_replace(col, r"\.0$", "") if drop_final_zero_decimal else col
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("int"))


def nullify_out_of_range(col: Column, lo: int, hi: int) -> Column:
    """The value when lo <= value <= hi, else NULL."""
    return F.when(col.between(lo, hi), col)


def extract_age(df: DataFrame, col: str = "age", lo: int = 13, hi: int = 100,
                out: str = "age") -> DataFrame:
    return df.withColumn(out, nullify_out_of_range(extract_integer(F.col(col)), lo, hi))


def impute_hot_deck(df: DataFrame, col: str, seed: int, group_cols: list[str],
                    key_cols: list[str], flag: str | None = "imputed",
                    bucket_width: int = 1024) -> DataFrame:
    """Fill NULLs of ``col`` with seeded draws, with replacement, from the
    observed values of the same group, each observed row equally likely.

    Observed values are counted per (group, value) and laid out as
    cumulative ranges; a missing row draws an index in [0, n_observed) from a
    hash of the seed and its key columns and takes the value whose range
    holds it.  Only the per-value counts are shuffled, not the observed rows.

    The range lookup is an equi-join on (group, bucket of ``bucket_width``
    indexes): each range is listed under every bucket it overlaps, so the
    missing rows of one group spread over n_observed / bucket_width join
    keys instead of meeting on the group alone.
    """
    counts = (df.where(F.col(col).isNotNull())
                .groupBy(*group_cols, F.col(col).alias("_value")).count())
    w = Window.partitionBy(*group_cols).orderBy("_value")
    ranges = (counts
              .withColumn("_hi", F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_lo", F.col("_hi") - F.col("count"))
              .withColumn("_n", F.sum("count").over(Window.partitionBy(*group_cols))))
    totals = ranges.select(*group_cols, "_n").distinct()

    missing = df.where(F.col(col).isNull())
    observed = df.where(F.col(col).isNotNull())
    width = F.lit(int(bucket_width))
    drawn = (missing.join(totals, group_cols, "left")
             .withColumn("_idx", seeded_index(seed, F.col("_n"), *[F.col(c) for c in key_cols]))
             .withColumn("_bucket", F.floor(F.col("_idx") / width)))
    r = ranges.select(*[F.col(c).alias(f"_r_{c}") for c in group_cols], "_value", "_lo", "_hi",
                      F.explode(F.sequence(F.floor(F.col("_lo") / width),
                                           F.floor((F.col("_hi") - 1) / width))).alias("_r_bucket"))
    cond = [drawn[c].eqNullSafe(r[f"_r_{c}"]) for c in group_cols]
    cond += [drawn["_bucket"] == r["_r_bucket"], drawn["_idx"] >= r["_lo"], drawn["_idx"] < r["_hi"]]
    filled = (drawn.join(r, cond, "left")
              .withColumn(col, F.col("_value").cast(df.schema[col].dataType))
              .select(*df.columns))
    if flag:
        observed = observed.withColumn(flag, F.lit(False))
        filled = filled.withColumn(flag, F.col(col).isNotNull())
    return observed.unionByName(filled)


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where a listed column is NULL or, for text, exactly empty."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, T.StringType):
            cond = cond & (F.col(c) != "")
    return df.where(cond)


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by a seeded hash
    of each row's content; the same seed picks the same rows.

    The rows with the n smallest draws are taken. A global top-n would send
    n rows from every partition to one task, so the draws are first cut at a
    threshold that keeps about 1.5 n rows (draws are uniform 64-bit
    hashes); the cut is widened until it holds at least n rows, and only
    those candidates are ordered. The result is the same as ordering all.
    """
    cols = [F.col(c) for c in df.columns]
    drawn = df.withColumn("_draw", seeded_hash(seed, *cols))
    total = df.count()
    if total > n:
        share = min(1.0, 1.5 * n / total + 64.0 / total)
        while share < 1.0:
            cut = int(-(2 ** 63) + share * (2 ** 64 - 1))
            candidates = drawn.where(F.col("_draw") <= F.lit(cut))
            if candidates.count() >= n:
                drawn = candidates
                break
            share = min(1.0, share * 2)
    return drawn.orderBy("_draw", *df.columns).limit(n).drop("_draw")
