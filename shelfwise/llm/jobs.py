"""Corpus jobs over a table folder; each takes (spark, tables_dir)."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (langid, lines, manifest, merkle, minhash, mixing, pii, rendering, repeats, sharding, tiling,
                           tokencounts, vectorcodes)
from shelfwise.llm.corpus import read_corpus
from shelfwise.session import written

MIX_WEIGHTS = [5.0, 2.0, 1.0]
SHARDS = 24


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to source weights: size, the source's size and target
    in words, and the words that the mix takes from each document."""
    sized = mixing.sized_documents(read_corpus(spark, tables_dir))
    mixed = mixing.with_copies(sized, mixing.plan_for(sized, MIX_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents in equal shards by their key, number the rows of each
    shard, and say where each row would go with one more shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = read_corpus(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.shard_for(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.shard_for(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return sharding.with_slots(placed).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents. Three quarters of them, by a
    checksum of doc_id, may teach the model; the rest is held out."""
    docs = read_corpus(spark, tables_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = langid.learn(docs.filter(~F.col("held_out")))
    return langid.identify(docs, model, ["doc_id", "held_out"])


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the spans that
    follow a fixed format, and all spans that were found."""
    docs = read_corpus(spark, tables_dir)
    found = pii.find_spans(docs, pii.learn(docs), ["doc_id"])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in pii.KINDS],
                        F.sha2(listed("base_spans").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose sets of two-word shingles overlap by 80 % or
    more, directly or through others, and keep one of each group."""
    return minhash.near_duplicates(read_corpus(spark, tables_dir), size=2, threshold=0.8)


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every byte of all documents that lies in a repeated 400-byte string."""
    return repeats.without_repeats(read_corpus(spark, tables_dir), ["doc_id"]).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents, and compare each with an edited version of
    itself and with the next document."""
    return merkle.compare_with_edits(read_corpus(spark, tables_dir))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold most of a benchmark item, with the item, the share
    of its words that was found, and in how many passages."""
    return tiling.contaminated(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of all documents that repeat, exactly or nearly, an earlier line of the corpus."""
    return lines.repeated_lines(read_corpus(spark, tables_dir)).withColumn("n_removed", F.size("removed"))


def render_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and visible text of all web pages, laid out as a browser shows them."""
    return rendering.render_pages(read_corpus(spark, tables_dir, "pages"))


def count_tokens(spark: SparkSession, tables_dir: str, tokenizer: str = "byte_bpe_50k.json",
                 most: int = 1024) -> DataFrame:
    """Tokens of all documents by one of the tokenizers in the folder TOKENIZER_DIR, and
    which documents have more than a context of ``most`` tokens holds."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as f:
        counted = tokencounts.count_tokens(read_corpus(spark, tables_dir), f.read(), ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > most)


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents with every row's proof, checked against copies of which
    about a fifth were changed: their texts' capital letters A-Z became small ones."""
    docs = read_corpus(spark, tables_dir)
    fields = {name: F.col(name) for name in manifest.FIELDS}
    small = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaf = manifest.leaf_hash(fields)
    seen = F.when(changed, manifest.leaf_hash(fields | {"text": small})).otherwise(leaf)
    rows = docs.select(F.col("source").alias("grp"), F.struct("doc_id", seen.alias("seen")).alias("key"), leaf.alias("leaf"))
    return manifest.manifest(rows).select(
        "key.doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_text(F.col("path")).cast("binary"), 256).alias(
            "proof_sha256"), manifest.folded_root(F.col("key.seen"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all usable embeddings, two hexadecimal digits for each of eight parts, with
    the error of each code, of its label's rows together, and a digest of the codebooks."""
    coded, books = vectorcodes.compress(read_corpus(spark, tables_dir, "embeddings"), ["vec_id", "label"])
    digits = F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0")))
    coded = written(coded.select("vec_id", "label", F.array_join(digits, "").alias("code"), "error"), "vector-codes")
    return vectorcodes.summed_by(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(books.text()).cast("binary"), 256).alias("codebooks_sha256"))
