"""Text normalisation: locations, titles, authors, publishers and the
Porter stemmer, on built rows with odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.numbers import spell_digits
from shelfwise.functions.porter import stem
from shelfwise.operators import names, titles

# Stop words, lemmas, names and titles below are made up for the tests.
STOP = ["a", "an", "and", "in", "it", "of", "on", "the", "to", "s", "t", "by"]
LEXICON = {"cats": "cat", "dogs": "dog", "stories": "story"}


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def _rewrite(spark, values, change):
    """The column after ``change(df, "v", ...)``; stop words and lexicon are tables."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["v"] for r in sorted(change(df).collect(), key=lambda r: r["i"])]


@pytest.fixture(scope="module")
def stop(spark):
    return spark.createDataFrame([(w,) for w in STOP], "word string")


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(list(LEXICON.items()), "form string, lemma string")


def test_locations(spark):
    got = _apply(spark, ["St. Louis", "São Paulo", "123", "  NEW YORK  ", None, "a\tb"],
                 names.normalize_location)
    assert got == ["st louis", "so paulo", "", "new york", None, "a\tb"]


def test_locations_idempotent_and_case_blind(spark):
    vals = ["  Rio de Janeiro!! ", "MÜNCHEN", "x-y z"]
    once = _apply(spark, vals, names.normalize_location)
    assert _apply(spark, once, names.normalize_location) == once
    assert _apply(spark, [v.upper() for v in vals], names.normalize_location) == once


def test_authors(spark, stop):
    got = _rewrite(spark, ["Dr. Ann O'Neil (Editor) et al.", "T. S. Eliot", None, "(Editor)",
                           "MR  JOHN   smith jr.", "Ann (a note\nof two lines) Lee"],
                   lambda df: names.normalize_authors(df, "v", stop))
    assert got == ["ann oneil", "eliot", None, None, "john smith", "ann lee"]


def test_author_key(spark):
    got = _apply(spark, ["j r r tolkien", "jrr tolkien", "stephen king", "stephen smith",
                         "tolkien", None, ""], names.author_key)
    assert got == ["j tolkien", "j tolkien", "k stephen", "s smith", "tolkien", None, None]


def test_publishers(spark, stop):
    got = _rewrite(spark, ["Penguin Books Ltd (UK)", "Books Inc.", None, "Harper's 2nd Press"],
                   lambda df: names.normalize_publishers(df, "v", stop))
    assert got[:3] == ["penguin", "", None]
    assert got[3] == "harper 2nd"


def test_catalog_author(spark):
    got = _apply(spark, ["Dr. Ann-Marie Lee", "Lee", "Smith, John et al."], names.clean_catalog_author)
    assert got == ["annmarie lee", "lee", "smith john"]


def test_spell_digits():
    assert spell_digits("7") == "seven"
    assert spell_digits("21") == "twenty one"
    assert spell_digits("0") == "zero"
    assert spell_digits("1999") == "one thousand nine hundred and ninety nine"
    assert spell_digits("2005") == "two thousand and five"
    assert spell_digits("100") == "one hundred"
    assert spell_digits("1000000") == "one million"


def test_spell_numbers_tokens(spark):
    got = _rewrite(spark, ["7 Dwarfs", "000", "1999", "21st", "20,000 leagues", None, "x2 2x",
                           "1" + "0" * 39, "a\u00a0b"],
                   lambda df: titles.spell_numbers(df, "v"))
    assert got[7] == "one duodecillion"
    assert got[8] == "a b"
    assert got[0] == "seven dwarfs"
    assert got[1] == "zero"
    assert got[2] == "one thousand nine hundred and ninety nine"
    assert got[3] == "21st"
    assert got[4] == "twenty zero leagues"
    assert got[5] is None
    assert got[6] == "x2 2x"


@pytest.mark.parametrize("word,expected", [
    ("caresses", "caress"), ("ponies", "poni"), ("cats", "cat"), ("feed", "feed"),
    ("agreed", "agre"), ("plastered", "plaster"), ("motoring", "motor"), ("sing", "sing"),
    ("conflated", "conflat"), ("hopping", "hop"), ("filing", "file"), ("happy", "happi"),
    ("relational", "relat"), ("conditional", "condit"), ("valenci", "valenc"),
    ("hesitanci", "hesit"), ("digitizer", "digit"), ("conformabli", "conform"),
    ("radicalli", "radic"), ("differentli", "differ"), ("vileli", "vile"),
    ("analogousli", "analog"), ("vietnamization", "vietnam"), ("predication", "predic"),
    ("operator", "oper"), ("feudalism", "feudal"), ("decisiveness", "decis"),
    ("hopefulness", "hope"), ("callousness", "callous"), ("formaliti", "formal"),
    ("sensitiviti", "sensit"), ("sensibiliti", "sensibl"), ("triplicate", "triplic"),
    ("formative", "form"), ("formalize", "formal"), ("electriciti", "electr"),
    ("electrical", "electr"), ("hopeful", "hope"), ("goodness", "good"),
    ("revival", "reviv"), ("allowance", "allow"), ("inference", "infer"), ("airliner", "airlin"),
    ("adjustable", "adjust"), ("defensible", "defens"), ("irritant", "irrit"),
    ("replacement", "replac"), ("adjustment", "adjust"), ("dependent", "depend"),
    ("adoption", "adopt"), ("homologou", "homolog"), ("communism", "commun"),
    ("activate", "activ"), ("angulariti", "angular"), ("homologous", "homolog"),
    ("effective", "effect"), ("bowdlerize", "bowdler"), ("probate", "probat"),
    ("rate", "rate"), ("cease", "ceas"), ("controll", "control"), ("roll", "roll"),
    ("one", "on"), ("twenty", "twenti"),
])
def test_porter_paper_examples(word, expected):
    assert stem(word) == expected


def test_long_runs_of_y_are_stemmed():
    assert stem("y" * 3000).startswith("yyy")


def test_titles(spark, stop, lexicon):
    got = _rewrite(spark, ["The 21st Cats", "20,000 Dogs", "It", None, "Cats (and Dogs)",
                           "Don't Stop-Believing"],
                   lambda df: titles.normalize_titles(df, "v", stop, lexicon))
    assert got[0] == "twenti on cat"
    assert got[1] == "twenti zero dog"
    assert got[2] == ""
    assert got[3] is None
    assert got[4] == "cat dog"
    assert got[5] == "dont stop believ"


def test_remove_stopwords_keeps_order_and_repeats(spark, stop):
    got = _rewrite(spark, ["The Cat and the Cat", "the of", "Hello-World!"],
                   lambda df: titles.remove_stopwords(df, "v", stop))
    assert got == ["cat cat", "", "hello world"]


def test_stop_word_tables_have_no_size_limit(spark):
    many = spark.range(150_000).selectExpr("concat('w', id) AS word")
    assert _rewrite(spark, ["w7 x w149999"], lambda df: titles.remove_stopwords(df, "v", many)) == ["x"]


def test_lemmatize_keeps_unknown_tokens(spark, lexicon):
    got = _rewrite(spark, ["Cats and Dogs", "stories", "", None],
                   lambda df: titles.lemmatize(df, "v", lexicon))
    assert got == ["cat and dog", "story", "", None]


def test_publisher_tokens_and_canonical_names(spark):
    rows = [("1", "c", "harper collin"), ("2", "c", "harper torch"), ("3", "c", "avon torch"),
            ("4", "c", "tor"), ("5", "c", ""), ("6", "c", None), ("1", "d", "torch  harper")]
    df = spark.createDataFrame(rows, "isbn string, cohort string, publisher string")
    freq = {(r["cohort"], r["token"]): r for r in names.publisher_token_frequencies(df).collect()}
    assert freq[("c", "harper")]["n"] == 2 and freq[("c", "torch")]["n"] == 2
    assert freq[("c", "harper")]["rank"] == 1 and freq[("c", "torch")]["rank"] == 2
    assert (freq[("c", "torch")]["first_isbn"], freq[("c", "torch")]["first_pos"]) == ("2", 1)
    assert freq[("d", "torch")]["rank"] == 1 and freq[("d", "harper")]["first_pos"] == 1
    got = {(r["isbn"], r["cohort"]): r["publisher"] for r in names.canonicalize_publishers(df).collect()}
    assert [got[(i, "c")] for i in "123456"] == ["harper", "harper", "torch", "tor", "", None]
    assert got[("1", "d")] == "torch"
