"""Porter's suffix-stripping stemmer, as published in 1980 (steps 1a to 5b).

This is the plain algorithm of the paper, without later extensions: there is
no guard for short words, step 2 maps "abli" to "able", and there is no
"logi" rule.  So "one" stems to "on", "cats" to "cat", "twenty" to "twenti".

The stemmer is a pure function of one token.  Spark applies it through an
Arrow-batched pandas UDF to a column of distinct tokens.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VOWELS = "aeiou"

# (suffix, replacement) rules of steps 2, 3 and 4 of the paper.
STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
         ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
         ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
         ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
         ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")]
STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
         ("ful", ""), ("ness", "")]
STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
         "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]


def _consonants(word: str) -> list[bool]:
    """Whether each letter is a consonant, in one pass."""
    out: list[bool] = []
    for ch in word:
        out.append(not out or not out[-1] if ch == "y" else ch not in _VOWELS)
    return out


def _is_consonant(word: str, i: int) -> bool:
    return _consonants(word[:i + 1])[i]


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    consonants = _consonants(stem)
    return sum(now and not before for before, now in zip(consonants, consonants[1:]))


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_consonant(word, len(word) - 1)


def _cvc(word: str) -> bool:
    n = len(word)
    return (n >= 3 and _is_consonant(word, n - 3) and not _is_consonant(word, n - 2)
            and _is_consonant(word, n - 1) and word[-1] not in "wxy")


def _suffix(rule) -> str:
    return rule[0] if isinstance(rule, tuple) else rule


def _longest(word: str, rules):
    """The rule with the longest suffix that ends ``word``, or None."""
    matching = [r for r in rules if word.endswith(_suffix(r))]
    return max(matching, key=lambda r: len(_suffix(r))) if matching else None


def stem(word: str) -> str:
    w = word
    # Step 1a
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    second_or_third = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed"):
        if _has_vowel(w[:-2]):
            w = w[:-2]
            second_or_third = True
    elif w.endswith("ing"):
        if _has_vowel(w[:-3]):
            w = w[:-3]
            second_or_third = True
    if second_or_third:
        if w.endswith("at") or w.endswith("bl") or w.endswith("iz"):
            w += "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3
    for rules in (STEP2, STEP3):
        rule = _longest(w, rules)
        if rule is not None:
            suffix, repl = rule
            base = w[: len(w) - len(suffix)]
            if _measure(base) > 0:
                w = base + repl
    # Step 4
    suffix = _longest(w, STEP4)
    if suffix is not None:
        base = w[: len(w) - len(suffix)]
        if _measure(base) > 1 and (suffix != "ion" or base.endswith(("s", "t"))):
            w = base
    # Step 5a
    if w.endswith("e"):
        base = w[:-1]
        m = _measure(base)
        if m > 1 or (m == 1 and not _cvc(base)):
            w = base
    # Step 5b
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


def _stem_all(tokens: pd.Series) -> pd.Series:
    return tokens.map(stem, na_action="ignore")


stem_token = F.pandas_udf(_stem_all, T.StringType())

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
