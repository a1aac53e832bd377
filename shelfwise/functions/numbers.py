"""English cardinal words for digit tokens of any length.

Spelling follows the common English style: a hyphen between tens and units
(written here as a space, since hyphens split tokens), "and" before a final
part below one hundred, and the short-scale words thousand, million, billion
and on.  1999 -> "one thousand nine hundred and ninety nine",
2005 -> "two thousand and five", 000 -> "zero".
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Number words below twenty, and the tens from twenty to ninety.
ONES = ("zero one two three four five six seven eight nine ten eleven twelve thirteen "
        "fourteen fifteen sixteen seventeen eighteen nineteen").split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
# Short-scale names of 1000**k for k = 1, 2, ...
SCALES = ("thousand million billion trillion quadrillion quintillion sextillion "
          "septillion octillion nonillion decillion").split()
# Latin parts of the later names: units, tens and hundreds from 0 to 9.
LATIN = [" un duo tre quattuor quin sex septen octo novem".split(" "),
         " dec vigint trigint quadragint quinquagint sexagint septuagint octogint nonagint".split(" "),
         " cent ducent trecent quadringent quingent sescent septingent octingent nongent".split(" ")]


def scale_name(k: int) -> str:
    """The short-scale name of 1000**k, k from 1."""
    if k <= len(SCALES):
        return SCALES[k - 1]
    name, n = "on", k - 1
    while n:
        n, part = divmod(n, 1000)
        units, tens, hundreds = part % 10, part // 10 % 10, part // 100
        vowel = "i" if hundreds and tens else ""
        latin = LATIN[0][units] + LATIN[1][tens] + vowel + LATIN[2][hundreds]
        name = (latin or "n") + "illi" + name
    return name


def words_below_thousand(n: int) -> str:
    """Words for 0 <= n < 1000, tokens separated by single spaces."""
    if n < 20:
        return ONES[n]
    if n < 100:
        tens, unit = divmod(n, 10)
        return TENS[tens - 2] + (" " + ONES[unit] if unit else "")
    hundreds, rest = divmod(n, 100)
    return ONES[hundreds] + " hundred" + (" and " + words_below_thousand(rest) if rest else "")


def spell_digits(digits: str) -> str:
    """Words for a text of ASCII digits; leading zeros are ignored."""
    digits = digits.lstrip("0")
    if not digits:
        return "zero"
    digits = digits.zfill(-(-len(digits) // 3) * 3)
    groups = [int(digits[i:i + 3]) for i in range(0, len(digits), 3)]
    words = [words_below_thousand(g) + " " + scale_name(k)
             for k, g in zip(range(len(groups) - 1, 0, -1), groups) if g]
    if last := groups[-1]:
        words.append(("and " if words and last < 100 else "") + words_below_thousand(last))
    return " ".join(words)


def _spell_all(tokens: pd.Series) -> pd.Series:
    return tokens.map(lambda t: spell_digits(t) if t.isascii() and t.isdecimal() else t, na_action="ignore")


# Digit tokens become their words, separated by spaces; other tokens stay.
spelled_token = F.pandas_udf(_spell_all, T.StringType())

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
