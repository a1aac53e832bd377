"""Header CSV feeds, one file or a folder of files, that round-trip exactly.

Fields are quoted when needed with quotes doubled inside, white space is
never trimmed, and NULL is written as an unquoted empty field while the
empty string is written as "" - so both survive a read back.

Columns are found by the header of their file, so feeds may hold them in any
order, and other ones besides. Files with one header are read together.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.tables import NULL_TOKENS

ROWS_PER_FILE = 1_000_000
HEADERS_AT_ONCE = 16

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
}


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a header CSV folder. Fields may hold newlines, so a file is read by
    one task; files are therefore kept to ``ROWS_PER_FILE`` rows."""
    df.write.mode(mode).options(**_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a feed by their column names, in the order of each header."""
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]

    def header(file: str) -> tuple[str, ...]:
        return tuple(spark.read.options(**_OPTIONS).csv(file).columns)

    found = defaultdict(list)
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, names in zip(files, pool.map(header, files)):
            if names:  # an empty file has no header and no rows
                found[names].append(file)
    return found


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   null_tokens: list[str] | None = None) -> DataFrame:
    """Read a header CSV file or folder with a declared schema; text equal to one of
    ``null_tokens`` (default: the feeds' null tokens) becomes NULL.

    Columns are matched by name. A feed without one of them is an error; columns that the
    schema doesn't name, such as a saved row index, are left out."""
    opts = dict(_OPTIONS)
    # An unquoted empty field is NULL and a quoted one ("") the empty string:
    # the parser maps them to nullValue and emptyValue, so nullValue must be a
    # marker that no field holds for the two to stay apart.
    opts["nullValue"] = "\u0000null\u0000"
    opts["emptyValue"] = ""
    types = {f.name: f.dataType for f in schema.fields}
    parts = []
    for names, files in _files_by_header(spark, path).items():
        if missing := [name for name in types if name not in names]:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        there = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in names])
        parts.append(spark.read.schema(there).options(**opts).option("mode", "FAILFAST").csv(files).select(*types))
    df = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    if tokens:
        df = df.withColumns({f.name: F.when(F.col(f.name).isin(tokens), None).otherwise(F.col(f.name))
                             for f in schema.fields if isinstance(f.dataType, T.StringType)})
    return df
