"""Helpers that the training-data operators have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.session import run_dir

# A word is a run of anything but space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
# Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = ({chr(b): b for b in PRINTABLE}
           | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)})


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read again, so later steps read only columns they need."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand Python workers few rows at a time.

    Whole texts are long; Spark's default of 10,000 rows a batch would take
    hundreds of megabytes in every worker.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return df


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
