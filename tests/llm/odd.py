"""Documents with everything that may be odd about a table, made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, id string, "
          "n_words string, wanted_id bigint, kept string, removed_lines string")
LONG = "a long walk through the old town and over the bridge to the other side " * 20_000
TEXTS = [None, "", "   \n\t ", "word", "É́ ñ 日本語 🙂\u0085  x", LONG, "x" * 200_000,
         "the same words stand in this line of text and they are many enough to count\n" * 3,
         "the same words stand in this line of text and they are many enough to count"]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, ties, repeated rows and extra columns."""
    rows = [(i, text, "en" if i % 2 else None, None if i % 3 else "a.org", i, "x", "y", 1, "z",
             None) for i, text in enumerate(TEXTS)]
    rows += [rows[3], rows[7], (None, "word without an id", None, None, *[None] * 6),
             (None, None, None, None, *[None] * 6)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
