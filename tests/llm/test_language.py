"""Language identification on made-up sentences and on held-out declarations."""

from pyspark.sql import functions as F

from cohortscope.llm import language
from tests.conftest import data_dir

ENGLISH = "the weather was fine and we walked along the river with our friends"
GERMAN = "das wetter war schön und wir gingen mit unseren freunden am fluss entlang"


def test_text_host_and_declaration_are_weighed(spark):
    rows = [(i, ENGLISH, "en", "a.uk", "x") for i in range(60)]
    rows += [(100 + i, GERMAN, "de", "b.de", "x") for i in range(60)]
    rows += [(1000, GERMAN, "en", "a.uk", "x"),   # text against all else
             (1001, "ok", None, "b.de", "x"),     # the host decides
             (1002, "ok", None, "c.de", "x"),     # an unseen host leans on its suffix
             (1003, "ok", "en", None, "x"),       # the declaration decides
             (1004, "12345 67", "en", "a.uk", "x"), (1005, None, "de", "b.de", "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, "
                                     "language string")
    found = {r.doc_id: r for r in language.identify(df).collect()}
    assert [found[i].language for i in range(1000, 1004)] == ["de", "de", "de", "en"]
    assert all(found[i].kept for i in (0, 100, 1000))
    assert [(found[i].language, found[i].kept) for i in (1004, 1005)] == [("und", False)] * 2


def test_languages_are_found_without_their_declaration(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang")))
    rows = (language.identify(hidden).join(docs, "doc_id").where("doc_id % 3 = 0")
            .select("language", "lang", "kept").collect())
    assert sum(r.language == r.lang for r in rows) >= 0.98 * len(rows)
    assert sum(r.kept for r in rows) >= 0.99 * len(rows)


def test_languages_with_little_text_are_kept(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    spanish = [r.doc_id for r in docs.where("lang = 'es'").orderBy("doc_id").limit(4).collect()]
    finnish = "sää oli kaunis ja kävelimme joen rantaa pitkin ystäviemme kanssa"
    few = (docs.where(F.col("lang").isin("en", "de") | F.col("doc_id").isin(spanish))
           .select("doc_id", "text", "lang", F.lit(None).cast("string").alias("source"))
           .unionByName(spark.createDataFrame([(-1, finnish, "fi", None), (-2, "12 3", "fi", None)],
                                              "doc_id bigint, text string, lang string, "
                                              "source string")))
    found = {r.doc_id: (r.language, r.kept) for r in language.identify(few).collect()}
    assert [found[i] for i in spanish] == [("es", True)] * 4  # under 0.5 % of the text
    assert found[-1][1] and not found[-2][1]  # too little Finnish for rates of its own


def test_markup_language(spark):
    rows = ['<!doctype html><HTML class="x" lang="en-GB"><p lang="fr">', "<html lang=de>", "<p>",
            None]
    found = spark.createDataFrame([(x,) for x in rows], "html string").select(
        language.markup_language(F.col("html"))).collect()
    assert [r[0] for r in found] == ["en", "de", None, None]
