"""Every operator on odd and on empty tables: all rows come back, each with a defined result."""

from collections import Counter

import pytest

from cohortscope.llm import (language, licenses, lines, personal, phrases, quality, queries,
                             secrets, simhash, tokens)
from tests.llm.odd import no_documents, odd_documents


def judged(df):
    return quality.quality_rules(df, quality.learn_references(df))


def contaminated(df):
    items = df.sparkSession.createDataFrame(
        [(1, "same words stand in this line of text and they are many enough to count"),
         (None, "word"), (3, None), (4, "")], "item_id bigint, text string")
    return phrases.contamination(df, items)


OPERATORS = {
    "tokens": lambda df: tokens.round_trip_digests(df, queries.word_vocabulary()),
    "token ids": lambda df: tokens.encode_documents(df, queries.word_vocabulary()),
    "licences": licenses.license_scan,
    "secrets": secrets.secret_scan,
    "personal data": personal.personal_data,
    "quality": judged,
    "near-duplicates": simhash.near_duplicates,
    "contamination": contaminated,
    "lines": lines.dedup_lines,
    "language": language.identify,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    df = odd_documents(spark)
    result = OPERATORS[name](df).collect()
    assert Counter(r["doc_id"] for r in result) == Counter(r["doc_id"] for r in df.collect())
    assert OPERATORS[name](no_documents(spark)).count() == 0
    by_id = {}
    for row in result:  # repeated rows get equal results
        assert row["doc_id"] is None or by_id.setdefault(row["doc_id"], row) == row


@pytest.mark.parametrize("stage", [
    language.keep_identified, simhash.keep_one_per_group,
    lambda df: phrases.drop_contaminated(df, df.selectExpr("doc_id AS item_id", "text").limit(0))])
def test_filters_keep_all_columns(spark, stage):
    df = odd_documents(spark)
    result = stage(df)
    assert result.columns == df.columns
    assert 0 < result.count() <= df.count()
    assert stage(no_documents(spark)).count() == 0
