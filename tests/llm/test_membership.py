from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from loanloom.frames import create_small_dataframe
from loanloom.llm import membership
from loanloom.llm.membership import build_bloom_filter, might_contain, bloom_semi_join
from tests.llm.corpora import make_documents


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashed_df = spark.range(20_000).select("id", xxhash64("id").alias("word"))
    hashes = hashed_df.orderBy("id").toArrow()["word"].to_numpy()
    matches = might_contain(
        build_bloom_filter(hashed_df.filter("id < 5000"), "word"), hashes
    )
    assert matches[:5_000].all() and matches[5_000:].sum() < 30
    assert not might_contain(
        build_bloom_filter(hashed_df.filter("id < 0"), "word"), hashes
    ).any()


@pytest.mark.parametrize("slots", [1, 16, 2**20])
def test_bloom_semi_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(membership, "_MAX_SLOTS", slots)
    doc_ids = [*range(-500, 500), 3, 4, None]
    lookup_ids = [*range(-300, 900, 3), 3, None]
    documents_df = make_documents(spark, map(str, range(len(doc_ids))), doc_ids).select(
        "text", "doc_id"
    )
    actual = bloom_semi_join(
        documents_df,
        create_small_dataframe(
            spark, [(doc_id,) for doc_id in lookup_ids], "doc_id int"
        ),
    ).collect()
    expected = [
        (str(index), doc_id)
        for index, doc_id in enumerate(doc_ids)
        if doc_id is not None and doc_id in lookup_ids
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
