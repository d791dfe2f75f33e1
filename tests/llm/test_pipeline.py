import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from loanloom.frames import create_small_dataframe
from loanloom.sources.storage import materialize
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    random_words,
    with_conflicting_columns,
)

BENCHMARK_QUESTION = random_words(99, 12)


def write_benchmark_dir(spark, path) -> str:
    items = create_small_dataframe(
        spark, [(1, " ".join(BENCHMARK_QUESTION))], "item_id long, text string"
    )
    items.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, tmp_path):
    article = random_words(1, 90)
    clean_text = " ".join(random_words(2, 50_000))
    texts = [
        " ".join(article) + "\nshared footer",
        clean_text + "\nShared footer",
        "12 345",
        None,
        " ".join(article),
        "\n".join(" ".join(article[start : start + 10]) for start in range(0, 90, 10)),
        " ".join([*random_words(3, 40), *BENCHMARK_QUESTION]),
    ]
    docs, data_dir = with_conflicting_columns(
        make_documents(spark, texts), "score", "kept"
    ), write_benchmark_dir(spark, tmp_path)
    docs, expected_dtypes, ids_by_stage = (
        docs.union(docs.filter("doc_id = 0")),
        docs.dtypes,
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [[0, 0, 1, 4, 5, 6], [0, 1, 5, 6], [0, 1, 6], [0, 1]]
    assert (collect_by_id(docs)[1].text, collect_by_id(docs)[1].n_chars) == (
        clean_text,
        len(clean_text),
    )
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert len(tokens) == 2 and all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in tokens
    )


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("language_id", [3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, None]),
        ("near_dedup", [1, 2, 3, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("bpe", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_nulls_and_duplicates(spark, tmp_path, name, staying):
    docs = make_documents(spark, [None, "", *["same words"] * 4], [1, 2, 3, 3, 4, None])
    docs = docs.withColumns(
        {
            column: when(col("doc_id") == 4, col(column))
            for column in ("lang", "source", "n_chars")
        }
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_benchmark_dir(spark, tmp_path)
    )
    assert sorted((row.doc_id for row in result.collect()), key=str) == staying


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, write_benchmark_dir(spark, tmp_path)).collect() == []
    )
