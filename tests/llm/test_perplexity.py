import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, size, when

from loanloom.llm import kneser_ney, membership
from loanloom.llm.documents import look_up
from loanloom.llm.kneser_ney import fit_kneser_ney, compute_perplexities
from loanloom.llm.perplexity_filter import filter_by_perplexity
from loanloom.llm.queries import perplexity_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    read_rows,
    with_conflicting_columns,
)
from tests.support import session_settings


class ReferenceModel:
    """Recursive, dictionary-based reference implementation of a modified Kneser-Ney trigram model."""

    def __init__(self, texts: list[str | None]):
        word_counts = Counter(
            word for text in texts for word in (text or "").encode().lower().split()
        )
        self.known = {word for word, count in word_counts.items() if count > 1}
        self.n_unknown = len(word_counts) - len(self.known)
        counts, self.orders = (
            Counter(ngram for text in texts for ngram in self.trigrams(text)),
            {},
        )
        for order in (3, 2, 1):
            count_of_counts, contexts = Counter(counts.values()), defaultdict(dict)
            base_discount = count_of_counts[1] / (
                count_of_counts[1] + 2 * count_of_counts[2]
            )
            for ngram, count in counts.items():
                contexts[ngram[:-1]][ngram[-1]] = count
            self.orders[order] = contexts, [
                0,
                *(
                    n
                    - (n + 1)
                    * base_discount
                    * count_of_counts[n + 1]
                    / count_of_counts[n]
                    for n in (1, 2, 3)
                ),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(next_word_counts.values()),
                sum(discounts[min(count, 3)] for count in next_word_counts.values()),
            )
            for contexts, discounts in self.orders.values()
            for context, next_word_counts in contexts.items()
        }

    def trigrams(self, text: str | None) -> list[tuple]:
        words = [
            word if word in self.known else "?"
            for word in (text or "").encode().lower().split()
        ]
        return (
            list(zip(["|", "|", *words], ["|", *words], [*words, "|"], strict=False))
            if words
            else []
        )

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.known) + 2)
        (contexts, discounts), lower_order_prob = self.orders[
            len(ngram)
        ], self.probability(ngram[1:])
        if ngram[:-1] not in contexts:
            return lower_order_prob
        count, (total, discount_mass) = (
            contexts[ngram[:-1]].get(ngram[-1], 0),
            self.totals[ngram[:-1]],
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / total

    def perplexity(self, text: str | None) -> float | None:
        probs = (
            self.probability(ngram) / (1 + (ngram[2] == "?") * self.n_unknown)
            for ngram in self.trigrams(text)
        )
        log_probs = list(map(math.log, probs))
        return math.exp(-sum(log_probs) / len(log_probs)) if log_probs else None


def zipf_texts(seed: int, count: int, max_words: int = 120) -> list[str]:
    rng = random.Random(seed)
    words = random_words(0, 3000)
    weights = [1 / rank**1.4 for rank in range(1, len(words) + 1)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(max_words // 4, max_words)))
        for _ in range(count)
    ]


def test_perplexities_and_thresholds_match_reference_model(spark):
    training_texts = [
        *zipf_texts(1, 300),
        *[" ".join(random_words(9, 100))] * 2,
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *training_texts[:20],
        *zipf_texts(2, 80),
        *zipf_texts(3, 1, 100_000),
        training_texts[0].upper(),
        *EDGE_CASE_TEXTS,
    ]
    reference = ReferenceModel(training_texts)
    assert sum(
        reference.probability((*reference.trigrams(training_texts[0])[3][:2], word))
        for word in (*reference.known, "?", "|")
    ) == (pytest.approx(1))
    documents_df = make_documents(spark, texts).withColumn(
        "lang", when(col("doc_id") % 3 > 0, "en")
    )
    model = fit_kneser_ney(make_documents(spark, training_texts))
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(2 * model.n_shards)}
    ):
        actual = collect_by_id(
            filter_by_perplexity(
                with_conflicting_columns(documents_df, "perplexity", "step", "kept"),
                model,
            )
        )
    assert [actual[doc_id].perplexity for doc_id in range(len(texts))] == pytest.approx(
        list(map(reference.perplexity, texts))
    )
    for lang in ("en", None):
        scored_rows = [
            row for row in actual.values() if row.lang == lang and row.perplexity
        ]
        quantile = sorted(row.perplexity for row in scored_rows)[
            math.ceil(0.9 * len(scored_rows)) - 1
        ]
        assert all(
            quantile <= row.perplexity_limit < 1.002 * quantile for row in scored_rows
        )
        assert all(
            row.kept == (row.perplexity <= row.perplexity_limit) for row in scored_rows
        )
    assert not any(row.kept for row in actual.values() if row.perplexity is None)


def perplexities_of(spark, texts: list[str | None], model) -> list[float | None]:
    perplexity_by_id = dict(
        compute_perplexities(
            make_documents(spark, texts).withColumnRenamed("doc_id", "key"), model
        ).collect()
    )
    return [perplexity_by_id.get(doc_id) for doc_id in range(len(texts))]


@pytest.mark.parametrize(("broadcast_words", "id_series"), [(0, 4), (20, 2**50)])
def test_perplexities_match_reference_with_vocabulary_join_and_large_ids(
    spark, monkeypatch, broadcast_words, id_series
):
    monkeypatch.setattr(kneser_ney, "_ID_SERIES", id_series)
    training_texts = [
        *zipf_texts(1, 300),
        *[" ".join(random_words(9, 100))] * 2,
        *EDGE_CASE_TEXTS,
    ]
    texts = [*training_texts[-30:], *zipf_texts(2, 80), " ".join(random_words(10, 100))]
    model = fit_kneser_ney(
        make_documents(spark, training_texts).repartition(3), broadcast_words
    )
    assert len(model.vocabulary.value[0]) <= broadcast_words
    assert perplexities_of(spark, texts, model) == pytest.approx(
        list(map(ReferenceModel(training_texts).perplexity, texts))
    )


@pytest.mark.parametrize(
    ("slots", "fewest", "most"), [(2**20, 0, 50), (1, 5_000, 5_000)]
)
def test_bloom_filter_prunes_unknown_words_before_join_unless_saturated(
    spark, monkeypatch, slots, fewest, most
):
    monkeypatch.setattr(membership, "_MAX_SLOTS", slots)
    training_texts = [
        *zipf_texts(1, 300),
        *[" ".join(random_words(9, 100))] * 2,
        *EDGE_CASE_TEXTS,
    ]
    miss_counts = []
    # Include synthetic words that are absent from the training data.
    texts = [
        " ".join(
            [
                training_texts[0],
                *(f"unseen{n}" for n in range(5_000)),
                training_texts[300],
            ]
        )
    ]
    reference = ReferenceModel(training_texts)
    model = fit_kneser_ney(make_documents(spark, training_texts), broadcast_words=20)

    def count_misses(stage, lookups_df, *table_args):
        joined_df = look_up(
            stage, lookups_df.withColumn("n_wanted", size("wanted")), *table_args
        )
        miss_counts.extend(row.n_wanted - len(row.found) for row in joined_df.collect())
        return joined_df

    monkeypatch.setattr(kneser_ney, "look_up", count_misses)
    assert perplexities_of(spark, texts, model) == pytest.approx(
        list(map(reference.perplexity, texts))
    )
    assert (
        fewest
        <= sum(miss_counts)
        <= most + len(set(training_texts[0].encode().split()) - reference.known)
    )


def test_separates_seen_from_unseen_text_when_vocabulary_exceeds_broadcast_limit(spark):
    # Synthetic vocabulary: 510,000 words that occur twice in training, and 1,000 unseen words.
    *seen, unseen = (
        " ".join(f"w{text_index}x{word_index}" for word_index in range(1000))
        for text_index in range(511)
    )
    seen_perplexity, unseen_perplexity = perplexities_of(
        spark, [seen[0], unseen], fit_kneser_ney(make_documents(spark, seen * 2))
    )
    assert seen_perplexity < 2 and unseen_perplexity > 500_000


def test_report_rejects_mostly_low_quality_documents(spark, medium_dir):
    actual = collect_by_id(perplexity_verdicts(spark, medium_dir))
    labels = read_rows(medium_dir, "labels")
    low_quality_kept = [
        actual[row["doc_id"]].kept for row in labels if row["quality"] == 0
    ]
    # High-quality but toxic documents are excluded from training, so they serve as a held-out set.
    held_out_kept = [
        actual[row["doc_id"]].kept
        for row in labels
        if row["quality"] == row["toxic"] == 1
    ]
    assert (
        sum(low_quality_kept) / len(low_quality_kept) < 0.5
        and sum(held_out_kept) / len(held_out_kept) > 0.9
    )


def test_empty_model_scores_uniformly_and_handles_duplicate_and_null_ids(spark):
    model = fit_kneser_ney(make_documents(spark, []))
    rows = filter_by_perplexity(
        make_documents(spark, ["a", "b c", "d", "d"], [1, 1, None, None]), model
    ).collect()
    actual = sorted((row.text, round(row.perplexity), row.kept) for row in rows)
    assert actual == [("b c", 2, True), ("d", 2, True), ("d", 2, True)]
    assert filter_by_perplexity(make_documents(spark, []), model).collect() == []
