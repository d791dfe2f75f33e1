from itertools import combinations

import numpy as np
import pytest

from loanloom.llm import hyperminhash
from loanloom.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from loanloom.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_words,
    reference_connected_components,
    read_texts,
    with_conflicting_columns,
)


def brute_force(texts: dict[int, str | None]) -> set[tuple]:
    words_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for doc_id, words in words_by_id.items()
    }
    edges = (
        (src, dst)
        for src, dst in combinations(shingles, 2)
        if (shared := shingles[src] & shingles[dst])
        and 4 * len(shared) >= 3 * len(shingles[src] | shingles[dst])
    )
    components = reference_connected_components(shingles, edges)
    return {
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in components.items()
    }


def random_sets(seed: int, n_shared: int, n_exclusive: int) -> list[np.ndarray]:
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + 2 * n_exclusive, np.uint64
    )
    return [np.sort(hashes[: n_shared + n_exclusive]), np.sort(hashes[n_exclusive:])]


def test_report_matches_brute_force(spark, small_dir):
    assert set(
        map(tuple, near_duplicate_classes(spark, small_dir).collect())
    ) == brute_force(read_texts(small_dir))


@pytest.mark.parametrize(
    "search",
    [NearDuplicateConfig(), NearDuplicateConfig(tile=16)],
    ids=["whole groups", "tiled groups"],
)
def test_large_clusters_transitive_chains_and_edge_cases_match_brute_force(
    spark, as_if_large, search
):
    page = random_words(1, 120)
    boilerplate = random_words(2, 16)
    chain = random_words(3, 300)
    long_doc = random_words(4, 150_000)
    word_lists = [
        *(apply_random_edits(page, seed, 1 + seed % 4) for seed in range(150)),
        *(boilerplate + random_words(100 + seed, 1 + seed % 6) for seed in range(150)),
        *(chain[start : start + 100] for start in range(200, 0, -10)),
        # Sharing 3 of 4 shingles meets the Jaccard threshold exactly; 74 of 99 falls just below it.
        *(random_words(5, 8)[:count] for count in (7, 8)),
        *(random_words(6, 103)[:count] for count in (78, 103)),
        long_doc,
        apply_random_edits(long_doc, 7, 500),
        ["Same", "SHORT"],
        ["same", "short"],
        ["É"],
        ["é"],
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS]
    actual_df = near_duplicate_groups(
        with_conflicting_columns(
            make_documents(spark, texts), "size", "digest", "kept"
        ),
        search,
    )
    assert set(map(tuple, actual_df.collect())) == brute_force(dict(enumerate(texts)))


def test_deduplicates_by_id_and_preserves_null_id_rows(spark):
    documents_df = make_documents(
        spark, ["a", "b", "b", "b", "b", "a"], [1, 1, 2, None, None, 3]
    )
    actual = (
        drop_near_duplicates(with_conflicting_columns(documents_df, "kept"))
        .select("doc_id", "text", "kept")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == [
        (1, "b", "extra"),
        (3, "a", "extra"),
        *[(None, "b", "extra")] * 2,
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [6, 60, 6000])
def test_sets_at_threshold_share_lsh_band_and_have_unbiased_jaccard_estimate(size):
    registers = hyperminhash.sketch(
        [hashes for seed in range(300) for hashes in random_sets(seed, size, size // 6)]
    )
    keys = hyperminhash.band_keys(registers)
    sizes = np.full(300, size + size // 6)
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    estimates, _ = hyperminhash.estimate_jaccard(
        registers[::2], registers[1::2], sizes, sizes
    )
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)


def test_jaccard_estimate_corrects_for_random_collisions_in_short_registers(
    monkeypatch,
):
    monkeypatch.setattr(hyperminhash, "MANTISSA_BITS", 1)
    registers = hyperminhash.sketch(
        [hashes for seed in range(200) for hashes in random_sets(seed, 0, 3000)]
    )
    estimates, _ = hyperminhash.estimate_jaccard(
        registers[::2], registers[1::2], *np.full((2, 200), 3000)
    )
    assert (
        registers[::2] == registers[1::2]
    ).mean() > 0.08 and estimates.mean() < 0.015
