import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanloom.frames import create_small_dataframe
from loanloom.llm import bpe
from loanloom.llm.bpe import BytePairCodec
from loanloom.llm.queries import VOCABULARY_FILE, default_codec, token_round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    read_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return default_codec(spark)


def test_report_matches_reference_tokenizer(spark, small_dir, library):
    actual = collect_by_id(token_round_trip(spark, small_dir))
    for doc_id, text in read_texts(small_dir).items():
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        assert actual[doc_id][1:] == (len(ids), *digests)


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(
    spark, codec, library
):
    rng = random.Random(0)
    fragments = [
        *" \n\t'''strevmld1²é! 　\x85\x1c😀漢́",
        "  ",
        "'ll",
        "'re",
        "<|endoftext|>",
        "<|end",
        "the",
    ]
    code_points = [
        code_point
        for code_point in range(0, 0x110000, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(6000)),
        "".join(f"a{chr(code_point)}'s" for code_point in code_points),
        *("a" * count for count in (63, 64, 65, 50_001)),
        "".join(random_words(1, 5000)),
        " " * 1000 + "=" * 1000,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        codec.decode(
            codec.encode(
                with_conflicting_columns(
                    make_documents(spark, texts), "token_ids", "decoded"
                )
            )
        )
    )
    for doc_id, text in enumerate(texts):
        assert (
            actual[doc_id].token_ids
            == library.encode(text or "", add_special_tokens=False).ids
        ), repr(text)
        assert actual[doc_id].decoded == (text or "")


@pytest.mark.parametrize("room, expected", [(2**24, [3, 1, 0, 0]), (1, [3, 1, 0, 1])])
def test_encoder_caches_words_up_to_size_limit(library, monkeypatch, room, expected):
    encoder = bpe._Encoder(
        bpe._load_vocabulary_tables(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )
    miss_counts = []
    encode_words = encoder._encode_words
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", room)
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda words: miss_counts.append(len(words)) or encode_words(words),
    )
    for text in (" qzx wvk<|endoftext|>", " wvk éjq qzx", "", "<|endoftext|> éjq wvk"):
        assert encoder(pa.array([text])).to_pylist() == [
            library.encode(text, add_special_tokens=False).ids
        ]
    assert miss_counts == expected


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec, library):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(90, 256), 50256, 60000], k=6) for _ in range(500)]
    tokens_df = create_small_dataframe(
        spark,
        list(enumerate([*id_lists, None, [None, -1, 64]])),
        "doc_id int, token_ids array<int>",
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert [
        row.decoded for _, row in sorted(collect_by_id(codec.decode(tokens_df)).items())
    ] == expected


def test_preserves_duplicate_rows_and_handles_empty_input(spark, codec):
    assert [
        row.token_ids
        for row in codec.encode(make_documents(spark, "aa", [None, None])).collect()
    ] == [[64], [64]]
    assert codec.decode(codec.encode(make_documents(spark, []))).collect() == []
    assert (
        codec.decode(codec.encode(make_documents(spark, [None]))).first().decoded == ""
    )


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
