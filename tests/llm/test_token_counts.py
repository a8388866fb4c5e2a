import os
import random
import uuid

import pytest
import sentencepiece
import tokenizers

from leadtime.llm.token_counts import count_tokens
from leadtime.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    JOIN_STRATEGIES,
    documents,
    make_edge_case_texts,
    run_with_each_plan,
    generate_text,
)
from tests.support import assert_rows_equal

SENTENCEPIECE_MODEL_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
)
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ROWS = [
    *make_edge_case_texts(0),
    *((100 + n, generate_text(n % 5, 40)) for n in range(30)),
]


def generate_fuzz_texts(count):
    """Generate random texts from characters and special tokens that could break word splitting."""
    rng = random.Random(4)
    fragments = [
        *" \n\t\r▁a1.é😀\0 ",
        " ",
        "  ",
        "the",
        "<s>",
        "</s>",
        "<|endoftext|>",
        "<0x41>",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)
    ] + [" " * 100 + "a" * 100]


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=SENTENCEPIECE_MODEL_PATH)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    cache_root = tmp_path_factory.mktemp("caches")
    return run_with_each_plan(
        spark,
        ROWS,
        lambda docs: count_tokens(
            docs, SENTENCEPIECE_MODEL_PATH, str(cache_root / uuid.uuid4().hex)
        ),
    )


@pytest.mark.parametrize("plan", JOIN_STRATEGIES)
def test_token_counts_match_sentencepiece(results, pieces, plan):
    expected = [
        (doc_id, len((text or "").encode()), len(pieces.encode(text or "")), False)
        for doc_id, text in ROWS
    ]
    assert_rows_equal(results[plan], expected)


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []


def test_per_word_counting_matches_full_text_encoding(pieces):
    texts = generate_fuzz_texts(20_000)
    assert Tokenizer.from_file(SENTENCEPIECE_MODEL_PATH).count(
        [text.encode() for text in texts]
    ) == list(map(len, pieces.encode(texts)))


def test_json_tokenizer_counts_without_adding_special_tokens():
    texts = generate_fuzz_texts(200)
    reference_tokenizer = tokenizers.Tokenizer.from_file(BYTE_BPE_PATH)
    expected = [
        len(reference_tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert (
        Tokenizer.from_file(BYTE_BPE_PATH).count([text.encode() for text in texts])
        == expected
    )


def test_cache_appends_only_distinct_misses_per_tokenizer(spark, tmp_path):
    def count_with_cache(tokenizer_path, *texts):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)), tokenizer_path, str(tmp_path)
        )
        return [
            (row.n_tokens, row.cached) for row in counts_df.orderBy("doc_id").collect()
        ]

    assert count_with_cache(SENTENCEPIECE_MODEL_PATH, "one two", "one two", None) == [
        (2, False),
        (2, False),
        (0, False),
    ]
    assert count_with_cache(SENTENCEPIECE_MODEL_PATH, "one two", "three", "") == [
        (2, True),
        (1, False),
        (0, True),
    ]
    assert count_with_cache(BYTE_BPE_PATH, "one two") == [(2, False)]
    assert spark.read.parquet(str(tmp_path)).count() == 4
