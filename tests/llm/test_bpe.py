"""Test that BPE encoding matches tiktoken and decoding restores the original text."""

import hashlib
import random

import pytest
import tiktoken

from outturn.llm import bpe, queries
from tests.llm.corpus import assert_preserves_columns, documents, make_edge_case_rows
from tests.support import table, collect_tuples

TEXT_FRAGMENTS = [
    *" \n\t'sdlA1.é漢🙂",
    "  ",
    "'ll",
    " the",
    " ",
    " ",
    "　",
    "\x1c",
    "\x85",
    "²",
]


@pytest.fixture(scope="module")
def ranks() -> bpe.Ranks:
    return queries.load_default_ranks()


def make_reference_encoder(ranks: bpe.Ranks):
    settings = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **settings).encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts += ["a" * 100_001, " " * 255, "=" * 257, "<|endoftext|>"]
    texts += ["".join(rng.choices("etaoin", k=size)) for size in (250, 50_000)]
    encoded_df = bpe.encode(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()]).coalesce(1), ranks
    )
    result_df = bpe.decode(encoded_df, ranks)
    actual = collect_tuples(result_df.select("text", "token_ids", "decoded"))
    encode = make_reference_encoder(ranks)
    assert len(actual) == len(texts) + len(make_edge_case_rows())
    for text, token_ids, decoded in actual:
        assert (token_ids, decoded) == (encode(text or ""), (text or "").encode())


def test_encode_supports_ranks_not_ordered_by_token_length(spark):
    rng = random.Random(2)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(tokens)
    vocab = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    shuffled_ranks = {token: rank for rank, token in enumerate(vocab)}
    texts = ["".join(rng.choices("ab", k=size)) for size in [*range(60), 300, 301]]
    result_df = bpe.encode(
        documents(spark, enumerate(texts)).coalesce(1), shuffled_ranks
    )
    assert [row.token_ids for row in result_df.collect()] == [
        *map(make_reference_encoder(shuffled_ranks), texts)
    ]
    assert_preserves_columns(result_df)


def test_handles_empty_input_null_text_and_null_token_ids(spark, ranks):
    assert bpe.encode_and_decode(documents(spark, []), ranks).collect() == []
    null_text_df = bpe.encode_and_decode(documents(spark, [(1, None)]), ranks)
    assert collect_tuples(null_text_df.select("token_ids", "decoded")) == [([], b"")]
    null_ids_df = table(spark, "token_ids array<int>", [(None,)])
    assert collect_tuples(bpe.decode(null_ids_df, ranks)) == [(None, b"")]


def test_decode_raises_on_unknown_token_id(spark, ranks):
    with pytest.raises(Exception, match="not in the vocabulary"):
        bpe.decode(
            table(spark, "token_ids array<int>", [([1, 999_999],)]), ranks
        ).collect()


def test_round_trip_query_hashes_token_ids_and_decoded_text(spark, data_root, ranks):
    data_dir = str(data_root / "sf0.001")
    encode = make_reference_encoder(ranks)
    expected = set()
    for doc_id, text in collect_tuples(
        queries.read(spark, data_dir, "documents").select("doc_id", "text")
    ):
        token_ids = encode(text)
        serialized_ids = ",".join(map(str, token_ids))
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_ids, text)
        ]
        expected.add((doc_id, len(token_ids), *digests))
    assert set(collect_tuples(queries.bpe_round_trip(spark, data_dir))) == expected
