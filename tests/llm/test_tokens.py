import json
import random
from hashlib import sha256

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm import byte_bpe, jobs, token_counts
from skyledger.llm.tables import read_corpus_table
from skyledger.sources.tables import create_literal_table
from tests.comparison import sample_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    count_shuffles,
    vocabulary_file,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"  \n\r\t\x1c\x85\xa0\u3000\u200b\u0301'.!ΣİßЖ中😀½7e",
    "'s",
    "'LL",
    "the",
    "Rain",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
LONG_TEXTS = [
    make_random_text(0, 60_000),
    "ab" * 60_000,
    "." * 100_000,
    f"a{' ' * 70_000}b",
]


def make_fuzz_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(vocabulary_file(jobs.ENCODING_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "plain",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def get_reference_token_counts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(vocabulary_file(tokenizer_name)))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        token_counts.count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2})
        == 1
    )
    assert token_counts.count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert token_counts.count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_counts_match_reference_on_fuzz_texts(name, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 50)
    texts = make_fuzz_texts(4000)
    count_tokens = token_counts.token_counter(
        vocabulary_file(name).read_text(encoding="utf-8")
    )
    assert list(map(count_tokens, texts)) == get_reference_token_counts(name, texts)


def test_token_counts_match_reference_on_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *LONG_TEXTS]
    path = vocabulary_file(jobs.COUNTING_TOKENIZER)
    counts_df = token_counts.count_tokens(
        with_conflicting_columns(make_documents(spark, texts), "n_tokens"), path
    )
    assert [row.n_tokens for row in counts_df.collect()] == get_reference_token_counts(
        path.name, texts
    )
    assert token_counts.count_tokens(make_documents(spark, []), path).collect() == []


def test_sentencepiece_token_counts_match_reference(spark):
    path = vocabulary_file(SENTENCEPIECE_MODEL)
    processor = SentencePieceProcessor(model_file=str(path))
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        *make_fuzz_texts(3000),
        "<s>a</s> <unk> <0x41> ▁ b▁▁c",
        *(" " * n for n in range(40)),
    ]
    counts_df = token_counts.count_tokens(make_documents(spark, texts), path)
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(processor.encode(text or "")) for text in texts
    ]


def test_rejects_non_bpe_sentencepiece_model(spark, tmp_path):
    # Appending this protobuf field to a model overrides the trainer's model type with unigram.
    unigram_override = bytes([0x12, 0x02, 0x18, 0x01])
    (tmp_path / "unigram.model").write_bytes(
        vocabulary_file(SENTENCEPIECE_MODEL).read_bytes() + unigram_override
    )
    with pytest.raises(ValueError, match="plain BPE"):
        token_counts.count_tokens(make_documents(spark, []), tmp_path / "unigram.model")


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path):
    tokenizer_config = json.loads(
        vocabulary_file(jobs.COUNTING_TOKENIZER).read_text(encoding="utf-8")
    )
    tokenizer_config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="plain byte-level"):
        token_counts.count_tokens(make_documents(spark, []), tmp_path / "random.json")


@pytest.mark.parametrize("segment_characters", [1, 8])
def test_segmented_encoding_matches_full_text_encoding(
    ranks, library, segment_characters
):
    codec = byte_bpe.Codec(ranks, segment_characters)
    for text in make_fuzz_texts(3000):
        assert codec.encode(text).tolist() == library.encode_ordinary(text)


def test_long_whitespace_run_round_trips(ranks):
    codec = byte_bpe.Codec(ranks)
    text = "\n" * 1_500_000 + "x"
    assert codec.decode(codec.encode(text).tolist()) == text.encode()


def test_edge_case_and_long_texts_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *LONG_TEXTS]
    path = vocabulary_file(jobs.ENCODING_RANKS)
    encoded_df = byte_bpe.encode_texts(
        with_conflicting_columns(make_documents(spark, texts), "token_ids decoded"),
        path,
    )
    rows = byte_bpe.decode_ids(encoded_df, path).collect()
    assert [row.token_ids for row in rows] == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert byte_bpe.encode_texts(make_documents(spark, []), path).collect() == []


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, ranks):
    token_ids_df = create_literal_table(
        spark,
        [([ranks[b"\xf0"]],), ([],), (None,), ([None],), ([-1],), ([10**6],)],
        "token_ids array<int>",
    )
    rows = byte_bpe.decode_ids(
        token_ids_df, vocabulary_file(jobs.ENCODING_RANKS)
    ).collect()
    assert [row.decoded for row in rows] == [b"\xf0", b"", None, None, None, None]


def test_sample_counts_and_digests_match_reference_without_shuffle(spark, library):
    data_dir = sample_data("sf0.01")
    texts = [
        row.text
        for row in sorted(read_corpus_table(spark, data_dir, "documents").collect())
    ]
    counts_df = jobs.document_token_counts(spark, data_dir)
    digests_df = jobs.token_digests(spark, data_dir)
    assert count_shuffles(counts_df) == count_shuffles(digests_df) == 0
    for text, expected_count, row in zip(
        texts,
        get_reference_token_counts(jobs.COUNTING_TOKENIZER, texts),
        sorted(counts_df.collect()),
        strict=True,
    ):
        assert row[1:] == (len(text.encode()), expected_count, expected_count > 2048)
    for text, row in zip(texts, sorted(digests_df.collect()), strict=True):
        ids = library.encode_ordinary(text)
        assert row[1:] == (
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )
