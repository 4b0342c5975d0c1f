import hashlib
import itertools
from random import Random

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from roadpulse.llm.bpe import (
    SPLIT_PATTERN,
    decode_ids,
    edit_encoded,
    encode_texts,
    load_ranks,
)
from roadpulse.llm.prefix_encoder import PrefixEncoder
from roadpulse.llm.queries import RANKS_FILE, token_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import create_df

FRAGMENTS = [
    *(
        "the",
        "re",
        "ing",
        "A",
        "'s",
        "'ll",
        "'",
        "42",
        "²",
        "é",
        "é",
        "漢",
        "😀",
        "!",
        "<|x|>",
    ),
    *(" ", " ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", " ", " ", "　", "\x00"),
]


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(RANKS_FILE)


def build_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def generate_random_text(random, max_fragments=30):
    return "".join(random.choices(FRAGMENTS, k=random.randint(0, max_fragments)))


@pytest.mark.parametrize("seed", range(8))
def test_prefix_encoder_matches_tiktoken_after_truncate_and_append(seed):
    random = Random(seed)
    merges = [
        bytes(token)
        for n in range(2, 6)
        for token in itertools.product(b"ab", repeat=n)
    ]
    tokens = [bytes([value]) for value in range(256)] + random.sample(merges, 30)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encode = build_reference_encoder(ranks, ".+")
    encoder = PrefixEncoder(ranks)
    text = ""
    for _ in range(200):
        prefix_length = random.randint(0, 30)
        suffix = "".join(random.choices("ab", k=random.randint(1, 6)))
        encoder.truncate(prefix_length)
        encoder.append(suffix.encode())
        text = text[:prefix_length] + suffix
        assert (
            encoder.ids()
            == reference_encode(text)
            == PrefixEncoder(ranks).encode(text.encode())
        )


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, ranks):
    random = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        *(generate_random_text(random) for _ in range(1500)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "token_ids", "decoded"
    )
    reference_encode = build_reference_encoder(ranks)
    for row, text in zip(
        collect_sorted_by_id(decode_ids(encode_texts(docs, ranks), ranks)),
        texts,
        strict=True,
    ):
        assert row["token_ids"] == reference_encode(text or "")
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["token_ids"]),
            (text or "").encode(),
        )


def test_pretokenization_matches_tiktoken_for_every_code_point(spark):
    # With these merges, the token IDs show whether a character is grouped with the preceding
    # letter, digit or punctuation mark.
    tokens = [
        prefix + bytes([value])
        for prefix in (b"", b"a", b"1", b"!")
        for value in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    texts = [
        "".join(
            f"a{c}\n1{c}\n!{c}\n" for c in map(chr, code_points[start : start + 4096])
        )
        for start in range(0, len(code_points), 4096)
    ]
    rows = collect_sorted_by_id(
        encode_texts(create_documents_df(spark, texts), ranks).select(
            "doc_id", "n_tokens"
        )
    )
    assert [row["n_tokens"] for row in rows] == list(
        map(len, map(build_reference_encoder(ranks), texts))
    )


def test_trailing_whitespace_is_encoded_independently_of_next_row(spark):
    ranks = {bytes([value]): value for value in range(256)} | {b"  ": 256}
    rows = collect_sorted_by_id(
        encode_texts(create_documents_df(spark, ["a  "] * 9), ranks)
    )
    assert [row["token_ids"] for row in rows] == [[97, 256]] * 9


def test_handles_empty_and_null_input(spark, ranks):
    for texts in ([], [None], [""]):
        decoded = decode_ids(
            encode_texts(create_documents_df(spark, texts), ranks, packed=True), ranks
        )
        assert [row["decoded"] for row in collect_sorted_by_id(decoded)] == [b""] * len(
            texts
        )


def test_malformed_utf8_round_trip(spark, ranks):
    # These bytes are deliberately invalid UTF-8.
    docs = spark.sql("SELECT string(X'61FF20C328E2') AS text")
    decoded = (
        decode_ids(encode_texts(docs, ranks), ranks).select("decoded").first().decoded
    )
    assert decoded == bytes.fromhex("61FF20C328E2")


@pytest.mark.parametrize("packed", [False, True])
def test_incremental_edit_matches_full_reencoding(spark, ranks, packed):
    random, rows, expected_texts = Random(2), [], []
    for doc_id in range(600):
        prefix, old, new, suffix = (
            generate_random_text(random, max_fragments)
            for max_fragments in (12, 3, 3, 12)
        )
        start = len(prefix.encode())
        end = len((prefix + old).encode())
        is_append = doc_id % 5 == 0
        rows.append(
            (
                doc_id,
                prefix + old + suffix,
                None if is_append else start,
                end,
                new or None,
            )
        )
        expected_texts.append(
            prefix + old + suffix + new if is_append else prefix + new + suffix
        )
    docs = create_df(
        spark, rows, "doc_id BIGINT, text STRING, start INT, end INT, new STRING"
    )
    edited = edit_encoded(
        encode_texts(docs, ranks, packed), ranks, *map(F.col, docs.columns[2:])
    )
    ids_per_doc = [row["token_ids"] for row in collect_sorted_by_id(edited)]
    unpacked = (
        [np.frombuffer(packed_ids, "<u4").tolist() for packed_ids in ids_per_doc]
        if packed
        else ids_per_doc
    )
    assert unpacked == list(map(build_reference_encoder(ranks), expected_texts))


def test_decode_raises_on_unknown_token_id(spark, ranks):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_ids(spark.sql("SELECT array(1, 999999) AS token_ids"), ranks).collect()


def test_sample_corpus_digests_match_reference(spark, sample_dir, ranks):
    reference_encode = build_reference_encoder(ranks)
    texts = load_sample_texts(sample_dir)
    for row, text in zip(
        collect_sorted_by_id(token_round_trip(spark, sample_dir)), texts, strict=True
    ):
        ids = np.array(reference_encode(text), "<u4")
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
