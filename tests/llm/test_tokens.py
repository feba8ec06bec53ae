"""Tests for tokenization, sequence packing and wavelet-matrix shards against full-text tokenizer output."""

import os
import zlib
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from baytally.llm import packing, queries, token_shards
from baytally.llm.tokens import Encoder
from baytally.llm.wavelet_matrix import WaveletMatrix
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import collect_multiset

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers"
)

ROWS = [
    (None, "no id"),
    (-5, None),
    (0, ""),
    (3, prose(1)),
    (3, prose(1)),
    (4, prose(2, 40_000)),
    (2**62, "Ω 漢字 🙂"),
]
ROWS += [(doc_id, prose(doc_id, doc_id)) for doc_id in range(10, 60)]


@pytest.fixture(scope="module")
def tokenise():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        queries.END_ID,
    ]


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encode_to_lists(encoder, texts):
    batches = encoder.encode(
        [
            pa.record_batch(
                {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
            )
        ]
    )
    return [
        ids.tolist()
        for batch in batches
        for ids in np.split(batch.ids, batch.offsets[1:-1])
    ]


def test_per_word_encoding_matches_full_text_encoding(tokenise):
    rng = Random(1)
    fragments = [
        *"aBÉİΣǅßЯ1漢🙂≠,'. \n\t\x0b\x1c\x85\xa0\0́",
        "'s",
        "'T",
        "...",
        "<|endoftext|>",
        "J̌",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    texts += [
        f"{chr(codepoint)}, a{chr(codepoint)}B {chr(codepoint)}"
        for codepoint in range(0x600)
    ]
    for batch in (texts, [None], ["", " "], ["!!"], ["word"]):
        assert encode_to_lists(queries.load_production_encoder(), batch) == list(
            map(tokenise, batch)
        )


def test_multi_megabyte_text_is_fully_encoded_in_mixed_batch(tokenise):
    sentence = prose(1, 10) + " "
    expected = [
        tokenise("before"),
        tokenise(sentence)[:-1] * 60_000 + [queries.END_ID],
        tokenise("after"),
    ]
    assert (
        encode_to_lists(
            queries.load_production_encoder(), ["before", sentence * 60_000, "after"]
        )
        == expected
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = ["Two  spaces\n", "", prose(1)]
    expected = [
        [*encoding.ids, 50256]
        for encoding in Tokenizer.from_file(path).encode_batch(texts)
    ]
    assert encode_to_lists(Encoder.from_file(path, 50256), texts) == expected
    with pytest.raises(ValueError, match="word by word"):
        Encoder.from_file(path, 50256, by_word=True)


def test_packing_yields_power_of_two_chunks_covering_each_token_once(spark, tokenise):
    docs_df = with_conflicting_columns(
        documents(spark, ROWS), "ids start length part sequence_id"
    )
    chunks = packing.pack_documents(
        docs_df, queries.load_production_encoder(), max_length=256
    ).collect()
    expected = Counter()
    for doc_id, text in ROWS:
        ids, start = tokenise(text), 0
        while remaining := len(ids) - start:
            length = min(256, 1 << remaining.bit_length() - 1)
            expected[
                doc_id, start, length, len(ids), tuple(ids[start : start + length])
            ] += 1
            start += length
    assert (
        Counter((*chunk[:4], tuple(unpack_token_ids(chunk.ids))) for chunk in chunks)
        == expected
    )

    chunks.sort(key=lambda chunk: chunk.sequence_id)
    sort_keys = [
        (-chunk.length, chunk.doc_id is not None, chunk.doc_id or 0, chunk.start)
        for chunk in chunks
    ]
    assert [chunk.sequence_id for chunk in chunks] == list(
        range(len(chunks))
    ) and sort_keys == sorted(sort_keys)


def test_all_length_buckets_use_same_token_budget_per_batch(spark):
    chunks_df = spark.range(20).selectExpr(
        "id AS doc_id", "0L AS start", "if(id < 5, 8L, 2L) AS length"
    )
    batches = collect_multiset(
        packing.bucket_pieces(chunks_df, batch_tokens=16), "length", "batch"
    )
    assert batches == {(8, 0): 2, (8, 1): 2, (8, 2): 1, (2, 0): 8, (2, 1): 7}


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_documents(
            documents(spark, []), queries.load_production_encoder(), max_length=1000
        )


@settings(deadline=None)
@given(
    st.sampled_from([1, 2, 63, 64, 511, 512, 513, 1024, 70_000]),
    st.integers(1, 600),
    st.integers(0, 2**32),
)
def test_wavelet_matrix_operations_match_plain_array(length, alphabet_size, seed):
    rng = np.random.default_rng(seed)
    ids = rng.choice(rng.integers(0, 100_000, alphabet_size), length).astype("<u4")
    matrix = WaveletMatrix.of(ids)
    token = int(rng.choice(ids))
    positions = rng.integers(0, length, 50)
    assert np.array_equal(matrix.decode(), ids) and np.array_equal(
        matrix.access(positions), ids[positions]
    )
    for end in (0, positions[0], length):
        assert (matrix.rank(token, end), matrix.rank(100_001, end)) == (
            np.sum(ids[:end] == token),
            0,
        )
    occurrences = np.flatnonzero(ids == token)
    assert np.array_equal(
        matrix.select(token, np.arange(len(occurrences))), occurrences
    )


def test_shards_round_trip_and_support_count_find_and_range_queries(
    spark, tmp_path, tokenise, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = str(tmp_path / "shards")
    rows = [ROWS[0], *sorted(ROWS[1:], key=lambda row: row[0])]
    docs_df = with_conflicting_columns(documents(spark, ROWS), "shard n_tokens planes")
    token_shards.write_token_shards(
        docs_df, path, queries.load_production_encoder(), shard_tokens=500
    )
    token_lists = [tokenise(text) for _, text in rows]
    corpus = list(chain.from_iterable(token_lists))
    target_token = tokenise("the")[0]

    stored_rows = sorted(
        token_shards.read_documents(spark, path).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows] == [
        (row[0], ids) for row, ids in zip(rows, token_lists)
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, token_lists))
    )
    counts_df = token_shards.count_tokens(spark, path, [target_token, 49_000])
    assert dict(counts_df.collect()) == {
        target_token: corpus.count(target_token),
        49_000: 0,
    }
    occurrences = Counter(
        (row[0], position)
        for row, ids in zip(rows, token_lists)
        for position, token in enumerate(ids)
        if token == target_token
    )
    assert (
        collect_multiset(token_shards.find_token(spark, path, target_token))
        == occurrences
    )
    tail = range(len(corpus) - 3000, len(corpus))
    range_df = token_shards.read_range(spark, path, tail.start, tail.stop + 9)
    assert dict(range_df.collect()) == {n: corpus[n] for n in tail}

    files = list(Path(path).glob("*.parquet"))
    assert len(files) > 3 and {pq.read_metadata(file).num_rows for file in files} == {1}
    assert sum(file.stat().st_size for file in files) < 1.5 * len(corpus)


def test_task_retries_write_each_document_exactly_once(spark, tmp_path):
    class FailOnceEncoder(Encoder):
        def encode(self, batches):
            yield from Encoder.encode(self, batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    docs_df = documents(spark, ["the"] * 50)
    path = str(tmp_path / "shards")
    encoder = FailOnceEncoder(**vars(queries.load_production_encoder()))
    token_shards.write_token_shards(docs_df, path, encoder, shard_tokens=10)
    assert collect_multiset(
        token_shards.read_documents(spark, path), "doc_id", "start"
    ) == {(n, 2 * n): 1 for n in range(50)}
    assert collect_multiset(
        packing.pack_documents(docs_df, encoder), "doc_id", "sequence_id"
    ) == {(n, n): 1 for n in range(50)}


def test_empty_input_produces_no_sequences_or_shards(spark, tmp_path):
    docs_df = documents(spark, [])
    encoder = queries.load_production_encoder()
    path = str(tmp_path / "shards")
    token_shards.write_token_shards(docs_df, path, encoder)
    assert (
        packing.pack_documents(docs_df, encoder).collect()
        == token_shards.read_documents(spark, path).collect()
        == []
    )


def test_query_checksums_match_reference_tokenizer(spark, sample_dir, tokenise):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    tokens_by_doc = {doc["doc_id"]: tokenise(doc["text"]) for doc in docs}
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(ids))
        for (doc_id, ids), start in zip(tokens_by_doc.items(), starts)
    ]
    assert (
        sorted(map(tuple, queries.stored_token_digests(spark, sample_dir).collect()))
        == expected
    )

    chunks = queries.packed_sequences(spark, sample_dir).collect()
    assert all(
        chunk.ids_crc32
        == crc32(tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
