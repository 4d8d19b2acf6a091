import json
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    ids_crc32,
    sort_nulls_first,
    library,
    edge_case_documents,
    packed,
    generate_text,
)
from tests.support.compare import rows
from tunemart.llm import batches, jobs, vocabulary
from tunemart.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from tunemart.llm.token_counts import count_tokens
from tunemart.llm.token_files import TokenFile, read_token_files, write_token_files
from tunemart.llm.vocabulary import load_vocabulary, get_vocabulary_path

VOCABULARIES = [jobs.WORD_VOCABULARY, jobs.BYTE_VOCABULARY, "piece_bpe_32k.model"]
FRAGMENTS = [
    *" \n\t 　\x85\x1c.,!'<|aSΣİ1ß漢▁́🎵",
    " ",
    "  ",
    "'s",
    "'ll",
    " É",
    "the",
    "<|endoftext|>",
]
FRAGMENTS += [".\n", "é", "×", "ÿ"]
BLOCK_STRATEGY = st.lists(
    st.integers(0, 3) | st.integers(0, 300_000), min_size=1, max_size=150
)


def encode_to_lists(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.large_string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
@example([text or "" for text in EDGE_CASE_TEXTS])
def test_pre_token_encoding_matches_reference_tokenizer(name, texts):
    assert encode_to_lists(load_vocabulary(get_vocabulary_path(name)), texts) == list(
        map(library(name), texts)
    )


def test_pre_token_cache_overflow_and_collisions_do_not_change_ids(monkeypatch):
    monkeypatch.setattr(vocabulary, "REMEMBERED_PRE_TOKENS", 50)
    monkeypatch.setattr(vocabulary, "_SLOT_BITS", 6)
    tokenizer = load_vocabulary.__wrapped__(get_vocabulary_path(jobs.BYTE_VOCABULARY))
    for texts in (
        [generate_text(size, size), generate_text(1, size)]
        for size in (10, 900, 15, 15, 900)
    ):
        assert encode_to_lists(tokenizer, texts) == list(
            map(library(jobs.BYTE_VOCABULARY), texts)
        )


def test_texts_are_not_split_when_tokenizer_adds_prefix_space(tmp_path):
    tokenizer_config = json.loads(
        Path(get_vocabulary_path(jobs.BYTE_VOCABULARY)).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    assert encode_to_lists(load_vocabulary(str(path)), [generate_text(1)]) == [
        library(str(path))(generate_text(1))
    ]


def test_worker_batch_size_is_bounded(spark):
    def get_slice_sizes(texts):
        return pa.array([len(texts)] * len(texts))

    texts_df = spark.range(400, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes = rows(
        texts_df.select(
            batches.map_texts(spark, get_slice_sizes, "bigint", slice_bytes=1 << 30)
        )
    )
    assert len(sizes) == 400 and sizes[-1][0] * 100_000 < 1.1 * batches.BATCH_BYTES


def test_token_counts_match_reference_tokenizer(spark, corpus_dir, documents):
    counts = [
        (doc_id, len(text.encode()), len(library(jobs.WORD_VOCABULARY)(text)))
        for doc_id, text in documents
    ]
    assert rows(jobs.token_counts(spark, corpus_dir)) == sort_nulls_first(
        (*row, row[2] > 2048) for row in counts
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'636166E9' AS string) AS text"
    )
    counts_df = count_tokens(invalid_utf8_df, get_vocabulary_path(jobs.BYTE_VOCABULARY))
    assert rows(counts_df) == [(1, 4, len(library(jobs.BYTE_VOCABULARY)("caf\ufffd")))]


@pytest.mark.parametrize("name", VOCABULARIES[1:])
def test_token_counts_are_independent_of_pre_token_broadcast_size(spark, name):
    counts_df = count_tokens(
        spark.createDataFrame(edge_case_documents(), SCHEMA),
        get_vocabulary_path(name),
        common=5,
    )
    expected = sort_nulls_first(
        (doc_id, len(library(name)(text or "")))
        for doc_id, text, _ in edge_case_documents()
    )
    assert rows(counts_df, "doc_id", "n_tokens") == expected


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(BLOCK_STRATEGY, min_size=1, max_size=6))
def test_blocks_round_trip_in_batch_and_individually(blocks):
    encoded = encode_blocks([np.array(block, np.uint32) for block in blocks])
    assert [block.tolist() for block in decode_blocks(encoded)] == blocks
    assert encoded[-1:] == encode_blocks([np.array(blocks[-1], np.uint32)])
    assert decode_blocks(encoded[-1:])[0].tolist() == blocks[-1]


def test_each_context_order_compresses_matching_sequences():
    rng = np.random.default_rng(0)
    order_2_ids = [0, 1]
    while len(order_2_ids) < MAX_BLOCK_IDS:
        order_2_ids.append((order_2_ids[-1] + order_2_ids[-2]) % 16)
    blocks = {
        "uniform": rng.integers(16, size=MAX_BLOCK_IDS),
        "skewed": np.minimum(rng.geometric(0.5, MAX_BLOCK_IDS), 16),
        "by_one": np.arange(MAX_BLOCK_IDS) % 16,
        "by_two": np.array(order_2_ids),
        "all_distinct": rng.permutation(50_000)[:MAX_BLOCK_IDS],
        "late_surprise": np.append(np.zeros(MAX_BLOCK_IDS - 50, int), np.arange(50)),
    }
    encoded = encode_blocks(list(blocks.values()))
    assert all(
        np.array_equal(*pair) for pair in zip(decode_blocks(encoded), blocks.values())
    )
    bits_per_id = {
        name: 8 * len(block) / MAX_BLOCK_IDS for name, block in zip(blocks, encoded)
    }
    assert (
        4 < bits_per_id["uniform"] < 4.3
        and bits_per_id["skewed"] < 2.4
        and bits_per_id["by_one"] < 0.1
        and bits_per_id["by_two"] < 0.1
    )


def test_order_0_model_adapts_within_short_block():
    rng = np.random.default_rng(0)
    block = np.where(rng.random(96) < 0.5, 1000, np.arange(96))
    assert len(encode_blocks([block])[0]) < 117


def test_order_2_model_distinguishes_many_contexts():
    block = np.tile(np.random.default_rng(0).integers(200, size=1024), 8)
    assert 8 * len(encode_blocks([block])[0]) / len(block) < 5


def test_decode_detects_corruption_at_any_byte_offset():
    (block,) = encode_blocks([np.arange(40) % 7])
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_blocks(
                [block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]]
            )


def test_stored_ids_match_reference_tokenizer_in_doc_id_order(
    spark, corpus_dir, documents
):
    stored_rows = rows(
        jobs.store_token_ids(spark, corpus_dir),
        "start",
        "doc_id",
        "n_tokens",
        "ids_crc32",
    )
    tokenized = [
        (doc_id, [*library(jobs.WORD_VOCABULARY)(text), 2])
        for doc_id, text in documents
    ]
    expected = sort_nulls_first(
        (doc_id, len(ids), ids_crc32(ids)) for doc_id, ids in tokenized
    )
    assert sort_nulls_first(row[1:] for row in stored_rows) == expected
    assert [row[1] for row in stored_rows] == [row[0] for row in expected]
    assert [row[0] for row in stored_rows] == list(
        accumulate((row[2] for row in stored_rows), initial=0)
    )[:-1]


def test_sharded_token_files_support_random_access_and_detect_truncation(
    spark, tmp_path
):
    texts = [generate_text(i, 200) for i in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    write_args = (df, str(tmp_path), get_vocabulary_path(jobs.BYTE_VOCABULARY), 70_000)
    write_token_files(*write_args, ids_per_block=100, ids_per_file=3000)
    expected = [[*library(jobs.BYTE_VOCABULARY)(text), 70_000] for text in texts]
    start_offsets = accumulate(map(len, expected), initial=0)
    assert rows(read_token_files(spark, str(tmp_path)), "start", "ids") == list(
        zip(start_offsets, map(packed, expected))
    )
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)

    first_path, *other_paths = sorted((tmp_path / "files").iterdir())
    assert len(other_paths) > 3
    token_file = TokenFile(pa.BufferReader(first_path.read_bytes()))
    assert (
        token_file.read_ids(*token_file.bounds[2:4]).tolist()
        == expected[token_file.doc_ids[2].as_py()]
    )
    with pytest.raises(CorruptBlockError):
        TokenFile(pa.BufferReader(first_path.read_bytes()[:-1]))
