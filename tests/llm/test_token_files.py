import os
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daywright.errors import TableNotFound, TargetExists
from daywright.llm import jobs, range_coder, tokenizing
from daywright.llm.range_coder import EncodedBlocks, CorruptDataError, decode, encode
from daywright.llm.token_files import read_token_files, write_token_files
from daywright.llm.tokenizing import TextEncoder
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text
from tests.stops import fail_first_attempt

EDGE_CASE_STRINGS = [*"aZé'sll1,.-  \n\n\t\r\0\x1f\x85\xa0    　à😀中", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_NAME))


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return TextEncoder(Path(tokenizer_file).read_text("utf-8"))


def trace_memory(func):
    """Return the result of ``func()`` and the current and peak bytes held by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), *tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_per_word_tokenization_matches_tokenizers_library(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in encoded.rows()] == list(map(plain_ids, texts))


def test_tokenization_is_correct_after_cache_eviction(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED_BYTES", 100)
    for text in (generate_text(seed, 100) for seed in range(3)):
        assert encoder.encode(pa.array([text])).values.tolist() == plain_ids(text)


def test_word_cache_size_limit_includes_token_ids(tokenizer_file, monkeypatch):
    max_bytes = 1 << 19
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED_BYTES", max_bytes)
    encoder = TextEncoder(Path(tokenizer_file).read_text("utf-8"))
    texts = [
        pa.array(["".join(f" {batch_id}x{n}" for n in range(1000))])
        for batch_id in range(50)
    ]
    _, retained_bytes, _ = trace_memory(
        lambda: [len(encoder.encode(text).values) for text in texts]
    )
    assert retained_bytes < max_bytes


def test_cache_eviction_retains_reused_words(tokenizer_file, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED_BYTES", 10_000)
    encoder = TextEncoder(Path(tokenizer_file).read_text("utf-8"))
    cache_misses = []
    tokenize_words = encoder._ask_together
    encoder._ask_together = lambda words: cache_misses.extend(
        words.to_pylist()
    ) or tokenize_words(words)
    for batch_id in [*range(20), 0]:
        text = " often" + "".join(f" {batch_id}x{n}" for n in range(100))
        assert encoder.encode(pa.array([text])).values.tolist() == plain_ids(text)
    assert (cache_misses.count(b" often"), cache_misses.count(b" 0x0")) == (1, 2)


def test_tokenization_peak_memory_per_token_is_bounded(encoder, plain_ids):
    text = "".join(f" q{n}z{n}j" for n in range(500))
    texts = pa.array([text] * 1000)
    ids, _, peak_bytes = trace_memory(lambda: encoder.encode(texts))
    assert np.array_equal(ids.values, np.tile(plain_ids(text), 1000))
    assert peak_bytes < 12 * len(ids.values)


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_file):
    tokenizer_json = (
        Path(tokenizer_file).with_name("word_bpe_49k.json").read_text("utf-8")
    )
    text = "It's  A,\nb."
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert (
        TextEncoder(tokenizer_json).encode(pa.array([text])).values.tolist() == expected
    )


@settings(deadline=None)
@given(st.data(), st.sampled_from([1, 3, 50_257, 1 << 22]), st.integers(1, 70))
def test_range_coder_round_trips_arbitrary_ids(data, vocab_size, block_size):
    ids = (
        data.draw(st.lists(st.integers(0, vocab_size - 1), min_size=1, max_size=100))
        * 2
    )
    encoded = encode(np.array(ids), vocab_size, block_size)
    assert decode(encoded, len(ids), vocab_size, block_size).tolist() == ids


def test_each_context_order_improves_compression():
    def measure_bits_per_id(ids):
        encoded = encode(ids, 50_000)
        assert np.array_equal(decode(encoded, len(ids), 50_000), ids)
        return 32 * len(encoded.words.values) / len(ids)

    rng = np.random.default_rng(0)
    assert measure_bits_per_id(rng.integers(50_000, size=4096)) == pytest.approx(
        15.6, abs=0.2
    )
    assert measure_bits_per_id(rng.integers(16, size=4096)) == pytest.approx(
        4, abs=0.25
    )
    # Order 1: every second id is determined by the previous id.
    assert (
        measure_bits_per_id((rng.integers(64, size=(2048, 1)) + [0, 100]).ravel()) < 5
    )
    # Order 2: every id is determined by the previous two ids, but not by the previous id alone.
    assert measure_bits_per_id(np.resize([0, 0, 1, 1], 4096)) < 0.2


def test_range_coder_peak_memory_per_token_is_bounded():
    ids = np.random.default_rng(0).integers(500, size=300 * 4096 - 7, dtype=np.uint16)
    encoded, _, peak_bytes = trace_memory(lambda: encode(ids, 50_000))
    assert np.array_equal(decode(encoded, len(ids), 50_000), ids)
    assert peak_bytes < 18 * len(ids)


def test_blocks_are_decoded_and_verified_independently(monkeypatch):
    monkeypatch.setattr(range_coder, "LANES", 4)
    ids = np.random.default_rng(0).zipf(1.3, 950) % 1000
    words, checksums = encoded = encode(ids, 1000, 100)
    assert np.array_equal(decode(encoded, 950, 1000, 100), ids)
    words.values[words.offsets[2] + 3] ^= 1 << 20
    with pytest.raises(CorruptDataError, match=r"\[2\]"):
        decode(encoded, 950, 1000, 100)
    intact_block = EncodedBlocks(words.take(np.array([3])), checksums[3:4])
    assert np.array_equal(decode(intact_block, 100, 1000, 100), ids[300:400])


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, setting, tokenizer_file, plain_ids, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        *[(3, "twice")] * 2,
        (4, generate_text(0, 400_000)),
    ]
    rows += [(2**40 + n, generate_text(n, n, "cc")) for n in range(30)]
    path = str(tmp_path / "a folder")
    docs = documents(spark, rows[::-1]).withColumnRenamed("lang", "text_hash")
    write_token_files(fail_first_attempt(docs), path, tokenizer_file, end_id=2)
    offset = 0
    stored_rows = read_token_files(spark, path).toArrow().sort_by("start").to_pylist()
    for (doc_id, text), actual in zip(rows, stored_rows, strict=True):
        ids = [*plain_ids(text), 2]
        checksum = zlib.crc32(np.array(ids, "<u4"))
        assert list(actual.values()) == [doc_id, offset, len(ids), checksum, ids]
        offset += len(ids)


@pytest.mark.parametrize("place", [25, -12])
def test_corrupt_shard_fails_checksum_validation(
    spark, tokenizer_file, tmp_path, place
):
    write_token_files(
        documents(spark, [(1, generate_text(1, 50))]), str(tmp_path), tokenizer_file, 2
    )
    (shard,) = (tmp_path / "shards").iterdir()
    content = bytearray(shard.read_bytes())
    content[place] ^= 0x10
    shard.write_bytes(content)
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_dataset_is_written_and_cannot_be_overwritten(
    spark, tokenizer_file, tmp_path
):
    with pytest.raises(TableNotFound):
        read_token_files(spark, str(tmp_path))
    assert jobs.store_as_tokens(documents(spark, []), str(tmp_path)).isEmpty()
    with pytest.raises(TargetExists):
        write_token_files(documents(spark, []), str(tmp_path), tokenizer_file, 2)


def test_sample_data_round_trips(spark, sample_dir, plain_ids):
    docs = jobs.read_corpus_table(spark, sample_dir, "documents")
    expected = []
    offset = 0
    for doc_id, text in collect_sorted_rows(docs.select("doc_id", "text")):
        ids = np.array([*plain_ids(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(jobs.token_files(spark, sample_dir)) == expected
