"""Test Elias-Fano encoding and token files: lossless round trips, encoded size and random access."""

import math
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopreach.llm import tokenizing
from stopreach.llm.elias_fano import EliasFano
from stopreach.llm.queries import TOKENIZER_FILE, token_report
from stopreach.llm.token_files import (
    TokenFile,
    serialize_token_file,
    read_token_files,
    write_token_files,
)
from stopreach.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_unique_text,
    read_texts,
)
from tests.support.compare import assert_rows_equal


def _get_vocabulary_path(name: str = TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1, max_size=40),
    st.integers(1, 20),
    st.data(),
)
def test_elias_fano_round_trips_any_slice(gaps, n_repeats, data):
    values = np.cumsum(gaps * n_repeats)
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    assert (
        EliasFano.encode(values).values(start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_elias_fano_size_is_near_theoretical_minimum():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    encoded = EliasFano.encode(values)
    bits_per_value = 8 * len(encoded.low + encoded.high + encoded.samples) / len(values)
    assert bits_per_value < math.log2(math.e * values[-1] / len(values)) + 1


def test_token_file_round_trips_tokens_and_doc_ids():
    doc_ids = [2**63 - 1, None, -(2**63), 5]
    token_ids = [[70_000, 1], [], [1], list(range(600))]
    content = b"".join(
        serialize_token_file(
            pa.array(doc_ids), [np.array(ids, "<u4").tobytes() for ids in token_ids], 4
        )
    )
    assert [ids.tolist() for ids in TokenFile(content)] == token_ids and TokenFile(
        content
    ).doc_ids().to_pylist() == doc_ids
    with pytest.raises(ValueError, match="complete"):
        TokenFile(content[:-1])


def test_per_word_encoding_matches_full_text_encoding_with_full_cache(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 1000)
    text_encoder, word_encoder = (
        TextEncoder(_get_vocabulary_path(), 1, by_word) for by_word in (False, True)
    )

    @settings(deadline=None)
    @given(
        st.lists(st.text(st.characters(codec="utf-8") | st.sampled_from(" \n\t's1Σ́")))
    )
    def assert_encodings_match(texts):
        assert word_encoder.encode(pa.array(texts, pa.string())) == text_encoder.encode(
            pa.array(texts, pa.string())
        )

    assert_encodings_match()


def test_report_matches_full_text_tokenization(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(_get_vocabulary_path())
    texts = dict(sorted(read_texts(corpus_dir).items()))
    token_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for text in texts.values()
    ]
    checksums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in token_ids]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_rows_equal(token_report(spark, corpus_dir), expected)


def test_texts_round_trip_across_many_small_files(spark, tmp_path, at_any_size):
    texts = [*EDGE_CASE_TEXTS, *(make_unique_text(n, n) for n in range(80))]
    output_dir = str(tmp_path / "two words")
    encoder = TextEncoder(_get_vocabulary_path("byte_bpe_50k.json"), end_id=70_000)
    manifest_df = write_token_files(
        documents(spark, texts), output_dir, encoder, file_bytes=4000
    )
    rows = collect_sorted_by_id(read_token_files(spark, output_dir))
    tokenizer = Tokenizer.from_file(_get_vocabulary_path("byte_bpe_50k.json"))
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert [
        tokenizer.decode(ids[:-1], skip_special_tokens=False) for ids in token_ids
    ] == [text or "" for text in texts]
    assert [row.start for row in rows] == list(
        accumulate(map(len, token_ids[:-1]), initial=0)
    )
    assert {ids[-1] for ids in token_ids} == {70_000} and manifest_df.count() > 10
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, texts), output_dir, encoder)
