"""Test Simple-8b round trips and compare token files with full-text tokenization."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridetide.llm import queries, simple8b, text_encoder
from ridetide.llm.text_encoder import TextEncoder
from ridetide.llm.token_files import read_token_files, write_token_files
from ridetide.session import session_settings
from tests.llm.support import make_doc, make_edge_case_documents, generate_text, table
from tests.support import collect_records

RUN_LENGTHS = st.sampled_from([1, 2, 7, 59, 300, 1100])
RUNS = st.lists(st.tuples(st.integers(0, 32), RUN_LENGTHS), max_size=8)


@settings(deadline=None, database=None)
@given(RUNS, st.randoms())
def test_pack_round_trips_arbitrary_ids_and_slices(runs, slice_rng):
    id_rng = np.random.default_rng(0)
    ids = np.array(
        [i for bits, n in runs for i in id_rng.integers(2**bits, size=n)], np.uint32
    )
    packed = simple8b.pack(ids)
    start, end = sorted(slice_rng.randint(0, len(ids)) for _ in range(2))
    assert packed.take(0, len(ids)).tolist() == ids.tolist()
    assert packed.take(start, end).tolist() == ids[start:end].tolist()


def test_packed_word_layout_has_selector_incremented_ids_and_escapes():
    packed = simple8b.pack(np.array([30_000, 2**32 - 1, 20_000, 10_000], np.uint32))
    assert packed.words.tolist() == [
        12 << 60 | 10_001 << 45 | 20_001 << 30 | 0 << 15 | 30_001
    ]
    assert packed.escapes.tolist() == [2**32 - 1]
    assert packed.block_offsets.tolist() == [[0, 0], [1, 1]]


def test_words_are_packed_greedily_within_block_boundaries():
    packed = simple8b.pack(np.zeros(simple8b.BLOCK_IDS + 120, np.uint32))
    assert simple8b.COUNTS[packed.words >> np.uint64(60)].tolist() == [
        *[240] * 4,
        60,
        4,
        120,
    ]


@pytest.mark.parametrize("remembered", [0, 50, 10**6])
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer_dir, monkeypatch, remembered
):
    monkeypatch.setattr(text_encoder, "MAX_REMEMBERED_WORDS", remembered)
    tokenizer_path = str(tokenizer_dir / queries.TOKENIZER_FILE)
    word_encoder = TextEncoder(tokenizer_path, by_word=True)
    full_encoder = TextEncoder(tokenizer_path)
    symbols = " ".join(
        f"{chr(code)} a{chr(code)}B {chr(code)}'s" for code in range(0x250)
    )
    batches = [
        [generate_text(20, 1)],
        [row["text"] for row in make_edge_case_documents()],
        [symbols],
        [None],
        [],
    ]
    for texts in [pa.array(batch, pa.string()) for batch in batches * 2]:
        for actual, expected in zip(
            word_encoder.encode(texts), full_encoder.encode(texts)
        ):
            assert actual.tolist() == expected.tolist()


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(str(tokenizer_dir / "byte_bpe_50k.json"), by_word=True).encode(
            pa.array(["a"])
        )


def test_multiple_files_form_one_stream_ordered_by_doc_id(
    spark, folder_with, tokenizer_dir
):
    rows = [
        make_doc(i * 37 % 200, generate_text(40, i)) for i in range(200)
    ] + make_edge_case_documents()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_records(queries.token_stream(spark, folder_with(rows)))
    actual.sort(key=lambda row: row["start"])
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    expected = []
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        expected.append((row["doc_id"], len(ids), zlib.crc32(np.array(ids, "<u4"))))
    assert Counter(
        (r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in actual
    ) == Counter(expected)
    doc_ids = [row["doc_id"] for row in actual]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(r["n_tokens"] for r in actual[:-1]),
    ]


def test_read_ignores_orphaned_files_and_detects_corruption(
    spark, tmp_path, tokenizer_dir
):
    folder = tmp_path / "the tokens"
    encoder = TextEncoder(str(tokenizer_dir / "byte_bpe_50k.json"))
    write_token_files(
        table(spark, [make_doc(1, "Hello world")]), str(folder), encoder, end_id=50_256
    )
    (file,) = folder.glob("*.s8b")
    content = file.read_bytes()
    (folder / "part-000000-of-a-lost-task.s8b").write_bytes(content)
    (row,) = read_token_files(spark, str(folder)).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [15_496, 995, 50_256]
    # Deliberately corrupt the file.
    for corrupted, error_message in (
        (content[:-1] + b"\x07", "is damaged"),
        (b"", "does not hold"),
    ):
        file.write_bytes(corrupted)
        with pytest.raises(Exception, match=error_message):
            read_token_files(spark, str(folder)).collect()


def test_empty_input_returns_no_tokens(spark, folder_with):
    assert queries.token_stream(spark, folder_with([])).collect() == []
