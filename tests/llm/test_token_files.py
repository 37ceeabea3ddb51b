import random
import struct
import zlib
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose
from workferry.llm.token_files import read_token_files, write_token_files
from workferry.llm.tokenizing import TokenEncoder, resolve_tokenizer_file

TEXT_FRAGMENTS = [*"aZ'sé1.Σİ漢😀 \t\n\x0b\x1c\x85 ́ \0", "<|endoftext|>", "  ", "'ll"]


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(resolve_tokenizer_file("word_bpe_49k.json"), word_wise=True)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_word_wise_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["left out", *texts])[1:])
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize(
    "text, needs_offsets",
    [
        ("It's GRÖSSER, e\u0301\xa0İ \u2003 Жук 漢😀 <|endoftext|>", False),
        ("ΟΔΟΣ a\x1cb c", True),
    ],
)
def test_falls_back_to_offsets_only_when_tokens_do_not_match_words(
    monkeypatch, text, needs_offsets
):
    fresh_encoder = TokenEncoder(
        resolve_tokenizer_file("word_bpe_49k.json"), word_wise=True
    )
    fallback_spy = Mock(wraps=fresh_encoder._spell_by_offsets)
    monkeypatch.setattr(fresh_encoder, "_spell_by_offsets", fallback_spy)
    words = text.split(" ")
    ids, offsets = fresh_encoder.encode(pa.array(words))
    expected = [
        fresh_encoder.tokenizer.encode(word, add_special_tokens=False).ids
        for word in words
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected
    assert fallback_spy.called == needs_offsets


def test_word_wise_mode_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        TokenEncoder(resolve_tokenizer_file("byte_bpe_50k.json"), word_wise=True)


@pytest.mark.parametrize(
    "name, word_wise", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_files_round_trip_all_rows_in_order(
    spark, tmp_path, many_tasks, name, word_wise
):
    rng = random.Random(5)
    texts = [
        *(prose(rng, rng.randint(1, 300)) for _ in range(60)),
        prose(rng, 40_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[0]] * 40 + [(None, "no id")]
    write_token_files(
        make_documents_df(spark, rows),
        tmp_path,
        TokenEncoder(resolve_tokenizer_file(name), word_wise),
        1,
        2000,
    )

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    expected = []
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        start += len(ids)
    # An orphaned file from a failed task attempt is not in the manifest, so it must be ignored.
    (tmp_path / "tokens" / "00000000-000000-abandoned.rans").write_bytes(b"half a file")
    actual = sorted(
        read_token_files(spark, tmp_path).collect(), key=lambda row: row.start
    )
    assert list(map(tuple, actual)) == expected


@pytest.mark.parametrize("place", [0, 25, -20])
def test_reading_corrupt_file_raises(spark, tmp_path, encoder, place):
    write_token_files(
        make_documents_df(spark, [(1, prose(random.Random(6), 3000))]),
        tmp_path,
        encoder,
        1,
    )
    (path,) = (tmp_path / "tokens").iterdir()
    data = bytearray(path.read_bytes())
    data[place] ^= 4
    path.write_bytes(data)
    with pytest.raises(PythonException, match=f"CorruptTokenFile: {path.name}"):
        read_token_files(spark, tmp_path).collect()


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tmp_path, encoder):
    write_token_files(make_documents_df(spark, []), tmp_path, encoder, 1)
    assert read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), tmp_path, encoder, 1)
