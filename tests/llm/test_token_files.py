"""Token files against encoding whole texts. All texts are made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from nightledger.llm import token_files
from nightledger.llm.rans import BLOCK, Coder, scaled_frequencies
from nightledger.llm.tokenised import TextEncoder, single_words
from nightledger.llm.token_files import read_token_files, tokenizer_settings, write_token_files

PARTS = [*"ab'st re09.,\n\t éñЖ😀!<|-", "　", " ", " ", "\u0085", "\x1c", "\r\n", " \n", "'s", "don't", "endoftext", "中文", "Word"]


@pytest.fixture(scope="module")
def settings():
    return tokenizer_settings()


def _whole(settings, texts):
    return [e.ids for e in Tokenizer.from_str(settings).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_words_encoded_alone_give_the_ids_of_whole_texts(settings):
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(20000)]
    encoder = TextEncoder(settings, {})
    assert encoder.by_word
    for some in (texts, ["plain <|endoftext|> text", None, "", " "]):
        ids, starts = encoder.encode(pa.array(some, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == _whole(settings, some)


def test_only_undivided_words_skip_the_splitting_of_texts(settings):
    undivided = [" word", "Größe", " мир", " 2024", "!?"]
    divided = ["don't", "a×b", "a÷", " ", "\n", "  x", "é.", "中1", "x2"]
    pieces = [w.encode() for w in undivided + divided]
    starts = np.cumsum([0, *map(len, pieces)])[:-1]
    assert single_words(np.frombuffer(b"".join(pieces), np.uint8), starts).tolist() == [True] * 5 + [False] * 9
    encoder, plain = TextEncoder(settings, {}), Tokenizer.from_str(settings)
    encoder.tokenizer = None  # undivided words do not need it
    encoder._learn(pieces[:5])
    assert [np.frombuffer(encoder.held[w.encode()], np.uint32).tolist() for w in undivided] == [plain.encode(w).ids for w in undivided]


@pytest.mark.parametrize("ids", [np.zeros(1, int), np.arange(50000), np.random.default_rng(1).zipf(1.3, 3 * BLOCK + 7) % 50257])
def test_coded_ids_come_back(ids):
    frequencies = scaled_frequencies(np.bincount(ids))
    coder = Coder(frequencies)
    states, sizes, words = coder.encode(ids)
    assert (coder.decode(states, sizes, words).ravel()[:len(ids)] == ids).all()
    # the last block can be decoded alone, from its checkpoint
    alone = coder.decode(states[-1:], sizes[-1:], words[len(words) - sizes[-1]:])
    assert (alone[0, :len(ids) - BLOCK * (len(sizes) - 1)] == ids[BLOCK * (len(sizes) - 1):]).all()


def test_files_hold_every_document_in_order(spark, settings, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "IDS_A_FILE", 4000)
    texts = ["some words here", "", None, "long text " * 5000, "é\n\nü", *(f"document {k}" for k in range(500))]
    docs = [(3 * k - 9, t, k) for k, t in enumerate(texts)] + [(None, "no id", 0)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, ids int").repartition(5)
    write_token_files(frame, str(tmp_path / "files"), settings)
    found = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: (r.file, r.place))
    assert len({r.file for r in found}) > 1
    assert [r.doc_id for r in found] == [None, *(d for d, _, _ in docs[:-1])]
    want = _whole(settings, ["no id", *texts])
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == [[*ids, 0] for ids in want]
    assert [r.n_tokens for r in found] == [len(ids) + 1 for ids in want]


def test_damage_is_noticed():
    ids = np.arange(20000) % 300
    coder = Coder(scaled_frequencies(np.bincount(ids)))
    data = bytearray(token_files._section(coder, 0, 0, [7], [ids.astype("<u4").tobytes()], "<u4"))
    head, body = next(token_files._sections(memoryview(bytes(data))))
    docs, sizes, back = token_files._unpacked(coder, head, body)
    assert docs == [7] and sizes.tolist() == [20000] and zlib.crc32(back) == zlib.crc32(ids.astype("<u4"))
    data[len(data) // 2] ^= 1
    head, body = next(token_files._sections(memoryview(bytes(data))))
    with pytest.raises(ValueError, match="damaged"):
        token_files._unpacked(coder, head, body)


def test_empty_table(spark, settings, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path / "files"), settings)
    assert read_token_files(spark, str(tmp_path / "files")).count() == 0
