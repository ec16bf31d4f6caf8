"""Token ids of texts, by a tokenizer file of the ``tokenizers`` library.

Byte-level tokenizers treat every word by itself. For them each different word of a block
of texts is encoded once and its ids are put wherever it stands, which gives the same ids
as encoding the whole text.
"""

from __future__ import annotations

import json
import sys
import types
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger._workers import ship_by_value
from nightledger.llm.textbytes import text_blocks, text_bytes

ship_by_value(__name__)

# Words whose ids a worker process remembers; when there are more, it starts afresh.
WORDS_HELD = 500_000
LINES_AT_ONCE = 10_000

_LETTER, _DIGIT, _MARK, _QUOTE, _SPACE, _BREAK = range(1, 7)


def _kinds() -> np.ndarray:
    """The kind of each byte; 0 for those of characters outside ASCII and for controls."""
    kinds = np.zeros(256, np.uint8)
    kinds[0x21:0x7F] = _MARK
    kinds[[*range(65, 91), *range(97, 123)]] = _LETTER
    kinds[48:58] = _DIGIT
    kinds[0x27], kinds[0x20], kinds[9:14] = _QUOTE, _SPACE, _BREAK
    return kinds


def _borders() -> np.ndarray:
    """Pairs of kinds (first * 8 + second) between which a word always ends. A quotation mark
    may belong to the letters after it, and a space belongs to what follows."""
    ends = np.zeros((8, 8), bool)
    for a in (_LETTER, _DIGIT, _MARK, _QUOTE, _BREAK):
        for b in (_LETTER, _DIGIT, _MARK, _QUOTE, _BREAK):
            ends[a, b] = a != b
    ends[_QUOTE, [_LETTER, _MARK]] = ends[_MARK, _QUOTE] = False
    return ends.ravel()


_KINDS, _BORDERS = _kinds(), _borders()
# Bytes that cannot begin white space: the last space or break before one of them stands apart from those before it.
_SOLID = np.isin(_KINDS, (_LETTER, _DIGIT, _MARK, _QUOTE)) | (np.arange(256) > 0xC2) & ~np.isin(np.arange(256), (0xE1, 0xE2, 0xE3))


def encodes_word_by_word(settings: dict) -> bool:
    """Whether a tokenizer file describes a byte-level tokenizer that splits texts into words."""
    split = settings.get("pre_tokenizer") or {}
    return (settings.get("normalizer") is None and settings["model"].get("type") == "BPE" and not settings["model"].get("dropout")
            and not settings["model"].get("ignore_merges") and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space"))


def _letters() -> np.ndarray:
    """The character by which byte-level vocabularies write each byte: itself if it is visible,
    otherwise the next one from U+0100 on."""
    visible = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
    return np.where(visible, np.arange(256), 0xFF + np.cumsum(~visible)).astype("<u2")


def _runs() -> np.ndarray:
    """A bit for each byte: of a letter (ASCII, U+00C0 to U+027F but for two signs, U+0400 to U+047F),
    a digit, a mark, or anything else."""
    bits = np.full(256, 8, np.uint8)
    for kind, bit in ((_LETTER, 1), (_DIGIT, 2), (_MARK, 4)):
        bits[_KINDS == kind] = bit
    bits[[*range(0x80, 0xC0), *range(0xC3, 0xCA), 0xD0, 0xD1]] = 1
    return bits


_LETTERS, _RUNS = _letters(), _runs()


def single_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the pieces that start at ``starts`` are letters, digits or marks alone, perhaps after
    one space: no tokenizer of the kind splits them."""
    bits = _RUNS[data]
    bits[:-1][(data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))] = 8
    bits[starts[data[starts] == 0x20]] = 0
    return np.isin(np.bitwise_or.reduceat(bits, starts), (1, 2, 4))


class TextEncoder:
    """Encodes columns of texts with one tokenizer."""

    def __init__(self, settings: str, held: dict[bytes, bytes]):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.held, parsed = Tokenizer.from_str(settings), held, json.loads(settings)
        self.by_word = encodes_word_by_word(parsed)
        self.extra = [t["content"].encode() for t in parsed.get("added_tokens") or []]
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.lengths[number] = len(token)
        # The same model for words that are cut out and written in its letters already.
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, ids: np.ndarray, stops: np.ndarray, gap: int) -> list[bytes]:
        """The ids of each line of a text, given where the lines stop and how many ids part them."""
        last = np.searchsorted(np.cumsum(self.lengths[ids]), stops, "right")
        first, raw = np.concatenate(([0], last[:-1] + gap)), ids.tobytes()
        return list(map(raw.__getitem__, map(slice, (4 * first).tolist(), (4 * last).tolist())))

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words. Single ones go straight to the model, as the lines of one text."""
        for start in range(0, len(words), LINES_AT_ONCE):
            some = words[start:start + LINES_AT_ONCE]
            sizes = np.fromiter(map(len, some), np.int64, len(some))
            data = np.frombuffer(b"".join(some), np.uint8)
            single = single_words(data, np.cumsum(sizes) - sizes)
            chosen = list(compress(some, single))
            if chosen:
                stops = np.cumsum(sizes[single])
                text = _LETTERS[np.frombuffer(b"\n".join(chosen), np.uint8)]
                text[stops[:-1] + np.arange(len(chosen) - 1)] = 10
                coded = self.words.encode_batch_fast([text.tobytes().decode("utf-16-le")], add_special_tokens=False)[0]
                self.held.update(zip(chosen, self._cut(np.array(coded.ids, np.uint32), stops, 0), strict=True))
            if not single.all():
                self._learn_pieces(list(compress(some, ~single)))

    def _learn_pieces(self, words: list[bytes]) -> None:
        """Encode what the tokenizer may split further. Pieces that neither begin nor end with a
        break are encoded as the lines of one text."""
        lines, others = [], []
        for word in words:
            core = word[1:] if word[:1] == b" " else word
            solid = core and _KINDS[core[0]] not in (_SPACE, _BREAK) and _KINDS[core[-1]] not in (_SPACE, _BREAK)
            if solid and not core.isascii():
                text = core.decode()
                solid = not (text[0].isspace() or text[-1].isspace())
            (lines if solid else others).append(word)
        self.held.update(zip(others, self._plain([w.decode() for w in others]), strict=True))
        if lines:
            ids = np.frombuffer(self._plain([b"\n".join(lines).decode()])[0], np.uint32)
            stops = np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)) + 1) - 1
            self.held.update(zip(lines, self._cut(ids, stops, 1), strict=True))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start. A NULL has none."""
        data, starts = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), starts
        raw = data.tobytes()
        if not self.by_word or any(token in raw for token in self.extra):
            found = self._plain([t.as_py() or "" for t in column])
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            return np.frombuffer(b"".join(found), np.uint32), np.concatenate(([0], np.cumsum(sizes)))
        kinds = _KINDS[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = _BORDERS[kinds[:-1] * np.uint8(8) + kinds[1:]]
        lead = (kinds[:-1] >= _SPACE) & _SOLID[data[1:]]
        inner = starts[(starts > 0) & (starts < len(data))]
        lead[inner - 1] = False
        cut[:-2] |= lead
        cut[starts] = True
        edges = np.flatnonzero(cut)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        _, offsets, different = coded.dictionary.buffers()
        offsets, different = np.frombuffer(offsets, np.int64)[:len(coded.dictionary) + 1].tolist(), different.to_pybytes()
        spelt = [different[a:b] for a, b in zip(offsets, offsets[1:])]
        if len(self.held) > WORDS_HELD:
            self.held.clear()
        pieces = list(map(self.held.get, spelt))
        new = [k for k, piece in enumerate(pieces) if piece is None]
        self._learn([spelt[k] for k in new])
        for k in new:
            pieces[k] = self.held[spelt[k]]
        ends = np.cumsum([0, *map(len, pieces)])
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(pieces))])
        _, ends, ids = found.take(coded.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[:len(edges)] // 4
        return np.frombuffer(ids, np.uint32)[:ends[-1]], ends[np.searchsorted(edges, starts)]


def _remembered(settings: str) -> TextEncoder:
    """The worker process's own encoder, which outlives a task with the words it has learnt."""
    store = sys.modules.setdefault("nightledger_text_encoder", types.ModuleType("nightledger_text_encoder"))
    if getattr(store, "settings", None) != settings:
        store.settings, store.encoder = settings, TextEncoder(settings, {})
    return store.encoder


def id_type(settings: str) -> str:
    """The smallest unsigned little-endian type that holds every id of a tokenizer file."""
    parsed = json.loads(settings)
    vocabulary = parsed["model"]["vocab"]
    last = max([len(vocabulary), *(vocabulary.values() if isinstance(vocabulary, dict) else ()),
                *(t["id"] for t in parsed.get("added_tokens") or [])])
    return "<u2" if last < 1 << 16 else "<u4"


def _encoder(settings: str, end: int, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _remembered(settings)
        for batch in text_blocks(batches, limit=1 << 21):
            ids, starts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, starts[1:], end)
            sizes = np.dtype(kind).itemsize * np.concatenate(([0], np.cumsum(np.diff(starts) + 1)))
            column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes) - 1,
                                                      [None, pa.py_buffer(sizes), pa.py_buffer(ids.astype(kind))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column.cast(pa.binary())], ["doc_id", "ids"])

    return encode


def token_ids(docs: DataFrame, settings: str, end: int = 0) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs(doc_id, text)``: its ids in the type that
    :func:`id_type` names, followed by ``end``. A NULL or empty text has only that one.
    ``settings`` is the content of a tokenizer file."""
    return docs.select("doc_id", "text").mapInArrow(_encoder(settings, end, id_type(settings)), "doc_id bigint, ids binary")
