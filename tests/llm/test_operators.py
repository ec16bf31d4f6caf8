"""The corpus operators against plain versions of themselves, on small texts made up for the tests."""

import gzip
import random
import re

import numpy as np
import pytest

from nightledger.llm.components import connected_components
from nightledger.llm.decontamination import contamination
from nightledger.llm.language_model import language_model_scores
from nightledger.llm.mixing import mix_sources
from nightledger.llm.near_duplicates import near_duplicate_groups
from nightledger.llm.near_vectors import near_vector_groups
from nightledger.llm.personal_data import personal_spans, redacted
from nightledger.llm.quality import fit_quality_model, quality_score
from nightledger.llm.repeated_passages import without_repeats
from nightledger.llm.suffix_order import suffix_arrays
from nightledger.llm.transcripts import TranscriptModel, fit_transcript_model, rendered, states_of_turns, transcript_turns
from nightledger.llm.web_archive import normalise_archives, read_archives, write_archives

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, block string, term string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    edited = " ".join("x" if k == 60 else w for k, w in enumerate(base.split()))
    return {0: base, 1: None, 2: "", 3: base.upper(), 4: edited, 5: "one two", 6: "One  two", 7: " \n\t", 8: prose(2, 30000),
            9: prose(3, 50) + " " + " ".join(base.split()[20:50]), 10: "ha " * 300, 11: "é ü " + prose(4, 40), 12: base}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i == 4 else f"s{i % 3}", None, "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_components_are_named_by_their_smallest_node(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 30)] + [(3, 99), (5, 5), (99, 40)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 10 for k in range(10, 31)} | {3: 3, 99: 3, 40: 3}


def test_near_duplicates(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert {i: c for i, (_, c, _) in found.items()} == {i: {3: 0, 4: 0, 12: 0, 6: 5}.get(i, i) for i in texts}
    assert found[0][0] == 116 and found[1][0] == found[7][0] == 0 and found[5][0] == 1 and not found[3][2]


def test_near_duplicates_without_an_id_stay_alone(spark, texts):
    rows = [(i, texts[0]) for i in (None, 7, 8, None, 9)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found if r.doc_id) == [(7, 7, True), (8, 7, False), (9, 7, False)]
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)] * 2


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    assert near_duplicate_groups(none).count() == mix_sources(none).count() == 0
    assert language_model_scores(none, none.doc_id > 0).count() == without_repeats(none).count() == 0
    assert contamination(none, none.selectExpr("doc_id AS item_id", "text")).count() == 0


def test_suffix_arrays_equal_sorting():
    draw = random.Random(5)
    for _ in range(60):
        parts = [[draw.randint(1, draw.choice([1, 2, 9])) for _ in range(draw.randint(0, 40))] + [0] for _ in range(5)]
        starts = np.cumsum([0] + [len(p) for p in parts])
        order = suffix_arrays(np.array(sum(parts, [])), starts)
        for part, start in zip(parts, starts):
            assert (order[start:start + len(part)] - start).tolist() == sorted(range(len(part)), key=lambda i: part[i:])


def test_repeated_passages_go_byte_by_byte(docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 99):
            if data[j:j + 100] in seen:
                gone[j:j + 100] = b"\1" * 100
            seen.add(data[j:j + 100])
        expected[i] = (sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in without_repeats(docs).collect()} == expected


def test_benchmark_passages(docs, spark):
    base = prose(1, 120).split()
    items = spark.createDataFrame([(1, " ".join(base[25:45])), (2, "One, two!"), (3, None), (4, "..."), (5, prose(77, 30))],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in contamination(docs, items).collect()}
    assert (found[0].n_words, found[0].n_hit, found[0]["items"]) == (120, 20, ["1"])
    assert (found[5].n_hit, found[5]["items"], found[5].contaminated) == (2, ["2"], True)
    assert found[9].n_hit == 20 and found[1].n_words == 0 and not found[1].contaminated and not found[8].contaminated


def test_short_benchmark_items_match_nearly(spark):
    items = {1: prose(21, 3), 2: prose(22, 10), 3: prose(23, 14), 4: prose(24, 16), 5: "ha ha ha"}
    texts = {i: " ".join([prose(i, 40), *t.split()[:2], "inserted", *t.split()[2:], prose(i + 9, 40)]) for i, t in items.items()}
    docs = spark.createDataFrame([*texts.items(), (6, "ha " + prose(6, 40))], "doc_id long, text string")
    found = {r.doc_id: (r.n_hit, r.n_near_items) for r in contamination(docs, spark.createDataFrame([*items.items()], "item_id long, text string")).collect()}
    assert found == {i: (14 if i == 4 else 0, 0 if i == 4 else 1) for i in items} | {6: (0, 0)}


def test_personal_data_equals_patterns(spark):
    draw = random.Random(2)
    lines = ["".join(draw.choice("aB1234567890.@+-( ) é") for _ in range(draw.randint(0, 60))) for _ in range(3000)] + [None, "9" * 6000]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    df = spark.createDataFrame([(k, t) for k, t in enumerate(lines)], "k int, text string")
    for row in df.select("text", personal_spans("text").alias("s")).collect():
        for kind, pattern in patterns.items():
            matches = [m for m in re.finditer(pattern, row.text or "") if kind == "email" or 8 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
            assert [(s.start, s.end) for s in row.s if s.kind == kind] == [m.span() for m in matches]
    # Invented credentials and addresses.
    text = "write to a.b@example.org or 10.0.0.1, password=abc123def456ghi"
    clean = spark.createDataFrame([(text,), (None,)], "text string").select(redacted("text")).collect()
    assert [r[0] for r in clean] == ["write to <EMAIL> or <IP>, password=<ACCOUNT>", None]


def test_credentials_are_redacted_in_any_letter_case(spark):
    # Invented credentials.
    names = ["token", "TOKEN", "API_KEY", "Password", "accessToken", "SECRET_VALUE", "Passwd", "Api_Key", "tokenValue"]
    texts = [f'{name}{sign}"abc123def456ghi"' for name in names for sign in ("=", ": ", " = ")]
    clean = spark.createDataFrame([(t,) for t in texts], "text string").select("text", redacted("text").alias("clean")).collect()
    assert {r.text: r.clean for r in clean} == {t: t.replace("abc123def456ghi", "<ACCOUNT>") for t in texts}


def test_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [1.0, None]),
            (8, [1.0, 0.0]), (9, [1.0]), (10, []), (11, [1e30, 3e29])]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert found == {1: (3, 1), 2: (3, 1), 3: (0, 3), 8: (3, 1), 11: (3, 1)} | {i: (0, i) for i in (4, 5, 6, 7, 9, 10)}


def test_archives_round_trip(spark, tmp_path):
    pages = {1: "<p>é</p>\r\n\r\nrest", 2: None, 3: "", 4: "<p>é</p>\r\n\r\nrest", 5: "x" * 300000}
    raw, normal = str(tmp_path / "raw"), str(tmp_path / "normal")
    write_archives(spark.createDataFrame([(i, None, h) for i, h in pages.items()], "page_id long, url string, html string"), raw)
    normalise_archives(spark, raw, normal)
    found = {r.fields["warc-record-id"]: (r.fields["warc-type"], bytes(r.payload).decode()) for r in read_archives(spark, normal).collect()}
    assert found == {f"<urn:page:{i}>": ("revisit", "") if i in (3, 4) else ("response", h or "") for i, h in pages.items()}


def test_archives_of_several_members_keep_every_record(spark, tmp_path):
    # Made-up pages; the second archive is longer than one piece read.
    draw = random.Random(8)
    archives = {"small": ["a", "b", "c"], "large": [draw.randbytes(n).hex() for n in (50000, 40000, 10, 20)]}
    (tmp_path / "raw").mkdir()
    for name, pages in archives.items():
        blocks = [f"HTTP/1.1 200 OK\r\n\r\n{page}" for page in pages]
        members = [gzip.compress(f"WARC/1.0\r\nWARC-Record-ID: <urn:page:{k}>\r\nContent-Length: {len(b)}\r\n\r\n{b}\r\n\r\n".encode())
                   for k, b in enumerate(blocks)]
        (tmp_path / "raw" / f"{name}.warc.gz").write_bytes(members[0] + bytes(5) + b"".join(members[1:]) + bytes(9))
    normalise_archives(spark, str(tmp_path / "raw"), str(tmp_path / "normal"))
    found = {(r.archive, r.fields["warc-record-id"]): bytes(r.payload).decode() for r in read_archives(spark, str(tmp_path / "normal")).collect()}
    assert found == {(name, f"<urn:page:{k}>"): page for name, pages in archives.items() for k, page in enumerate(pages)}


def test_language_model_base_scores(docs, texts):
    scores = {r.doc_id: r for r in language_model_scores(docs, docs.doc_id != 11).collect()}
    words = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    known = [w for i, ws in words.items() if i != 11 for w in ws]
    counts = {w: known.count(w) for w in {*words[5], *words[11]}}
    for i in (1, 5, 11):
        base = sum(np.log10((counts[w] + 1) / (len(known) + len(set(known)) + 1)) for w in words[i])
        assert scores[i].base_score == pytest.approx(base) and scores[i].train_tokens == len(known)


def test_mixture_reads_every_document(docs, texts):
    plan = mix_sources(docs, max_repeats=2).collect()
    assert {r.doc_id for r in plan} == set(texts) and max(r["pass"] for r in plan) <= 3


def test_quality_separates_held_out_texts(spark):
    def made(k: int) -> str:
        return " ".join(w.upper() + "!!" for w in prose(k, 60).split()) if k % 3 == 0 else prose(k, 60)

    docs = spark.createDataFrame([(k, made(k)) for k in range(900)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(600)], "doc_id long, quality int")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(fit_quality_model(docs, labels), "text").alias("s")).collect()}
    assert np.mean([(scores[k] >= 0.7) == (k % 3 > 0) for k in range(600, 900)]) > 0.95
    assert 0 <= scores[900] == scores[901] <= 1


def test_transcripts(spark):
    # Made-up chats with two kinds of speaker markers.
    marks = (("User: ", "Assistant: "), ("Q: ", "A: "))
    turns = [(t, k, role, marks[t % 2][k % 2] + prose(9 * t + k, 8) + "\n" + prose(t, 5))
             for t in range(40) for k, role in enumerate(["user", "assistant"] * 2)]
    labelled = states_of_turns(spark.createDataFrame(turns, "transcript long, turn int, role string, text string"))
    model = fit_transcript_model(labelled)
    assert isinstance(model, TranscriptModel)
    chats = spark.createDataFrame([("Human: hi\nthere\nAI: hello",), (None,), ("",)], "text string")
    found = [r[0] for r in chats.select(rendered(transcript_turns(model, "text"))).collect()]
    assert found == ["<|user|>\nhi\nthere\n<|end|>\n<|assistant|>\nhello\n<|end|>", "", ""]
