"""The corpus operators against brute force, exact round trips and held-out labels.

All texts, labels and pages here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from webtrail.llm.code_search import nearest_codes, sign_code
from webtrail.llm.contamination import contamination
from webtrail.llm.language import identify_languages
from webtrail.llm.main_text import extract_main_text, main_text, text_blocks, trained_tree
from webtrail.llm.near_duplicates import near_duplicates
from webtrail.llm.packing import Packer, WordIds, pack_documents
from webtrail.llm.quality import score_quality
from webtrail.llm.repeated_text import remove_repeats
from webtrail.llm.toxicity import FuzzyLexicon, score_toxicity

RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdefghiklmnoprstu", k=RNG.randint(2, 8))) for _ in range(400)]
ODD = [None, "", " \n ", "word", "Zwei Wörter", "x" * 3000, "ab " * 900]


def prose(words, rng=RNG):
    return " ".join(rng.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def texts():
    base = [prose(120) for _ in range(12)]
    edited = [" ".join("new" if i == 60 else w for i, w in enumerate(t.split())) for t in base[:6]]
    shared = prose(90)
    return [*ODD, *base, *edited, base[7], base[7], *(f"{prose(30)} {shared} {prose(30)}" for _ in range(4))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1, i) for i, t in enumerate(texts)], "doc_id long, text string, term string, size int, component_id long").repartition(3)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_duplicates(spark, docs, texts, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, docs).collect()}
    assert got == {i: (len(s), part[i], part[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates(spark, empty).count() == 0


def test_repeated_text(spark, docs, texts, empty):
    data = [(t or "").encode() for t in texts]
    starts = {}
    for text in data:
        for i in range(len(text) - 399):
            starts[text[i : i + 400]] = starts.get(text[i : i + 400], 0) + 1
    expected = {}
    for doc, text in enumerate(data):
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if starts[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        expected[doc] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(spark, docs).collect()} == expected
    assert remove_repeats(spark, empty).count() == 0


def test_text_that_repeats_only_within_itself(spark):
    for text in ("x" * 3000, "ab" * 700):
        got = remove_repeats(spark, spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
        assert (got.n_removed, got.n_spans) == (len(text), 1)


def test_contamination(spark, docs, texts):
    items = [(1, " ".join(texts[8].split()[20:50])), (2, "Zwei wörter"), (2, "Zwei wörter"), (3, None), (4, "word"), (5, prose(20))]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    expected = {}
    for doc, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            wanted = split(passage)
            size = min(13, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        expected[doc] = (len(words), len(hit), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words))
    got = contamination(spark, docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.items_sha256, r.contaminated) for r in got.collect()} == expected


def test_contamination_counts_edited_passages_without_an_exact_window(spark):
    passage = prose(20, random.Random(5)).split()
    edited = " ".join([*passage[:10], "edited", *passage[11:]])
    docs = [(1, edited), (2, " ".join(passage[6:])), (3, " ".join(passage[6:])), (4, prose(30, random.Random(6)))]
    got = contamination(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r.n_near_items) for r in got.collect()} == {1: (0, 1), 2: (14, 1), 3: (14, 1), 4: (0, 0)}


def test_contamination_finds_edited_passages_whatever_word_is_edited(spark):
    rng = random.Random(7)
    passage = rng.sample(WORDS, 20)
    change = lambda *places: [f"edited{i}" if i in places else word for i, word in enumerate(passage)]
    inserted, repeated = [*passage[:9], "more", *passage[9:]], [*passage[:10], "then", *passage[:10]]
    texts = [change(10), change(3, 7, 11, 15), change(2, 5, 8, 11, 14, 17), [*inserted[:4], *inserted[5:]], passage[:12], repeated]
    docs = [(i, " ".join([*rng.sample(WORDS, 9), "before", *text, "after"])) for i, text in enumerate(texts)]
    for doc in docs:  # each alone, so that no other document posts the edited words
        got = contamination(spark, spark.createDataFrame([doc], "doc_id long, text string"), spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string"))
        assert [(r.n_hit, r.n_near_items) for r in got.collect()] == [(0, int(doc[0] in (0, 1, 3)))], doc


def test_packing_holds_every_token_once(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, tokens=256, segments=8).collect()
    for doc, text in enumerate(texts):
        ids = b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        at = 0
        for row in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            assert row.start == at and row.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + row.length)])
            at += row.length
        assert 4 * at == len(ids)
    sequences = {}
    for row in sorted(rows, key=lambda r: r.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert all(size == 256 or size & (size - 1) == 0 for size in sequences.values())


def test_added_tokens_in_a_text_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for text in ("One<|endoftext|>two", "<|startoftext|> Three\n<|endoftext|>", "<|ENDOFTEXT|> <|other|>"):
        ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert WordIds(path).text(text) == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_uncut_examples_keep_all_limits():
    packer = Packer(tokens=100, segments=4, loss_tokens=50, cut=False, window=20)
    examples = [(i, 0, RNG.randint(1, 60), RNG.randint(0, 30)) for i in range(200)]
    loss = {key: bearing for key, _, _, bearing in examples}
    packed = [*packer.add([(k, s, max(t, b), b) for k, s, t, b in examples]), *packer.finish()]
    assert sorted(key for sequence in packed for key, _, _ in sequence) == list(range(200))
    for sequence in packed:
        assert len(sequence) <= 4 and sum(n for _, _, n in sequence) <= 100 and sum(loss[k] for k, _, _ in sequence) <= 50


def test_nearest_codes(spark):
    vectors = [(i, [RNG.choice([-1.0, 1.0]) for _ in range(64)]) for i in range(300)] + [(300, None), (301, [None, 1.0])]
    vectors += [(400 + i, vectors[0][1]) for i in range(14)]
    codes = spark.createDataFrame(vectors, "id long, v array<double>").select("id", sign_code("v").alias("code"))
    found = {}
    for row in nearest_codes(spark, codes, codes.where("id % 100 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.distance, row.id))
    bits = {i: [(x or 0) > 0 for x in v] + [False] * (64 - len(v)) for i, v in vectors if v}
    for query in (0, 100, 200, 400):
        assert found[query] == sorted((sum(a != b for a, b in zip(bits[query], v, strict=True)), i) for i, v in bits.items() if i != query)[:5]


def test_nearest_codes_of_a_small_table(spark):
    codes = spark.createDataFrame([(1, 0), (2, 7), (3, -1)], "id long, code long")
    got = nearest_codes(spark, codes, codes.where("id = 1"))
    assert [tuple(row) for row in got.orderBy("rank").collect()] == [(1, 1, 2, 3), (1, 2, 3, 64)]


def test_languages_and_odd_texts(spark, docs, empty):
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"]}
    rows = [(i, " ".join("".join(RNG.choices(parts[g], k=3)) for _ in range(12)), g) for i, g in enumerate(["aa", "bb"] * 60)]
    rows += [(900, None, "aa"), (901, "12 34 !", None)]
    got = identify_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    wanted = {i: g if i < 900 else "und" for i, _, g in rows}
    assert {r.doc_id: r.lang_pred for r in got} == wanted
    assert identify_languages(spark, empty).count() == 0


def test_quality_and_toxicity_on_held_out_documents(spark):
    rows = [(i, f"{prose(40)} {'#$% !!! ' * 9 if i % 3 == 0 else ''}{prose(20)} {'blorgface ' if i % 4 == 0 else ''}{prose(20)}", int(i % 3 != 0), int(i % 4 == 0)) for i in range(400)]
    rows += [(900, None, None, None), (901, "", 1, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    for score, label in ((score_quality, "quality"), (score_toxicity, "toxic")):
        got = score(spark, table.select("doc_id", "text"), table.select("doc_id", label)).join(table, "doc_id")
        held = got.where("held_out and doc_id < 900").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert held > 0.95, label
        assert got.where("score between 0 and 1").count() == len(rows)


def test_lexicon_matches_one_edit():
    import numpy as np

    words = [b"blorg", b"blorgs", b"BLORG", b"blrg", b"blxrg", b"bxlorg", b"bxlxrg", b"other"]
    ends = np.cumsum([len(w) for w in words])
    exact, near = FuzzyLexicon([b"blorg"]).match(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert exact.tolist() == [0, 0, 0, -1, -1, -1, -1, -1]
    assert near.tolist() == [-1, -1, -1, 0, 0, 0, -1, -1]


def test_main_text(spark):
    long = prose(40)
    page = f"<nav><a href=/>Home</a></nav><script>'</p>'</script><article><h1>A &amp; B</h1><p><b>{long}<br><p>Short\n one.</p></article><div class='comments'><p>{long}</p></div><footer>&copy; us</footer>"
    assert main_text(page, trained_tree()) == f"A & B\n{long}\nShort one."
    pages = spark.createDataFrame([(1, None, page), (2, "u", None), (3, "u", "<p")], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars > 20 for r in extract_main_text(pages).collect()} == {1: True, 2: False, 3: False}


@pytest.mark.parametrize(
    "before",
    [
        "<input type=checkbox id=nav-toggle>",
        "<hr class=related>",
        "<div><img class=banner><link id=social><source class=ads></div>",
        "<p class=share>Share this",
        "<ul><li>One<li class=share>Two</ul>",
        "<table><tr><td class=sidebar>Links<tr><td>Cell</table>",
    ],
)
def test_main_text_after_elements_without_end_tag(before):
    text = prose(40, random.Random(8))
    page = f"<html><head><title>Title</title><body><div>{before}<div><p>{text}<p>{text}</div></div></body></html>"
    assert main_text(page, trained_tree()).endswith(f"{text}\n{text}")


@pytest.mark.parametrize("wrapper", ["class='layout has-sidebar'", "class='post no-comments'", "data-id='menu-3'", "class=shareholders", "title='class menu'"])
def test_wrappers_that_only_mention_furniture_keep_the_article(wrapper):
    text = prose(40, random.Random(9))
    page = f"<body><div {wrapper}><p>{text}<p>{text}</div><ol class='replies'><li>{text}</ol><div class='alert'>{text}</div><div id=site-footer>{text}</div></body>"
    assert main_text(page, trained_tree()) == f"{text}\n{text}"


def test_furniture_ends_with_the_item_or_cell_that_follows():
    places = lambda page: [(block.text, block.place) for block in text_blocks(page)]
    assert places("<ul><li class=share>a<ul><li>b</ul>c<li>d</ul>e") == [("a", -1), ("b", -1), ("c", -1), ("d", 0), ("e", 0)]
    assert places("<table><td class=menu><p>a<table><td>b</table><td>c<tr><td>d</table>") == [("a", -1), ("b", -1), ("c", 0), ("d", 0)]
    assert places("<dl><dt class=promo>a<dd>b</dl><div class=ads><p>c<p>d</div><p>e") == [("a", -1), ("b", 0), ("c", -1), ("d", -1), ("e", 0)]
