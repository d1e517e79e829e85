"""Training-data operators on small tables, against the tokenizer library and brute force.

All texts, pages and vectors here are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from transit_lake.llm import (
    decontamination,
    embedding_links,
    licenses,
    near_duplicates,
    packing,
    page_text,
    range_coder,
    sharding,
    token_counts,
    token_files,
    toxicity,
)
from transit_lake.llm.components import connected_components
from transit_lake.llm.token_ids import read_definition, word_encoder
from transit_lake.sources.storage import new_run_dir

ODD_TEXTS = [
    None, "", " ", "\n\n", "a\tb c  d\n\n e\x1cf", "x<|endoftext|>y <|startoftext|> z", "İstanbul ΣΑΣ é é", "don't we'll 123 4,5 ...!!! ",
    "a" * 3000, "日本語 テスト　です", "word, word. word., (word).", "\0 nul \0", "Same text here", "Same text here", " lead and trail ",
]
FIELDS = "doc_id long, text string, lang string, id string, ids string, block string, label string, shard string"


def _documents(spark, texts):
    """A documents table with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None, "x", None, "y", "z") for i, t in enumerate(texts)], FIELDS)


def _words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)]


def _library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_equal_the_library(spark):
    library = _library("byte_bpe_50k.json")
    texts = ODD_TEXTS + [" ".join(_words(1, 300))]
    got = token_counts.count_tokens(_documents(spark, texts), read_definition(None, "byte_bpe_50k.json")).orderBy("doc_id").collect()
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in got] == [(len((t or "").encode()), n, n > 1024) for t, n in zip(texts, expected)]


def test_packed_pieces_hold_every_id_once_without_padding(spark):
    library, texts = _library("word_bpe_49k.json"), ODD_TEXTS + [" ".join(_words(2, n)) for n in (50, 900, 6000)]
    rows = packing.pack_documents(_documents(spark, texts).coalesce(1), read_definition(None, "word_bpe_49k.json"), 2).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist() and own[0].doc_tokens == len(ids)
    for number in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in own])
        assert [r.offset for r in own] == [0, *ends[:-1]] and (4032 < ends[-1] <= 4096 or bin(ends[-1]).count("1") == 1)


def test_ids_equal_the_library_on_random_words():
    """Also capitals whose lower case is a letter and an accent, before a mark."""
    library, draw = _library("word_bpe_49k.json"), random.Random(6)
    encoder = word_encoder(read_definition(None, "word_bpe_49k.json"))
    texts = ["BİRİNCİ, son"] + ["".join(draw.choices("aİIıéÉßſK.,'5 \n\u0307ǅΣσ日", k=draw.randint(1, 12))) for _ in range(20_000)]
    ids, bounds = encoder.encode(texts, 2)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids + [2], repr(text)


def test_documents_without_an_id_are_packed(spark):
    texts = spark.createDataFrame([(None, " ".join(_words(9, 300))), (2**60 + 1, "a b"), (None, None)], "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(texts, read_definition(None, "word_bpe_49k.json"), 2).collect()
    assert {r.doc_id for r in rows} == {None, 2**60 + 1}
    sizes = {(r.doc_id, r.doc_tokens) for r in rows}
    assert len(sizes) == 3 and sum(r.length for r in rows) == sum(n for _, n in sizes)


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 5000, 140_000])
def test_range_coder_round_trip(n):
    draw = np.random.default_rng(n)
    for ids in (draw.integers(0, 50_000, n), draw.zipf(1.3, n) % 50_000, np.zeros(n, np.int64), np.arange(n) % 7):
        block = range_coder.encode_block(ids.astype(np.uint32), 50_000)
        assert (range_coder.decode_block(block) == ids).all()
    assert len(block) < 4 * n / 10 + 400 or n < 1000
    with pytest.raises(ValueError):
        range_coder.decode_block(block[:20] + bytes([block[20] ^ 1]) + block[21:])


def test_token_files_return_what_was_written(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    library, texts = _library("word_bpe_49k.json"), ODD_TEXTS + [" ".join(_words(3, 400))] * 4
    path = new_run_dir(spark, "test-token-files")
    token_files.write_token_files(_documents(spark, texts).repartition(3), read_definition(None, "word_bpe_49k.json"), 1, path)
    start = 0
    for row, text in zip(token_files.read_token_files(spark, path).orderBy("doc_id").collect(), texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_shards_fit_and_split_only_where_needed(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 1000, 7).when(F.col("id") > 10, F.col("id")).alias("k"), F.lit(10).alias("b"))
    big = spark.createDataFrame([(5000, 9999), (5001, None)], "k long, b int")
    sizes = {r.shard: (r.b, r.n) for r in sharding.shard_rows(rows.union(big), "k", F.col("b"), 2000).groupBy("shard").agg(F.sum("b").alias("b"), F.count("*").alias("n")).collect()}
    assert sum(n for _, n in sizes.values()) == 3002
    assert all((b or 0) <= 2000 or n == 1 for b, n in sizes.values())
    for name in sizes:
        sibling = name[:-1] + "10"[int(name[-1])]
        assert sum(b or 0 for s, (b, _) in sizes.items() if s.startswith((name, sibling))) > 2000
    assert sharding.shard_rows(rows.limit(5), "k", F.col("b"), 2000).select("shard").distinct().collect() == [("*",)]
    assert sharding.shard_rows(rows.limit(0), "k", F.col("b"), 2000).count() == 0


def test_written_shards_hold_every_document(spark, tmp_path):
    documents = spark.createDataFrame([(i if i % 9 else None, f"text {i}" * (i % 5) or None) for i in range(300)], "doc_id long, text string")
    stored = sharding.write_shards(documents, "doc_id", F.octet_length("text"), str(tmp_path / "shards"), 500)
    assert not stored.drop("shard").exceptAll(documents).count() and stored.count() == 300
    names = {r.shard for r in stored.select("shard").distinct().collect()}
    assert len(names) > 8 and names == {p.name.removeprefix("shard=") for p in (tmp_path / "shards").glob("shard=*")}
    assert stored.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("n")).where("n > 500").count() == 0
    assert sharding.write_shards(documents.limit(0), "doc_id", F.octet_length("text"), str(tmp_path / "none")).count() == 0


def test_licences_are_found_in_any_spelling(spark):
    mit = dict(licenses.KNOWN_TEXTS[:1])["MIT"]
    texts = [f"Copyright (c) 2020 Someone\n\n{mit.upper()}", mit + " And more.", "Text.\nlicensed under the APACHE licence, version 2.0\nText.", "no licence", None, ""]
    got = licenses.license_matches(_documents(spark, texts), licenses.known_licenses(spark)).collect()
    assert sorted(map(tuple, got), key=str) == [(0, "MIT", "text", None), (2, "Apache-2.0", "line", 1)]


def test_licence_files_are_found_with_title_and_without_instructions(spark):
    texts = {p.stem: p.read_text("utf-8") for p in licenses.TEXT_FOLDER.glob("*.txt")}
    files = {**texts, "MIT": f"MIT License\n\nCopyright (c) 2021 Someone\n\n{licenses.KNOWN_TEXTS[0][1]}"}
    files["BSD-3-Clause"] = "BSD 3-Clause License\n\nCopyright (c) 2021, Someone\nAll rights reserved.\n\n" + texts["BSD-3-Clause"]
    files["Apache-2.0"] = texts["Apache-2.0"].split("APPENDIX")[0]
    assert {"Apache-2.0", "BSD-2-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"} <= set(files)
    got = licenses.license_matches(_documents(spark, list(files.values())), licenses.known_licenses(spark)).where("scope = 'text'").collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(files))


def test_benchmark_passages_survive_edits(spark):
    item, other, filler = _words(4, 40), _words(5, 40), _words(6, 200)
    edited = item[:9] + ["new"] + item[10:20] + item[22:]
    texts = [" ".join(filler[:80] + item + filler[80:]), " ".join(filler[:30] + edited), " ".join(filler), " ".join(item[:10] + filler), None, "", "short"]
    benchmark = spark.createDataFrame([(1, " ".join(item).upper()), (2, " ".join(other)), (3, "too short"), (4, None), (None, "x")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_passages(_documents(spark, texts), benchmark).collect()}
    assert set(got) == {0, 1} and got[0].item_id == 1
    assert (got[0].similarity, got[0].first_word, got[0].last_word) == (1.0, 80, 119) and 0.7 < got[1].similarity < 1
    assert decontamination.benchmark_passages(_documents(spark, texts), benchmark.limit(0)).count() == 0


def test_heavily_edited_benchmark_copies_are_found(spark):
    draw, items, texts, scored = random.Random(12), [], [], set()
    for i in range(80):
        item = _words(100 + i, draw.randint(25, 55))
        edited = [f"new{draw.random()}".replace(".", "") if draw.random() < (0.15, 0.2, 0.25, 0.3)[i % 4] else w for w in item]
        items.append((i, " ".join(item)))
        texts += [" ".join(_words(200 + i, 50) + edited), " ".join(item) if i % 2 else ""]
        places = {w: k for k, w in enumerate(dict.fromkeys(item + edited))}
        if decontamination.align(*(np.array([places[w] for w in x]) for x in (item, edited)))[0] >= 0.5:
            scored.add((2 * i, i))
    found = decontamination.benchmark_passages(_documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(scored) > 60 and scored <= {(r.doc_id, r.item_id) for r in found}


def test_common_phrases_are_no_seeds(spark):
    """A phrase of the item that hundreds of documents hold leads nowhere; its rare runs still do."""
    phrase, item = _words(30, 5), _words(31, 30)
    texts = [" ".join(phrase + _words(700 + i, 10)) for i in range(300)] + [" ".join(item + phrase)]
    block = decontamination.item_runs(np.array([1]), pa.array([" ".join(item + phrase)]))
    keys = np.unique(block.keys)
    counts = decontamination.run_counts(_documents(spark, texts), "text", keys)
    kept = decontamination.rare_seeds(block, keys, counts)
    assert sorted(set(range(32)) - set(kept.places.tolist())) == [30, 31] and counts.max() == 301
    found = decontamination.benchmark_passages(_documents(spark, texts), spark.createDataFrame([(1, " ".join(item + phrase))], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [300]


def test_pages_keep_their_article_and_lose_shared_lines(spark):
    menu = "<nav><ul><li>Home</li></ul></nav><div class='ad'>Buy</div>"
    article = "<article><h1>A &amp; B</h1><p>One <b>two</b>\n three<br>four</p><p>Same</p><aside>See</aside><div id='comments'>Hi</div></article><footer>F</footer>"
    plain = "<div>Welcome to the site</div><p>{}</p><div>All rights</div>"
    pages = [
        ("http://a.com/1", menu + article), ("http://www.a.com/2", menu + article.replace("One", "Two")), ("http://b.com/x/1", plain.format("First &lt;")),
        ("https://b.com/x/2#top", plain.format("Second")), ("http://b.com/x/2", plain.format("Second")), ("http://c.com", None), (None, "<p>cut <b"), ("", "<script>if (a<b) x()</script>text"),
    ]
    table = spark.createDataFrame([(i, u, h, "h", "p") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, host string, path string")
    got = [r.text for r in page_text.extract_pages(table).orderBy("page_id").collect()]
    assert got[:6] == ["A & B\n\nOne two three four\n\nSame", "A & B\n\nTwo two three four\n\nSame", "First <", "Second", "Second", ""]
    assert got[6].startswith("cut") and got[7] == "text"


@pytest.mark.parametrize("page, text", [
    ('<div class="content has-sidebar"><p>The text</div>', "The text"),
    ('<div class="menu"><p>All of the text</p></div><p>End</p>', "All of the text\n\nEnd"),
    ('<form><div>All of the text</div><div class="ad">Buy</div></form>', "All of the text"),
    ('<div><p class="ad">Buy</div><p>The text</p>', "The text"),
    ('<p>The text</p><div class="comments">' + "<p>What a long comment</p>" * 6 + "</div>", "The text"),
    ('<div class="cookie-notice">We use cookies on every page</div><form>Your name and your address</form><p>The text', "The text"),
    ('<div class="comments"><p>All of the text</div>', "All of the text"),
    ('<p class="ad">Buy<p>The text', "The text"),
    ('<ul><li class="menu-item">Home<li>The text</ul><p>More', "The text\n\nMore"),
    ('<head><title>T</title><body><nav><ul><li>Home</ul></nav><p>The text', "The text"),
])
def test_marked_parts_never_take_the_text_with_them(page, text):
    assert page_text.main_text(page_text.page_lines(page), None) == text


def test_near_copies_share_a_group(spark):
    base, other = _words(7, 300), _words(8, 300)
    near = base[:150] + ["changed"] + base[151:]
    texts = [" ".join(base), " ".join(other), " ".join(near), " ".join(base).upper() + "!", " ".join(base[:150] + other[150:]), None, "", "one two", "One, two."]
    rows = near_duplicates.near_duplicate_groups(_documents(spark, texts * 1)).orderBy("id").collect()
    assert [r.group_id for r in rows] == [0, 1, 0, 0, 4, 5, 6, 7, 7]
    assert [r.kept for r in rows] == [True, True, False, False, True, True, True, True, False]
    assert near_duplicates.near_duplicate_groups(_documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("part_rows", [2048, 5])
def test_every_group_of_a_band_is_compared(spark, monkeypatch, part_rows):
    """One band holds a large group and ten pairs of near copies."""
    monkeypatch.setattr(near_duplicates, "PART_ROWS", part_rows)
    bases = [_words(300, 120)] * 30 + [_words(301 + i // 2, 120) for i in range(20)]
    texts = spark.createDataFrame([(i, " ".join([*base, f"end{i}"])) for i, base in enumerate(bases)], "id long, text string")
    signed = near_duplicates.signatures(texts, "id", "text", np.ones(near_duplicates.COUNT_SLOTS))
    banded = near_duplicates.shared_bands(signed.select("id", F.lit(117).alias("size"), "sketch", F.lit(1).alias("band")))
    found = near_duplicates.linked_groups(banded, texts, 0.8)
    assert {r.id: r.component_id for r in found.collect()} == {i: 0 if i < 30 else i // 2 * 2 for i in range(50)}


def test_near_copies_equal_brute_force(spark):
    """Copies of a few texts with single words changed, some of them on both sides of the limit."""
    draw, texts = random.Random(21), []
    for group in range(12):
        base = _words(400 + group, draw.choice([12, 60, 150, 900]))
        for _ in range(25):
            texts.append(" ".join(draw.choice(["new", "other", f"w{draw.random()}"]) if draw.random() < group % 6 / 100 else w for w in base))
    passage = " ".join(_words(450, 60))  # shared by texts that are no copies
    texts += [f"{' '.join(_words(500 + i, 40))} {passage}" for i in range(60)]
    sets = []
    for text in texts:
        words = re.findall(r"[^\W_]+", text.lower())
        sets.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))))
    low, links = list(range(len(texts))), []
    for a in range(len(texts)):
        for b in range(a):
            both = (sets[a] & sets[b]).total()
            if both >= 0.8 * (sets[a].total() + sets[b].total() - both):
                links.append((a, b))
    for _ in texts:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    got = {r.id: r.group_id for r in near_duplicates.near_duplicate_groups(_documents(spark, texts)).collect()}
    assert len(links) > 1000 and 50 < len(set(low)) < len(texts)
    assert all(low[i] == low[group] for i, group in got.items())
    assert sum(got[a] == got[b] for a, b in links) >= 0.99 * len(links)


def test_one_row_of_each_group_of_copies_goes_on_to_packing(spark):
    text, other = " ".join(_words(10, 60)), " ".join(_words(11, 60))
    rows = [(5, text), (5, text), (3, text), (None, text), (None, other), (None, other.upper()), (8, ""), (8, ""), (9, ""), (None, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(((r.doc_id, r.text.lower()) for r in kept.collect()), key=str) == sorted([(3, text), (None, other), (8, ""), (9, ""), (None, "")], key=str)
    assert {r.doc_id for r in corpus_pipeline.pack(spark, kept, "").collect()} == {3, 8, 9, None}


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE_ROWS", 20)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + draw.normal(size=24) * 0.03 * (i % 5)).astype("f4").tolist(), i % 2) for i in range(240)]
    rows += [(300, None, 0), (301, [0.0] * 24, 0), (302, rows[0][1], None), (303, [None] + [1.0] * 23, 0), (304, [float("inf")] * 24, 0), (305, rows[0][1], 0), (306, [1.0], 0)]
    got = {r.id: r for r in embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    known = [r for r in rows if r[0] < 300 or r[0] == 305]
    unit = np.array([r[1] for r in known], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in known])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(known), dtype=bool)
    low = np.array([r[0] for r in known])
    for _ in known:
        low = np.minimum(low, np.where(linked, low, 10**9).min(axis=1))
    for i, row in enumerate(known):
        assert (got[row[0]].n_links, got[row[0]].component_id) == (linked[i].sum(), low[i])
    assert all(got[i].n_links == 0 and got[i].kept for i in (300, 301, 302, 303, 304, 306))


def test_vectors_with_the_same_id_or_few_dimensions(spark):
    near = [0.9799999995, float(np.sqrt(1 - 0.9799999995**2))]
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.01], 0), (3, near, 1), (4, [1.0, 0.0], 1), (None, [1.0, 0.0], 0)]
    got = embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 2, 1, True), (1, 0, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 0, 4, True), (None, 2, 1, False)], key=str)


def test_toxic_documents_are_grouped_by_their_words():
    """Two made-up vocabularies among the toxic documents, and a word that all documents have."""
    sets = [[1, 10 + i % 3, 13] if i % 2 else [1, 20 + i % 3, 23] for i in range(40)] + [[1, 30 + i % 5] for i in range(60)]
    found, rows = np.concatenate(sets), np.repeat(np.arange(100), [len(s) for s in sets])
    kinds = toxicity.toxic_kinds(found, rows, (np.arange(100) < 40).astype(float))
    assert kinds.sum() == 40 and not kinds[40:].any() and (kinds[:40:2] == kinds[0]).all() and (kinds[1:40:2] == kinds[1]).all()


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(140, 139), (7, 7), (None, 3)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 141), 100)}


def test_toxicity_on_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    scored = toxicity.document_toxicity(documents, labels.where(~held)).select("doc_id", F.col("toxic").alias("found"))
    counts = {(r.toxic, r.found): r["count"] for r in scored.join(labels.where(held), "doc_id").groupBy("toxic", "found").count().collect()}
    assert counts[1, True] >= 0.9 * (counts[1, True] + counts[1, False])
    assert counts.get((0, True), 0) <= 0.01 * counts[0, False]
    odd = _documents(spark, ODD_TEXTS)
    assert toxicity.document_toxicity(odd, labels.limit(0)).where("toxic").count() == 0
    assert toxicity.drop_toxic(odd, labels.limit(0)).columns == odd.columns
