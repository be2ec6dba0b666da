"""Corpus operators against brute force, round trips and held-out accuracy on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

from hotgrid.llm import decontamination, exact_dedup, language_model, license_scan, packing, page_text, quality, simhash_dedup, toxicity, url_filter
from hotgrid.sources.storage import list_children, state_root

SYLLABLES = "ka lo mi tu re sa no pe vi du".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words))


LONG = prose(99, 30_000)
# Nulls, blanks, ties, repeated rows, a very long text and its copy with other white space.
TEXTS = [None, "", " \t", "one", "one ", "one\n", "One", prose(1, 200), prose(1, 200), prose(1, 200).replace(" ", "  "), LONG, LONG.replace(" ", "\r\n", 5), LONG + "x"]
TEXTS += [prose(1, 200).replace("ka", "ki", 1), prose(2, 90), prose(2, 90) + " " + prose(3, 2), "héé ñ 中文 😀", "a b c", "a b c d e"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", "s", "clash") for k, text in enumerate(TEXTS)]
    rows += [rows[7], (None, "one", None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, _size string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_exact_duplicates_equal_grouping_whole_texts(docs, no_docs):
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs.collect()]
    size = Counter(text for _, text in rows)
    keep = {t: min(i for i, u in rows if u == t and i is not None) for t in size}
    want = sorted((i or -1, keep[t], size[t], i == keep[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    got = sorted((r[0] or -1, *r[1:]) for r in exact_dedup.mark_duplicates(docs).collect())
    assert got == want
    assert exact_dedup.mark_duplicates(no_docs).count() == 0
    assert exact_dedup.drop_duplicates(docs.dropna(subset="doc_id").distinct()).columns == docs.columns


def test_copies_are_dropped_by_row_not_by_id(spark):
    near = prose(1, 400)
    rows = [(1, near), (2, near), (2, prose(5, 300)), (3, prose(6, 300)), (3, prose(6, 300)), (4, prose(7, 300)), (4, prose(8, 300)), (None, near), (None, prose(9, 300))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, _row string")
    want = Counter((i, t, "x") for i, t in {r: 0 for r in rows if r not in ((2, near), (None, near))})
    assert Counter(map(tuple, exact_dedup.drop_duplicates(docs).collect())) == want
    assert Counter(map(tuple, simhash_dedup.drop_near_duplicates(docs, 4, 4).collect())) == want
    benchmark = spark.createDataFrame([(1, prose(7, 300))], "item_id bigint, text string")
    kept = Counter(map(tuple, decontamination.drop_contaminated(docs, benchmark).collect()))
    assert kept == Counter((i, t, "x") for i, t in rows if t != prose(7, 300))


def components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    while True:
        new = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= max_bits) for i in prints}
        if new == label:
            return label
        label = new


@pytest.mark.parametrize("bands", [1, 3, 4, 5])
def test_near_links_find_every_component(spark, bands, monkeypatch):
    # A small block size cuts the crowded shards of the dense clusters.
    monkeypatch.setattr(simhash_dedup, "SHARD_BLOCK", 16)
    draw, prints = random.Random(5), {}
    for k in range(240):
        base = prints[draw.randrange(k)] if k % 4 else draw.getrandbits(64)
        for bit in draw.sample(range(64), draw.randint(1, 6)):
            base ^= 1 << bit
        prints[k] = base
    place = {int(np.uint64(p).astype(np.int64)): k for k, p in reversed(prints.items())}
    links = simhash_dedup.near_links(spark.createDataFrame([(p,) for p in place], "_fingerprint bigint"), 4, max(3, bands)).collect()
    label = list(range(240))
    for _ in range(240):
        for r in links:
            a, b = place[r.src], place[r.dst]
            label[a] = label[b] = min(label[a], label[b])
    want = components(prints, 4)
    assert {k: label[k] for k in place.values()} == {k: want[k] for k in place.values()}


def plain_fingerprint(text: str | None, words: int) -> int:
    """Bit by bit, as the definition reads."""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens[k : k + words]) for k in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    """Ids may repeat or be missing; neither joins texts that differ."""
    monkeypatch.setattr(simhash_dedup, "SHARD_BLOCK", 16)
    draw, texts = random.Random(3), []
    for k in range(150):
        words = (texts[draw.randrange(k)] if k % 3 else prose(k, 400)).split()
        words[draw.randrange(len(words))] = "Changed"
        texts.append(" ".join(words))
    rows = [(None if k % 10 == 9 else k // 2 if k > 100 else k, text) for k, text in enumerate(texts)]
    prints = {k: plain_fingerprint(text, 4) for k, text in enumerate(texts)}
    group = components(prints, 4)
    least = {g: min((rows[k][0] for k in group if group[k] == g and rows[k][0] is not None), default=None) for g in group.values()}
    want = Counter((rows[k][0], f"{prints[k]:016x}", least[group[k]]) for k in group)
    assert 1 < len(least) < 150
    found = simhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 4, 4)
    assert Counter(map(tuple, found.collect())) == want


def test_near_duplicates_of_odd_texts(docs, no_docs):
    found = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs, 4, 4).collect()}
    assert len(found) == len(TEXTS) + 1
    assert found[0].fingerprint == "0" * 16 and found[1].component_id == found[2].component_id == 0
    assert found[8].component_id == found[9].component_id == 7
    assert simhash_dedup.near_duplicates(no_docs, 4, 4).count() == 0


@pytest.mark.parametrize("part_words", [10, 1_000_000])
def test_benchmark_overlap_equals_search(spark, docs, part_words):
    items = [(1, prose(1, 200)[30:300]), (2, "one"), (3, None), (4, "  "), (5, prose(2, 90)), (2, "one")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = []
    for doc in docs.collect():
        tokens, hit, found = words(doc.text), set(), set()
        for item, text in items:
            w = words(text)
            for s in range(len(w) - 12) if len(w) > 13 else range(min(1, len(w))):
                window = w[s : s + 13]
                for at in [k for k in range(len(tokens) - len(window) + 1) if tokens[k] == window[0]]:
                    if tokens[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        want.append((doc.doc_id or -1, len(tokens), len(hit), sorted(found)))
    got = decontamination.benchmark_overlap(docs, benchmark, part_words=part_words).collect()
    assert sorted((r[0] or -1, *r[1:]) for r in got) == sorted(want)


def test_packing_keeps_every_token_once(docs, no_docs):
    from tokenizers import Tokenizer

    vocabulary = packing.read_vocabulary()
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), vocabulary).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    for doc_id, group in pieces.dropna().groupby("doc_id"):
        ids = np.frombuffer(b"".join(group.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(TEXTS[int(doc_id)] or "", add_special_tokens=False).ids, 1]
        assert (group.doc_tokens == len(ids)).all() and (group.length.cumsum() - group.length == group.start).all()
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group.length.sum() <= 2048 and (group.length.cumsum() - group.length == group.offset).all()
    assert packing.pack(no_docs, vocabulary).count() == 0


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n " * 300_000 + "b", "a <|endoftext|> b", " " * 999 + "x", "x" * 100_000])
def test_encoder_agrees_on_unusual_texts(text):
    from tokenizers import Tokenizer

    vocabulary = packing.read_vocabulary()
    want = Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
    assert packing.Encoder(vocabulary).encode(text).tolist() == want


def test_texts_without_wide_blanks_are_split_the_same_by_the_faster_pattern():
    draw = random.Random(5)
    encoder = packing.Encoder(packing.read_vocabulary())
    for blanks in ([" ", "\n", "\t", "\u00a0", "\u2028"], [" ", "  ", "\n ", " \n\n", "\u0085\u0085"]):
        for _ in range(50):
            # Made up for the test.
            text = "".join(draw.choice(["don't", "Wörter", "12,5", "...", "'s", "x"]) + draw.choice(blanks) for _ in range(20))
            want = encoder._tokenizer.encode(text, add_special_tokens=False).ids
            assert encoder.encode(text).tolist() == want
            if len(blanks[1]) == 1:
                assert encoder._single_blanks.encode_ordinary(text) == want


def test_cuts_are_the_cheapest():
    draw = random.Random(3)

    def padding(length):
        return 0 if length & (length - 1) == 0 else 12 - length

    for _ in range(50):
        places = np.cumsum([0, *(draw.randint(1, 6) for _ in range(9))])
        penalties = np.array([draw.choice([0, 3]) for _ in places])
        best = [0.0] + [np.inf] * 9
        for j in range(1, 10):
            best[j] = min(best[i] + padding(places[j] - places[i]) + penalties[j] for i in range(j) if places[j] - places[i] <= 12)
        cuts = packing.choose_cuts(places, penalties, 12)
        assert sum(padding(places[b] - places[a]) + penalties[b] for a, b in zip([0, *cuts], cuts)) == best[-1]


def test_toxicity_on_held_out_texts(docs):
    # Insults are invented words.
    texts = [prose(k, 60) + (" blorgface " if k % 2 else " ") + prose(k + 5000, 20) for k in range(600)]
    labels = np.arange(600) % 2
    model = toxicity.train(texts[:400], labels[:400])
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in zip(texts[400:], labels[400:])]) > 0.97
    scores = [r.score for r in toxicity.toxicity(docs, model).collect()]
    assert len(scores) == len(TEXTS) + 2 and all(0 <= s <= 1 for s in scores)
    assert 0 < toxicity.train(["a"], np.array([0])).score(None) < 1


def test_quality_on_held_out_texts(docs):
    texts = [prose(k, 80) if k % 2 else " ".join(w + "%%" for w in prose(k, 60).split()) for k in range(300)]
    labels = np.arange(300) % 2
    network = quality.train(texts[:200], labels[:200], steps=120)
    assert np.mean((network.score(texts[200:]) >= 0.5) == labels[200:]) > 0.95
    # A text scores the same alone and among others, and its end counts.
    assert np.allclose(network.score([texts[3]]), network.score(texts[:8])[3:4], atol=1e-5)
    assert quality.quality(docs, network).count() == len(TEXTS) + 2
    assert quality.keep_good(docs, network, threshold=0).columns == docs.columns


def test_language_model_is_a_distribution_and_scores_exactly(spark, docs):
    train = spark.createDataFrame([(prose(k % 40, 50),) for k in range(80)] + [(None,)], "text string")
    model = language_model.learn(train)
    alone = {r.word: r.chance for r in model.words.collect()}
    lasts, pairs = ({(r[0], r[1]): r.chance for r in table.collect()} for table in (model.lasts, model.pairs))
    last_rest, pair_rest = (dict(map(tuple, table.collect())) for table in (model.last_rest, model.pair_rest))

    def after_one(last, word):
        return lasts.get((last, word)) or last_rest.get(last, 1) * alone.get(word, model.unknown)

    def after_two(pair, last, word):
        return pairs.get((pair, word)) or pair_rest.get(pair, 1) * after_one(last, word)

    keys = language_model.WordKeys()
    assert abs(sum(alone.values()) + model.unknown - 1) < 1e-6
    contexts = {(p, q) for r in train.collect() for p, q, _ in zip(*(c.tolist() for c in language_model.token_keys(r.text, keys)))}
    assert len(contexts) == len(pair_rest) > 1000
    for pair, last in sorted(contexts)[::20]:
        assert abs(sum(after_one(last, w) for w in [*alone, None]) - 1) < 1e-6
        assert abs(sum(after_two(pair, last, w) for w in [*alone, None]) - 1) < 1e-6
    counts = Counter(w for r in train.collect() for w in language_model.tokens_of(r.text))
    n, v = sum(counts.values()), len(counts)
    scored = language_model.score_texts(docs, model).collect()
    assert len(scored) == len(TEXTS) + 2
    for row in scored:
        if row.doc_id is not None:
            tokens = language_model.tokens_of(TEXTS[row.doc_id])
            assert row.n_tokens == len(tokens) and row.train_tokens == n and row.n_known == sum(w in counts for w in tokens)
            assert np.isclose(row.base_score, sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in tokens))
            grams = zip(*(c.tolist() for c in language_model.token_keys(TEXTS[row.doc_id], keys)))
            assert np.isclose(row.score, sum(np.log10(after_two(*gram)) for gram in grams))


def test_language_model_remembers_which_words_came_before(spark):
    # The first words end alike, so only the words themselves tell what follows.
    train = spark.createDataFrame([("the baking bread",), ("the taking leave",)] * 20, "text string")
    docs = spark.createDataFrame([(0, "the baking bread"), (1, "the baking leave"), (2, "baking bread"), (3, "baking leave")], "doc_id int, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(docs, language_model.learn(train)).collect()}
    assert score[0] > score[1] + 1 and score[2] > score[3] + 0.5


def test_language_model_sends_each_token_once_and_saves_no_tables(spark):
    docs = spark.createDataFrame([(k, prose(k, 400)) for k in range(200)], "doc_id int, text string")
    before = list_children(spark, f"{state_root(spark)}/hotgrid")
    rows = language_model.learn_and_score(docs, F.col("doc_id") % 7 != 2).collect()
    assert sorted(r.doc_id for r in rows) == list(range(200)) and list_children(spark, f"{state_root(spark)}/hotgrid") == before
    sent = language_model.dealt(docs.select("doc_id", "text", F.lit(True)), language_model.layout_of(docs.select("text")), True)
    size = sum(len(data) for _, item in sent.collect() if item[0] == "tokens" for _, _, data in item[4:])
    assert size < 10 * sum(r.n_tokens for r in rows)


def test_language_model_spreads_frequent_words_over_parts(spark, docs, monkeypatch):
    train = spark.createDataFrame([(prose(k % 40, 50),) for k in range(80)], "text string")
    whole = {r.doc_id: r for r in language_model.score_texts(docs, language_model.learn(train)).collect()}
    monkeypatch.setattr(language_model, "PART_TOKENS", 200)
    model = language_model.learn(train)
    spread = set(model.layout.spread.tolist())
    assert model.layout.parts > 10 and language_model.WordKeys()[language_model.END] in spread
    alone = {r.word: r.chance for r in model.words.collect()}
    lasts = {(r.last, r.word): r.chance for r in model.lasts.collect()}
    rest = {r.last: r.left for r in model.last_rest.collect()}
    for last in spread:
        # What one part has not seen after the word, another may have.
        assert abs(sum(lasts.get((last, w)) or rest[last] * alone.get(w, model.unknown) for w in [*alone, None]) - 1) < 1e-6
    for row in language_model.score_texts(docs, model).collect():
        if row.doc_id is not None:
            other = whole[row.doc_id]
            assert row[:4] == other[:4] and np.isclose(row.base_score, other.base_score) and np.isclose(row.score, other.score, rtol=0.05)


def test_page_text(spark):
    article = "<h1>A &amp; B</h1><p>First  long\nparagraph of the article, with <b>bold</b> words.<p>Short.</p>"
    page = f"<nav><a>Home</a><a>News</a></nav><div class='cookie-notice'>We use them</div><article>{article}</article><footer>(c)</footer>"
    want = "A & B\n\nFirst long paragraph of the article, with bold words.\n\nShort."
    assert page_text.main_text(page) == want
    assert page_text.main_text(page.replace("article>", "div>")) == want
    assert [page_text.main_text(x) for x in (None, "", "<p></p>", "<<<")][:3] == ["", "", ""]
    pages = spark.createDataFrame([(1, page, "x"), (None, None, None)], "page_id bigint, html string, text string")
    assert sorted((r.page_id or 0, r.text) for r in page_text.extract(pages).collect()) == [(0, ""), (1, want)]


ARTICLE = "<h1>A title</h1>" + "".join(f"<p>{prose(k, 40)}.</p>" for k in range(5))
LINKS = "<ul><li><a>Home</a></li><li><a>World</a></li><li><a>Sport</a></li></ul>"
# Texts of readers and notices are made up for the test.
REMARK = "<p>A reader's remark that goes on for a while and says nothing new.</p>" * 4


@pytest.mark.parametrize(
    "page",
    [
        f"<article><section>{ARTICLE.replace('</p><p>', '</p></section><section><p>')}</section></article>",
        f"<div class='x1'>{LINKS}</div><div class='x2'>{ARTICLE}</div><div class='x3'>&copy; The Site</div>",
        f"{LINKS}{ARTICLE}<div>&copy; The Site</div>",
        f"<article>{ARTICLE}</article><div id='userComments'>{REMARK}</div><ol class='commentlist'>{REMARK}</ol>",
        f"<div id='cookieNotice'>{REMARK}</div><article>{ARTICLE}<div class='ad'>Buy</div></article><div id='rightSidebar'>{REMARK}</div>",
    ],
)
def test_page_text_of_many_layouts(page):
    assert page_text.main_text(f"<html><body>{page}</body></html>") == "\n\n".join(re.findall(r"<(?:h1|p)>(.*?)</", ARTICLE))


@pytest.mark.parametrize(
    "page",
    [
        f"<main><h1>A title</h1><div>{ARTICLE.removeprefix('<h1>A title</h1>')}</div><section><h2>End</h2><p>A short last part.</p></section></main>",
        f"<div>{LINKS}</div><div><h1><a>A title</a></h1></div><section>{ARTICLE.removeprefix('<h1>A title</h1>')}</section><section><h2>End</h2><p>A short last part.</p></section><div>&copy; The Site</div>",
    ],
)
def test_titles_and_short_sections_in_elements_of_their_own_stay(page):
    want = [*re.findall(r"<(?:h1|p)>(.*?)</", ARTICLE), "End", "A short last part."]
    assert page_text.main_text(f"<html><body>{page}</body></html>").split("\n\n") == want


def test_links_within_an_article_stay():
    assert page_text.main_text(f"<article>{ARTICLE}{LINKS}</article>").endswith("Home\n\nWorld\n\nSport")


def test_headings_stay_whatever_they_are_named_and_replies_go():
    head = "<div class='post-header'><h1>A title</h1><p>In short.</p></div>"
    parts = f"<h2 id='related-work'>Related work</h2><p>{prose(7, 40)}</p><h2 id='privacy'>Privacy</h2><p>{prose(8, 40)}</p>"
    page = f"<article>{head}{parts}<article class='comment'>{REMARK}</article></article>"
    assert page_text.main_text(page).split("\n\n") == ["A title", "In short.", "Related work", prose(7, 40), "Privacy", prose(8, 40)]


def test_url_rules_and_classifier(spark):
    urls = ["http://A.example.com/en/1?x", "https://www.example.com/en/2", "http://b.net/es/", "http://b.example.com", None, "nothing", "http://ab.orgnet/fr/"]
    urls += ["https://super-casino.example.org/en/1", "https://library.example.org/en/1"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id int, url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, url_filter.RULES, url_filter.labelled_urls()).orderBy("page_id").collect()]
    assert got[:4] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("b.net", "/es/", "net/es/", "block"),
        ("b.example.com", "", None, got[3][3]),
    ]
    assert [row[:3] for row in got[4:7]] == [("", "", None), ("", "", None), ("ab.orgnet", "/fr/", None)]
    assert [row[3] for row in got[7:]] == ["block", "allow"]


def test_license_scan(spark):
    full = next(text for name, text in license_scan.KNOWN_TEXTS if name == "ISC")
    texts = ["Copyright (c) 2020 A. Person\n" + full.upper(), "x\nlicenced under the Apache licence, v2.0\ny", full + " and more", None, ""]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string")
    assert {r.doc_id: (r.license, r.notices) for r in license_scan.scan(docs).collect()} == {0: ("ISC", ["ISC"]), 1: (None, ["Apache-2.0"])}


def test_licenses_belong_to_rows_not_ids(spark):
    isc = next(text for name, text in license_scan.KNOWN_TEXTS if name == "ISC")
    docs = spark.createDataFrame([(None, isc), (1, isc), (1, "Plain text."), (1, isc), (None, None)], "doc_id int, text string")
    found = {(r.doc_id, r.row_hash): r.license for r in license_scan.scan(docs).collect()}
    hashes = [r[0] for r in docs.select(license_scan.row_hash("text")).collect()]
    assert found == {(None, hashes[0]): "ISC", (1, hashes[0]): "ISC"}
    assert license_scan.scan(docs.limit(0)).count() == 0


def test_spellings_of_one_word_count_as_the_same(spark):
    pairs = [
        ("Licence, Version 2.0\nauthorised", "license v2.0 authorized"),
        ("The sub-licence\r\nfulfils its favourite programme", "the sublicense fulfills its favorite program"),
        ("non-commercial acknowledgement", "NonCommercial acknowledgment"),
    ]
    rows = spark.createDataFrame(pairs, "a string, b string").select(license_scan.canonical(F.col("a")), license_scan.canonical(F.col("b"))).collect()
    assert all(a == b for a, b in rows)


# Licence files as they are usually distributed; the holders are made up for the test.
MIT_FILE = """MIT License

Copyright (c) 2021 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
ISC_FILE = """The ISC License

Copyright The Example Authors

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR
IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""


def test_license_files_with_heading_and_wrapped_lines(spark):
    texts = [MIT_FILE, ISC_FILE, MIT_FILE.replace("MIT License", "The MIT License (MIT)", 1), ISC_FILE.replace("\n", "\r\n"), MIT_FILE + "Other terms apply."]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string")
    assert {r.doc_id: r.license for r in license_scan.scan(docs).collect()} == {0: "MIT", 1: "ISC", 2: "MIT", 3: "ISC"}


def test_full_license_texts_and_own_table(spark):
    names = ["Apache-2.0", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"]
    texts = [(license_scan.FULL_TEXTS / f"{name}.txt").read_text() for name in names]
    texts[1] = "BSD 3-Clause License\n\nCopyright (c) 2021, A. Person\nAll rights reserved.\n\n" + re.sub(r"(?m)^\d\. ", "* ", texts[1])
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, "Use it\nas you like."])], "doc_id int, text string")
    assert {r.doc_id: r.license for r in license_scan.scan(docs).collect()} == dict(enumerate(names))
    own = spark.createDataFrame([("Own", "Use it as you like.")], "license string, text string")
    assert [(r.doc_id, r.license) for r in license_scan.scan(docs, known=own).collect()] == [(len(names), "Own")]


def test_folds_follow_the_checksum(spark):
    from hotgrid.llm.text_samples import remainder

    rows = spark.range(50).select("id", remainder("id", 7).alias("r")).collect()
    assert all(r.r == zlib.crc32(str(r.id).encode()) % 7 for r in rows)
