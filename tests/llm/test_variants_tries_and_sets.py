"""Spelling variants, conversation tries and shingle-set components against brute force on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from hotgrid.llm import conversation_trie, minhash_dedup, spelling


# ------------------------------------------------------- spelling variants
def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


@pytest.mark.parametrize("block", [2, 7, 256])
def test_variants_equal_comparing_all_words(spark, monkeypatch, block):
    # Small lists make the search split them again and again.
    monkeypatch.setattr(spelling, "BLOCK", block)
    draw = random.Random(block)
    words = {"".join(draw.choices("abé", k=draw.randint(6, 8))): draw.choice([5, 5, 6, 30, 200]) for _ in range(220)}
    near = {w: {v for v in words if v != w and one_edit(v, w)} for w in words}
    form = {}
    for w, others in near.items():
        if others and words[best := min(others, key=lambda v: (-words[v], v))] >= 5 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}
    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n bigint"))
    assert set(map(tuple, found.collect())) == want and any(root(w) != f for w, f in form.items())


def test_words_of_whole_texts(spark):
    texts = [("Überall ÜBERALL überall", "x")] * 2 + [(None, None), ("", "x"), ("colour " * 30_000 + "color-colour1colour_Colours", "x"), ("colours " * 5, "x")]
    docs = spark.createDataFrame(texts, "text string, word string")
    counts = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert counts == {"Überall": 4, "überall": 2, "colour": 30_002, "color": 1, "colours": 6}
    assert [(r.word, r.form) for r in spelling.text_variants(docs).orderBy("word").collect()] == [("colour", None), ("colours", "colour")]
    assert spelling.text_variants(docs.limit(0)).count() == 0


# ------------------------------------------------------ conversation trie
def trie_of(conversations):
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[conversations[c][:depth]].append(c)
    children, leaves, kept = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for prefix, found in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            kept[prefix[:depth]] += (len(found) - 1) * len(prefix[-1][1]) if prefix else 0
    ends = lambda k, found: hashlib.sha256(",".join(str(c) for c in found if len(conversations[c]) == len(k)).encode()).hexdigest()
    return {
        (found[0], len(k), members[k[:-1]][0] if k else None, len(found), children[k], leaves[k], kept[k], ends(k, found)) for k, found in members.items()
    }


@pytest.mark.parametrize("light", [1, 40, 20_000])
def test_trie_equals_grouping_all_prefixes(spark, monkeypatch, light):
    # With little weight allowed in a task, components are split by joins.
    monkeypatch.setattr(conversation_trie, "LIGHT", light)
    monkeypatch.setattr(conversation_trie, "STRETCH", 3)
    monkeypatch.setattr(conversation_trie, "IDS_TOGETHER", 4)
    draw, rows = random.Random(light), []
    for c in range(60):
        turns = [(draw.choice(["user", None, ""]), draw.choice(["hi", "hello é", None])) for _ in range(draw.randint(1, 5))]
        # One long chain, and many copies of one conversation.
        turns = [("user", "on")] * 40 if c == 7 else [("user", "on")] * 6 if c % 3 == 0 else turns
        rows += [(c, None if k == 0 else k, role, text, "x") for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id bigint, turn bigint, role string, text string, depth string")
    conversations = defaultdict(tuple, {99: ()})
    for c, _, role, text, _ in rows:
        conversations[c] += ((role or "", text or ""),)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = conversation_trie.prefix_trie(conversation_trie.ordered_turns(table), ids)
    assert set(map(tuple, found.collect())) == trie_of(conversations)


def test_trie_without_turns(spark):
    none = conversation_trie.ordered_turns(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    ids = spark.createDataFrame([(10,), (9,)], "conv_id bigint")
    assert set(map(tuple, conversation_trie.prefix_trie(none, ids).collect())) == trie_of({9: (), 10: ()})
    assert conversation_trie.prefix_trie(none, ids.limit(0)).count() == 0


# --------------------------------------------------- shingle-set components
def test_components_equal_comparing_all_sets(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "LIST_BLOCK", 8)
    monkeypatch.setattr(minhash_dedup, "CLUSTER_BLOCK", 500)
    draw, texts = random.Random(2), [None, "", " \t", "one", "ONE", "one two", "one two one two", "é 中文 😀"]
    for size in (12, 60, 60, 300):
        base = [f"w{draw.randrange(4000)}" for _ in range(size)]
        for _ in range(22):
            # Chains of copies, each a little further from the first.
            base = [f"w{draw.randrange(4000)}" if draw.random() < 0.06 else word for word in base]
            texts.append(" ".join(base))
    texts += [texts[-1], texts[-1].upper(), " ".join(f"v{k}" for k in range(50_000))]
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(3, texts[40], "x"), (5, texts[5], "x"), (5, texts[5], "x")]

    def pairs(text):
        words = (text or "").lower().split()
        return frozenset(zip(words, words[1:])) or frozenset(words)

    sets = [pairs(text) for _, text, _ in rows]
    label = list(range(len(rows)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                label[max(find(i), find(j))] = min(find(i), find(j))
    smallest = defaultdict(lambda: 10**9)
    for i, row in enumerate(rows):
        smallest[find(i)] = min(smallest[find(i)], row[0])
    want = sorted((row[0], len(sets[i]), smallest[find(i)], row[0] == smallest[find(i)]) for i, row in enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _set string")
    assert sorted(map(tuple, minhash_dedup.component_ids(docs, 2, 80).collect())) == want
    assert minhash_dedup.component_ids(docs.limit(0), 2, 80).count() == 0
