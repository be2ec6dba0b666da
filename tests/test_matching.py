"""Watch-list matching: literal, case-sensitive substrings, inline or through an index join."""

from __future__ import annotations

from hotgrid.functions.phrases import WatchList, any_phrase_pattern, quote_literal
from hotgrid.operators.matching import AutomatonMatcher, IndexedMatcher, InlineMatcher

KEYWORDS = ["River flood 7", "flood19", "storm", "smoke", "black ice", "landslide", "I SEE FLOOD19", "(!) alert", "hail ", "a\\Eb"]


def _texts(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id LONG, text STRING")


def _phrases(spark, phrases):
    return spark.createDataFrame([(i + 1, p) for i, p in enumerate(phrases)], "phrase_id LONG, phrase STRING")


def test_quote_literal_handles_end_marker():
    assert quote_literal("abc") == "\\Qabc\\E"
    assert quote_literal("a\\Eb") == "\\Qa\\E\\\\E\\Qb\\E"
    assert any_phrase_pattern([]) is None


def test_flagging_cases(spark):
    watch = WatchList.from_rows([(i + 1, p) for i, p in enumerate(KEYWORDS)])
    texts = [
        "a smoke b",
        "brainstorming day",
        "I SEE FLOOD19",
        "smoke and landslide and smoke",
        "Smoke",
        "FLOOD-19",
        "River-flood-7",
        "",
        "new (!) alert today",
        "hail",
        "the hail is here",
        "xa\\Eby",
        "(!)alert",
    ]
    df = _texts(spark, texts)
    kept = {r.id for r in InlineMatcher(watch).keep_flagged(df, ["id"]).collect()}
    assert kept == {0, 1, 2, 3, 8, 10, 11}


def test_empty_list_matches_nothing_and_empty_phrase_matches_all(spark):
    df = _texts(spark, ["a", "", "fever"])
    assert InlineMatcher(WatchList.from_rows([])).keep_flagged(df, ["id"]).count() == 0
    assert InlineMatcher(WatchList.from_rows([(1, "")])).keep_flagged(df, ["id"]).count() == 3


def test_matches_list_every_phrase_row(spark):
    phrases = ["ache", "body aches", "ache", "flu", "FLU", "flu "]
    watch = WatchList.from_rows([(i + 1, p) for i, p in enumerate(phrases)])
    df = _texts(spark, ["my body aches", "FLU flu flu", "no"])
    got = sorted((r.id, r.phrase_id) for r in InlineMatcher(watch).matches(df, ["id"]).collect())
    assert got == [(0, 1), (0, 2), (0, 3), (1, 4), (1, 5), (1, 6)]


def test_indexed_matcher_agrees_with_inline(spark):
    phrases = ["ache", "body aches", "ache", "flu", "FLU", "flu ", "fièvre", "(+) test", "x"]
    texts = ["my body aches", "FLU flu flu", "no", "", "fièvre (+) test", "influence", "xx", "a"]
    df = _texts(spark, texts)
    table = _phrases(spark, phrases)
    inline = InlineMatcher(WatchList.from_rows([(i + 1, p) for i, p in enumerate(phrases)]))
    indexed = IndexedMatcher(table)
    a = sorted((r.id, r.phrase_id) for r in inline.matches(df, ["id"]).collect())
    b = sorted((r.id, r.phrase_id) for r in indexed.matches(df, ["id"]).collect())
    assert a == b
    fa = sorted(r.id for r in inline.keep_flagged(df, ["id"]).collect())
    fb = sorted(r.id for r in indexed.keep_flagged(df, ["id"]).collect())
    assert fa == fb


def test_indexed_matcher_with_empty_phrase(spark):
    df = _texts(spark, ["a", "bc"])
    indexed = IndexedMatcher(_phrases(spark, ["", "c"]))
    got = sorted((r.id, r.phrase_id) for r in indexed.matches(df, ["id"]).collect())
    assert got == [(0, 1), (1, 1), (1, 2)]


def test_watch_list_from_text_file(spark, scratch):
    import os

    from hotgrid.sources.tables import read_phrase_lines

    os.makedirs(scratch, exist_ok=True)
    path = os.path.join(scratch, "watch.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("SARS CoV-2\ncovid19\nflu \nfièvre\n")
    got = [(r.phrase_id, r.phrase) for r in read_phrase_lines(spark, path).orderBy("phrase_id").collect()]
    assert got == [(1, "SARS CoV-2"), (2, "covid19"), (3, "flu "), (4, "fièvre")]


def test_counts_past_the_inline_bound_are_the_same(spark, sf_small, monkeypatch):
    from hotgrid.functions import phrases as phrase_module
    from hotgrid.plans import hotspots

    inline = sorted(tuple(r) for r in hotspots.hotspot_counts(spark, sf_small).collect())
    hits = sorted(tuple(r) for r in hotspots.phrase_hit_counts(spark, sf_small).collect())
    monkeypatch.setattr(phrase_module, "MAX_INLINE_PHRASES", 0)
    assert sorted(tuple(r) for r in hotspots.hotspot_counts(spark, sf_small).collect()) == inline
    assert sorted(tuple(r) for r in hotspots.phrase_hit_counts(spark, sf_small).collect()) == hits


def test_automaton_equals_inline_matching(spark):
    """Among 100,000 phrases, with repeats, an empty one and overlapping ones."""
    texts = [(1, "influenza and flu"), (2, "nothing"), (3, None), (4, ""), (5, "phrase 99999!"), (6, "the flu é (+) test"), (7, "Flu")]
    df = spark.createDataFrame(texts, "id int, text string")
    few = ["flu", "flu", "influ", "é", "(+) test", "phrase 9"]
    for listed in (few, [*few, ""], []):
        inline = InlineMatcher(WatchList.from_rows([(i, p) for i, p in enumerate(listed)]))
        built = AutomatonMatcher(_phrases(spark, listed) if listed else spark.createDataFrame([], "phrase_id bigint, phrase string"))
        assert sorted(r.id for r in built.keep_flagged(df, ["id"]).collect()) == sorted(r.id for r in inline.keep_flagged(df, ["id"]).collect())
        assert sorted((r.id, r.phrase) for r in built.matches(df, ["id"]).collect()) == sorted((r.id, r.phrase) for r in inline.matches(df, ["id"]).collect())
    many = AutomatonMatcher(_phrases(spark, few + [f"phrase {k}" for k in range(100_000)]))
    found = sorted((r.id, r.phrase) for r in many.matches(df, ["id"]).collect() if r.phrase.startswith("phrase"))
    assert found == [(5, "phrase 9"), (5, "phrase 9"), *[(5, "phrase " + "9" * k) for k in range(2, 6)]]
