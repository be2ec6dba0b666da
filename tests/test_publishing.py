"""Corpus texts, round-robin assignment, phrase splicing and publishing."""

from __future__ import annotations

from pyspark.sql import functions as F

from hotgrid.operators.corpus import corpus_texts, inject_phrases, round_robin, splice
from hotgrid.operators.messages import parse_messages


def _lines(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no LONG, line STRING")


def test_splice_examples(spark):
    df = spark.createDataFrame([(0,), (1,), (3,)], "at INT")
    plain = [r.t for r in df.select(splice(F.lit("abcdef"), F.lit("fever"), F.col("at")).alias("t")).orderBy("at").collect()]
    dropped = [r.t for r in df.select(splice(F.lit("abcdef"), F.lit("fever"), F.col("at"), True).alias("t")).orderBy("at").collect()]
    assert plain == [" fever abcdef", "a fever bcdef", "abc fever def"]
    assert dropped == [" fever abcdef", " fever bcdef", "bc fever def"]
    chills = df.select(splice(F.lit("abcdef"), F.lit("chills"), F.col("at"), True).alias("t")).orderBy("at").collect()
    assert [r.t for r in chills] == [" chills abcdef", " chills bcdef", "bc chills def"]


def test_corpus_fields(spark):
    lines = ["id,user,text", "1,u,hello world,z", '2,u,"hello, world"', "3,u,,z", "4,u,", "5,u", "6,u, spaced ,z"]
    got = [(r.line_no, r.text_id, r.text) for r in corpus_texts(_lines(spark, lines)).orderBy("line_no").collect()]
    assert got == [(0, 0, "text"), (1, 1, "hello world"), (2, 2, '"hello'), (6, 3, " spaced ")]


def test_corpus_fields_quoted(spark):
    lines = ['2,u,"hello, world",x', '3,u,"say ""hi"", ok",x', '4,u,"unclosed, more', "5,u", '6,u,"",z', '8,u,ab"c,z']
    got = [(r.line_no, r.text_id, r.text) for r in corpus_texts(_lines(spark, lines), quoted=True).orderBy("line_no").collect()]
    assert got == [(0, 0, "hello, world"), (1, 1, 'say "hi", ok'), (2, 2, "unclosed, more"), (5, 3, 'ab"c')]


def test_round_robin_cycles(spark):
    points = spark.range(10).select(F.col("id").alias("seq"))
    texts = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "text_id LONG, text STRING")
    got = [(r.seq, r.text) for r in round_robin(points, texts).orderBy("seq").collect()]
    assert got == [(s, "abc"[s % 3]) for s in range(10)]


def test_injection_share_and_law(spark):
    rows = spark.range(20000).select(F.col("id").alias("seq"), F.concat(F.lit("text number "), F.col("id").cast("string")).alias("text"))
    phrases = spark.createDataFrame([(1, "fever"), (2, "dry cough"), (3, "fever")], "phrase_id LONG, phrase STRING")
    out = inject_phrases(rows, phrases, seed=11)
    joined = out.join(rows.withColumnRenamed("text", "original"), "seq")
    spliced = joined.where(F.col("phrase").isNotNull())
    share = spliced.count() / 20000
    assert abs(share - 0.2) < 0.02
    # Removing " phrase " once restores the original text.
    restored = spliced.where(F.replace("text", F.concat(F.lit(" "), "phrase", F.lit(" ")), F.lit("")) != F.col("original"))
    assert restored.count() == 0
    assert joined.where(F.col("phrase").isNull() & (F.col("text") != F.col("original"))).count() == 0
    again = inject_phrases(rows.repartition(7), phrases, seed=11)
    assert again.exceptAll(out).count() == 0


def test_empty_text_splices_at_start(spark):
    rows = spark.createDataFrame([(i, "") for i in range(200)], "seq LONG, text STRING")
    phrases = spark.createDataFrame([(1, "fever")], "phrase_id LONG, phrase STRING")
    got = {r.text for r in inject_phrases(rows, phrases).where("phrase IS NOT NULL").collect()}
    assert got == {" fever "}


def test_published_values_parse_back(spark, sf_small):
    from hotgrid.plans.publishing import published_messages

    msgs = published_messages(spark, sf_small)
    points = spark.read.parquet(f"{sf_small}/publish_points.parquet").where("x IS NOT NULL AND y IS NOT NULL")
    assert msgs.count() == points.count()
    back = parse_messages(msgs).select("seq", F.col("x").alias("px"), F.col("y").alias("py"))
    mismatched = back.join(points, "seq").where(~(F.col("px").eqNullSafe(F.col("x")) & F.col("py").eqNullSafe(F.col("y"))))
    assert mismatched.count() == 0


def test_quoted_corpus_matches_csv_reader(spark, data_root):
    import csv

    from hotgrid.plans.publishing import corpus_text_fields_quoted

    for name in ("sf0.001", "odd"):
        folder = f"{data_root}/{name}"
        got = {r.line_no: r.text for r in corpus_text_fields_quoted(spark, folder).collect()}
        expected = {}
        for r in spark.read.parquet(f"{folder}/corpus_lines.parquet").collect():
            fields = next(csv.reader([r.line]))
            if len(fields) >= 3 and fields[2] != "":
                expected[r.line_no] = fields[2]
        assert got == expected


def test_round_trip_agrees(spark, sf_small):
    from hotgrid.plans.publishing import publish_round_trip

    rows = publish_round_trip(spark, sf_small).collect()
    assert rows and all(r.agrees for r in rows)


def test_injection_past_the_inline_bound_gives_the_same_rows(spark, monkeypatch):
    from hotgrid.functions import phrases as phrase_module

    rows = spark.range(3000).select(F.col("id").alias("seq"), F.lit("some text here").alias("text"))
    phrases = spark.createDataFrame([(1, "fever"), (2, "dry cough"), (3, "fever")], "phrase_id LONG, phrase STRING")
    inline = inject_phrases(rows, phrases, seed=5).collect()
    monkeypatch.setattr(phrase_module, "MAX_INLINE_PHRASES", 0)
    joined = inject_phrases(rows, phrases, seed=5).collect()
    assert sorted(inline, key=lambda r: r.seq) == sorted(joined, key=lambda r: r.seq)


def test_corpus_text_file_keeps_line_order(spark, scratch):
    import os

    from hotgrid.sources.tables import read_corpus_text

    os.makedirs(scratch, exist_ok=True)
    path = os.path.join(scratch, "corpus.csv")
    lines = ["status_id,handle,text,lang,created_at"] + [f"{i},u{i % 7},text number {i},en,{1700000000 + i}" for i in range(5000)]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = [(r.line_no, r.line) for r in read_corpus_text(spark, path).orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == list(enumerate(lines))


def test_published_topic_records_have_null_keys(spark, sf_small, scratch):
    from hotgrid.plans.publishing import published_messages

    messages = published_messages(spark, sf_small, target=f"{scratch}/topic")
    topic = spark.read.parquet(f"{scratch}/topic")
    assert topic.columns == ["key", "value"]
    assert topic.where(F.col("key").isNotNull()).count() == 0
    sent = sorted(r.v for r in topic.select(F.col("value").cast("string").alias("v")).collect())
    assert sent == sorted(r.value for r in messages.collect())
