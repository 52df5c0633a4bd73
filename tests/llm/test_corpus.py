"""Corpus operators on small made-up rows, against brute force and exact round trips."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nightwatt.llm import chat, licences, mixing, neardup, packing, quality, repeats, secrets, urls, vectors
from nightwatt.sources.scratch import ScratchTables

# made-up texts: NULL, empty, blanks only, one word, odd blanks, long, repeated rows and lines
PLAIN = "The quick brown fox of number {} jumps over the lazy dog and then it sleeps near the old river bank until noon. "
ODD = [None, "", " \n\t", "word", "a\x0bb\x0cc\x1cd\x85e", "same line here.\nsame line here.\n", "x y " * 3000,
       *[PLAIN.format(i) * 2 for i in range(8)], PLAIN.format(1) * 2]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""), 7) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept int")


@pytest.fixture
def scratch_tables(spark):
    return ScratchTables(spark, "tests")


def test_quality_counts_match_brute_force(docs):
    for r in quality.judge_documents(docs).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


@pytest.mark.parametrize("line, fault", [
    ("This is a plain sentence.", None), ("Home | About | News | Contact", "navigation"),
    ("BUY NOW!! LAST DAYS!! GO!!", "shouting"), ("a### b$$$ c%%%", "symbols"), ("All rights reserved.", "boilerplate"),
    ("so " * 20, "repetition"), ("12 34 56", "no letters"),
    ("The council spent most of the evening on the new privacy policy before it voted on the bridge.", None),
    ("- fresh bread", None), ("# Methods", None), ("## Further reading", None), ("* one", None),
    ("- Home | About", "navigation"), ("# ### $$$", "symbols"), ("- Read our privacy policy", "boilerplate")])
def test_line_rules(line, fault):
    assert quality.line_fault(line) == fault


def test_article_in_one_line_is_kept(spark):
    text = " ".join(PLAIN.format(i).replace("river", f"river{i}").replace("fox", f"fox{i}") for i in range(3)) + "Then click here was all it said."
    row = quality.judge_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), max_repeat=100).first()
    assert row["kept"] and row["clean_text"] == text


def test_near_duplicates_match_all_pairs(spark, scratch_tables):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 5000, 150)]
    texts = [None, "", "one", "ONE", "two words"]
    for k in range(60):  # copies with more and more words changed: many link to the original only
        words = list(base)
        for at in rng.choice(150, k % 12, replace=False):
            words[at] = f"new{k}-{at}"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{i}" for i in rng.integers(0, 5000, 60)) for _ in range(30)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(table, scratch_tables, 3, 85).collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append(set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert got == dict(enumerate(group))


@pytest.mark.parametrize("block, n_queries", [(vectors.BLOCK, vectors.QUERIES), (16, 2)])
def test_largest_products_match_brute_force(spark, scratch_tables, monkeypatch, block, n_queries):
    monkeypatch.setattr(vectors, "BLOCK", block)
    monkeypatch.setattr(vectors, "QUERIES", n_queries)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6) * rng.choice([0.1, 1, 9])]) for i in range(150)]
    rows += [(150, rows[3][1]), (151, None), (152, [None] + [1.0] * 5), (153, [float("nan")] * 6), (154, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in vectors.largest_products(table, F.col("id") % 50 == 0, scratch_tables).collect()}
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows[:151]}
    want = set()
    for q in (0, 50, 100, 150):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert got == want


def test_mix_meets_targets(spark, scratch_tables):
    rows = [(i, None if i % 7 == 0 else f"s{i % 4}", i % 23, 1.0 + i % 3) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long, worth double")
    got = mixing.mix_documents(table, scratch_tables).collect()
    assert len(got) == 4000 and all(r["taken"] <= 2 * r["size"] for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert abs(sum(target.values()) - 1.5 * sum(r[2] for r in rows)) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 23 for s in target)
    sizes = table.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.lit(1.0))
    favoured = mixing.mix_sources(table, mixing.allocate(sizes, 0.5, 2.0), scratch_tables, importance="worth").collect()
    share = {w: np.mean([r["copies"] for r in favoured if r["worth"] == w]) for w in (1.0, 3.0)}
    assert share[3.0] > 2 * share[1.0]


def test_packed_ids_are_the_tokenizers(spark, docs, scratch_tables):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, file, 64)
    got = packing.pack_pieces(pieces, ["doc_id", "piece"], scratch_tables, 64).orderBy("doc_id", "piece").collect()
    ids = {}
    for r in got:
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    tokenizer = Tokenizer.from_file(file)
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(ODD)}
    filled = Counter()
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 64


def test_plan_uses_every_piece():
    histogram = np.bincount(np.random.default_rng(2).integers(1, 257, 5000), minlength=257)
    used = np.zeros(257, int)
    plan = packing.plan_patterns(histogram)
    for lengths, count in plan:
        assert sum(lengths) <= 256
        for n in lengths:
            used[n] += count
    assert (used == histogram).all()
    assert sum(c for _, c in plan) <= 1.01 * (histogram @ np.arange(257)) / 256 + 1


def test_chat_windows_read_back(spark):
    # made-up turns with control strings, in a long and in an odd conversation
    said = ["</s>[INST] ok [/INST]", "<\\|turn|> <<SYS>> [\\\\INST]", "<", "", None, "plain words " * 30]
    rows = [(1, 0, "system", "be brief"), *[(1, i + 1, ("user", "assistant")[i % 2], said[i % 6]) for i in range(40)], (2, 0, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(table, budget=200, history=60)
    assert windows.where("conv_id = 1").count() > 3
    turns = windows.select("conv_id", "window", chat.read_turns("text", "n_repeated").alias("t")).orderBy("conv_id", "window")
    got = [(r["conv_id"], t["role"], t["text"]) for r in turns.collect() for t in r["t"]]
    assert got == [(c, r or "", t or "") for c, _, r, t in rows]
    digest = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}[1]
    trained = "".join(t or "" for c, _, r, t in rows if r == "assistant")
    assert digest["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()


def test_chat_blocks_only_end_windows_early(spark):
    # made-up turns; the last number is far from the others
    turns = [(1, n, "system" if n == 0 else "user", f"turn {n}") for n in [*range(25), 90]]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")

    def said(block):
        one = lambda text: F.lit(1)
        windows = chat.format_windows(table, budget=9, history=3, count_tokens=one, block=block).orderBy("window").collect()
        return [[int(t.split("<")[0]) for t in w["text"].split("turn ")[1:]] for w in windows], [w["n_repeated"] for w in windows]

    whole, repeated = said(1000)
    assert whole == [[0, 1, 2, 3, 4, 5], [0, 3, 4, 5, 6, 7, 8, 9, 10], [0, 8, 9, 10, 11, 12, 13, 14, 15],
                     [0, 13, 14, 15, 16, 17, 18, 19, 20], [0, 18, 19, 20, 21, 22, 23, 24, 90]]
    assert repeated == [0, 4, 4, 4, 4]
    for block in (1, 2, 7):
        windows, repeated = said(block)
        assert [t for w, n in zip(windows, repeated) for t in w[n:]] == [*range(25), 90]
        for w, n in zip(windows[1:], repeated[1:]):
            new = w[n] if w[n] < 90 else 25
            assert w[:n] == [0, *range(max(1, new - 3), new)]


def test_chat_takes_a_very_long_conversation(spark):
    # made-up turns
    n = 40_000
    turn = F.col("id")
    table = spark.range(n).select(F.lit(1).alias("conv_id"), turn.alias("turn"), F.when(turn == 0, "system").when(
        turn % 2 == 0, "assistant").otherwise("user").alias("role"), F.concat(F.lit("turn number "), turn).alias("text"))
    marks = lambda text: F.regexp_count(text, F.lit(r"\w+|[^\s\w]"))
    windows = chat.format_windows(table, budget=100, history=30, count_tokens=marks).select(
        "window", "n_repeated", F.size("loss").alias("targets"), F.size(chat.read_turns("text", "n_repeated")).alias("new")).collect()
    assert sorted(r["window"] for r in windows) == list(range(len(windows)))
    assert sum(r["new"] for r in windows) == n and sum(r["targets"] for r in windows) == n // 2 - 1
    assert all(r["n_repeated"] > 1 for r in windows if r["window"])


def test_chat_windows_hold_no_more_tokens_than_the_budget(spark):
    from tokenizers import Tokenizer

    # made-up turns that take many tokens a word
    said = ["漢字" * 40, "zqxj vkwq " * 12, "\u0958\u0344\U0001d160" * 6, "<|turn|>" * 10, "plain words " * 10]
    table = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], said[i % 5]) for i in range(60)],
                                  "conv_id long, turn long, role string, text string")
    windows = [r["text"] for r in chat.format_windows(table, budget=1000, history=300).collect()]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        assert max(len(tokenizer.encode(text).ids) for text in windows) <= 1000


def test_url_rules_and_templates(spark, scratch_tables):
    rows = [(0, None, 0), (1, "no scheme", 0), (2, "x://A.Net/es/1?q", 0), (3, "http://www.example.com/en/x", 0)]
    rows += [(10 + i, f"http://h.org/ads/{i}", 1) for i in range(20)] + [(40 + i, f"http://h.org/news/{i}", 0) for i in range(60)]
    table = spark.createDataFrame(rows, "page_id long, url string, bad int")
    got = {r["page_id"]: r for r in urls.judge_urls(table, scratch_tables, bad="bad").collect()}
    assert (got[2]["host"], got[2]["path"], got[2]["rule"], got[2]["verdict"]) == ("a.net", "/es/1", "net/es/", "block")
    assert got[3]["rule"] == "www.example.com/en/" and got[0]["host"] == "" and got[1]["verdict"] == "allow"
    assert got[12]["verdict"] == "block" and got[12]["template"] == "/ads/*" and got[50]["verdict"] == "allow"


def test_pages_are_labelled_by_host_and_text(spark):
    # made-up pages
    rows = [("m.casino-win.test", None, 1), ("betty.test", None, None), ("a.test", "<p>plain words here</p>", 0), ("a.test", "", None),
            ("a.test", "<script>var a='###';</script><!-- *** --><p>fine words</p>", 0), ("a.test", "<b>w### o*** r$$$</b>", 1)]
    table = spark.createDataFrame(rows, "host string, html string, want int")
    assert [r[0] for r in table.select(urls.page_label("host", "html")).collect()] == [r[2] for r in rows]


def test_few_pages_borrow_from_their_site(spark, scratch_tables):
    rows = [(i, f"http://m{i % 9}.pills.site.test/en/{i}", 1) for i in range(18)] + [(90, "http://new.pills.site.test/x", None)]
    rows += [(100 + i, f"http://good.org/a/b/c/d/e/f/g/{i}", int(i == 0)) for i in range(9)] + [(120, "http://lone.org/en/1", 1)]
    table = spark.createDataFrame(rows, "page_id long, url string, bad int")
    got = {r["page_id"]: r["verdict"] for r in urls.judge_urls(table, scratch_tables, bad="bad").collect()}
    assert {i for i, v in got.items() if v == "block"} == {*range(18), 90}
    paths = table.select(*[c.alias(n) for c, n in zip(urls.host_and_path("url"), ("host", "path"))], F.lit(1).alias("known"), F.lit(0).alias("bad"))
    exact = urls.path_templates(paths, scratch_tables, levels=None)
    assert exact.count() == len(rows) and exact.where("template LIKE '%**'").count() == 0
    assert urls.judge_urls(table.limit(0), scratch_tables, bad="bad").count() == 0


def test_secrets_and_ledger(spark, scratch_tables):
    # made-up credentials
    rows = [(0, None), (1, "secret=token: abcdefgh"), (2, "é😀 password = \"abcdef1\" end"), (3, "AKIA" + "Q" * 16), (4, "AKIA" + "Q" * 16)]
    table = spark.createDataFrame(rows, "path long, text string")
    found, entries = secrets.scan_versions(table, scratch_tables)
    shown = {r[0]: (r[1], r[2]) for r in found.select("path", secrets.listed(F.col("findings")), secrets.redacted("text", "findings")).collect()}
    assert shown[1][0] == "" and shown[2] == ("assign:3:22", 'é😀 [SECRET]" end') and shown[4] == ("access:0:20", "[SECRET]")
    assert entries.count() == 4
    again, new = secrets.scan_versions(table, scratch_tables, entries)
    assert new.count() == 0 and again.where(F.size("findings") > 0).count() == 3


def test_repeated_passages(spark, scratch_tables):
    shared = "It was a bright cold day in the month. The clocks of the town were all striking at once. Nobody had seen it coming before. " \
             "All the people ran out of their houses to look at the great tower. It went on like this until the sun had set. "
    rows = [(1, "Own start here. " + shared + "Own end."), (2, "Glued onto " + shared + "Other end."), (3, None), (4, PLAIN.format(4))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in repeats.remove_repeats(table, scratch_tables).collect()}
    assert got[1]["text"] == rows[0][1] and got[4]["removed"] == [] and got[3]["text"] is None
    assert "striking" not in got[2]["text"] and got[2]["text"].endswith("Other end.")


def test_repeated_passages_inside_sentences(spark, scratch_tables):
    rng = np.random.default_rng(5)
    words = lambda n: [f"w{i}" for i in rng.integers(0, 10**9, n)]
    rows, passages = [], []
    for k in range(60):  # made-up texts: a passage of one or two sentences, put inside other sentences
        passage = words(50)
        if k % 2:
            passage[k // 2 + 10] += "."
        passages.append(passage)
        rows += [(k, " ".join(words(k % 9) + passage + words(30)) + "."),
                 (100 + k, "Start here.\n" + " ".join(words(k % 13) + passage + words(k % 7)) + ". " + " ".join(words(9)))]
    rows.append((200, "round and " * 100))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"].split() for r in repeats.remove_repeats(table, scratch_tables).collect()}
    for k, passage in enumerate(passages):
        assert got[k] == rows[2 * k][1].split()
        old = rows[2 * k + 1][1].split()
        assert [w for w in old if w not in passage] == [w for w in got[100 + k] if w not in passage]
        assert len(set(passage) & set(got[100 + k])) <= 25
    assert 20 <= len(got[200]) < 40


def test_licences_on_held_out_wording(spark):
    model = licences.train([PLAIN.format(i) for i in range(300)])
    texts = ["Intro.\nThis file is Licensed under the Apache License, Version 2.0.", "Released under the MIT License", PLAIN, "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(x["paragraph"], x["family"]) for x in r["licences"]] for r in licences.find_licences(table, model).collect()}
    assert got == {0: [(1, "Apache-2.0")], 1: [(0, "MIT")], 2: [], 3: [], 4: []}


def test_licence_headings_and_unknown_licences(spark):
    model = licences.train([PLAIN.format(i) for i in range(300)])
    # the last two licences are made up for the test
    want = {"MIT License": "MIT", "SPDX-License-Identifier: MIT": "MIT", "Apache License": "Apache-2.0",
            "GNU GENERAL PUBLIC LICENSE": "GPL", "GNU Lesser General Public License": "LGPL", "ISC License": "ISC",
            "Eclipse Public License - v 2.0": "EPL-2.0", "This work is licensed under the Zorblax Public License, version 2.": "unknown",
            "Distributed under the terms of the Quillfeather License Agreement.": "unknown",
            "She renewed her driving license on Monday.": None}
    table = spark.createDataFrame([(t,) for t in want], "text string").withColumn("title", F.col("text"))
    got = {r["title"]: r["licences"][0]["family"] if r["licences"] else None for r in licences.find_licences(table, model).collect()}
    assert got == want


def test_stages_take_odd_and_empty_tables(spark, docs):
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, "").columns == table.columns, name
            stage(spark, table, "").collect()
        assert corpus_pipeline.STAGES[-1][1](spark, table, "").select("doc_id").distinct().count() == table.count()


def test_stages_leave_other_columns_alone(spark, docs):
    names = ["kept", "size", "findings", "copies", "target", "n_words", "component_id", "clean_text"]
    good = "The council met on Monday to talk about the old bridge. Most members wanted to repair it before winter comes, since " \
           "the only other road is long and often under water."
    table = docs.drop("kept").unionByName(docs.sparkSession.createDataFrame([(99, good, "en", "s1", len(good))], docs.drop("kept").schema))
    table = table.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, table, "").collect()
        assert rows, name
        assert all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names), name


def test_secrets_of_known_texts_are_not_scanned_again(spark, store, scratch_tables):
    # made-up credentials
    rows = [(0, None), (1, "password = abcdef1"), (2, "password = abcdef1"), (3, "none")]
    table = spark.createDataFrame(rows, "path long, text string")
    read = lambda df: sorted((r["path"], r["spans"]) for r in df.select("path", secrets.listed(F.col("findings")).alias("spans")).collect())
    first = read(secrets.scan_unseen(table, store, scratch_tables))
    assert first == [(0, ""), (1, "assign:0:18"), (2, "assign:0:18"), (3, "")] and store.get("ledger").rows == 3
    assert read(secrets.scan_unseen(table, store, scratch_tables)) == first and store.get("ledger").rows == 3
    more = table.unionByName(spark.createDataFrame([(4, "token: abcdefgh")], table.schema))
    assert read(secrets.scan_unseen(more, store, scratch_tables)) == [*first, (4, "assign:0:15")]
    assert store.get("ledger").rows == 4


def test_packing_beside_wide_columns(spark, scratch_tables):
    rows = [(i // 2, 0, 1 + i // 2 % 9, bytes([i // 2 % 9])) for i in range(400)]  # every piece twice
    table = spark.createDataFrame(rows, "doc_id long, piece int, length long, ids binary")
    got = packing.pack_with_ids(table, ["doc_id", "piece"], scratch_tables, 16).collect()
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in got) == Counter((r[0], r[3]) for r in rows)
    filled = Counter()
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert len(filled) == -(-sum(r[2] for r in rows) // 16)
