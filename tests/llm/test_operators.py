"""Corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from registry_lake.llm import bpe, decontamination, language, line_dedup, ngram_join, quality_rules, secret_scan, toxicity, warc, weak_quality
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_similar_documents_equal_all_pairs(docs, nothing, texts):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert ngram_join.similar_documents(nothing).count() == 0


def _rows_of_joins(plan) -> list[int]:
    """How many rows each join of an executed plan made, the last join first."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _rows_of_joins(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return _rows_of_joins(plan.plan())
    own = [plan.metrics().get("numOutputRows").get().value()] if name.endswith("JoinExec") else []
    children = plan.children()
    return own + [n for i in range(children.size()) for n in _rows_of_joins(children.apply(i))]


def test_documents_that_share_a_few_passages_are_not_paired(spark, monkeypatch):
    """The texts are made up for the test: long ones with three of five passages each, and two that are similar."""
    passages = [prose(100 + k, 30) for k in range(5)]
    texts = ["\n".join([prose(i, 1000), *three]) for i, three in enumerate(itertools.combinations(passages, 3))]
    texts.append(texts[4].replace("\n", " changed\n", 10))
    rows, stored = [], ngram_join.stored

    def watched(df, name):
        if name == "crossing":
            df.collect()
            rows.extend(_rows_of_joins(df._jdf.queryExecution().executedPlan()))
        return stored(df, name)

    monkeypatch.setattr(ngram_join, "stored", watched)
    found = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i if i < 10 else 4 for i in range(11)}
    assert rows and rows[0] <= len(texts)


def test_repeated_passages_go_once_found(docs, nothing, texts):
    spots, cut, seen = {}, defaultdict(set), defaultdict(list)
    for i, t in enumerate(texts):
        spots[i] = [(k, x.strip()) for k, x in enumerate((t or "").split("\n")) if x.strip()]
        for p in range(len(spots[i]) - 2):
            seen[tuple(x for _, x in spots[i][p : p + 3])].append((i, p))
    for places in seen.values():
        for i, p in places[1:]:
            cut[i] |= {k for k, _ in spots[i][p : p + 3]}
    got = line_dedup.without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "lines_removed"]
    for r in got.collect():
        t = texts[r["doc_id"]]
        assert r["text"] == (None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in cut[r["doc_id"]]))
    assert cut[7] and cut[9]
    assert line_dedup.without_repeated_lines(nothing).count() == 0


def test_repeated_passages_of_few_lines_go(spark):
    """The texts are made up for the test."""
    long, other, half, rest = prose(21, 51, 51), prose(22, 60, 60), prose(23, 30, 30), prose(24, 30, 30)
    texts = {
        1: f"{long}\nshort end",
        2: f"{long}\n\n  short end ",
        3: f"a\n{half}\n{rest}\nb\nc",
        4: f"d\n{half}\n{rest}\ne",
        5: f"f\n{half}\ng\n{long}\nh",
        6: "one line",
        7: "one line",
        8: f"one line\n{other}\n{other}\nk",
        9: f"{half}\n{rest}",
    }
    want = texts | {2: "", 4: "d\ne", 5: f"f\n{half}\ng\nh", 7: "", 8: f"one line\n{other}\nk", 9: ""}
    got = line_dedup.without_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"]: r["text"].strip() for r in got.collect()} == want


def test_quality_measures_equal_plain_counts(docs, nothing, texts):
    for r in quality_rules.judged(docs).collect():
        t = texts[r["doc_id"]] or ""
        w, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        times = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if times[tuple(w[k : k + 3])] > 1 for j in range(3)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r["base_failed"] and r["kept"])
    assert quality_rules.judged(nothing).count() == 0


def test_tokens_equal_the_library_and_decode_to_the_text(spark, docs, nothing):
    model = bpe.vocabulary()
    library = Tokenizer.from_str(model)
    odd = spark.createDataFrame([(50, "<|endoftext|>x  <|endoftext|>\r\n  y's 😀 ١٢ ²\x85\x1c"), (51, " a\n\n b\t")], "doc_id long, text string")
    for r in bpe.decoded(bpe.encoded(docs.select("doc_id", "text").unionByName(odd), model, words=20), model).collect():
        assert r["ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")
    assert bpe.decoded(bpe.encoded(nothing, model), model).count() == 0


def test_archives_give_back_every_page(spark, texts, tmp_path):
    html = [*texts, texts[6], "short", "short"]
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://x.example/ü {i}\r\n", t) for i, t in enumerate(html)], "page_id long, url string, html string")
    warc.write_warc(pages, f"file://{tmp_path}/a", file_bytes=2000)
    got = {r["page_id"]: r for r in warc.read_warc(spark, f"file://{tmp_path}/a").collect()}
    assert len(got) == len(html) and len(list((tmp_path / "a").glob("*.warc.gz"))) > 1
    for i, t in enumerate(html):
        copies = [k for k, x in enumerate(html) if (x or "") == (t or "")]
        keeper = max(copies) if len((t or "").encode()) >= 1000 else i
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if keeper == i else ("revisit", keeper))
        assert got[i]["payload"] == ((t or "").encode() if keeper == i else None)
    warc.write_warc(pages.limit(0), f"file://{tmp_path}/none")
    assert warc.read_warc(spark, f"file://{tmp_path}/none").count() == 0


def test_benchmark_passages_are_found_with_edits(spark, docs, nothing):
    pick, items, rows = random.Random(5), [], []
    for i in range(20):
        items.append((i, prose(100 + i, 30)))
        chars = list(" ".join(items[-1][1].split()))
        for _ in range(len(chars) // 10 - 1):
            k = pick.randrange(len(chars))
            chars[k] = pick.choice(["", "z", chars[k] + "y"])
        rows.append((1000 + i, prose(200 + i, 50) + "\n" + "".join(chars).upper() + " " + prose(300 + i, 50)))
    benchmark = spark.createDataFrame([*items, (98, "short"), (99, None)], "item_id long, text string")
    found = decontamination.contaminated(docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string")), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1000 + i, i) for i in range(20)}
    assert decontamination.contaminated(nothing, benchmark).count() == 0
    assert decontamination.without_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_languages_of_held_out_texts(spark, data_root, docs, nothing):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("part", F.col("doc_id") % 3)
    learned = language.train(table.where("part < 2"))
    held_out = language.predict(table.where("part = 2"), *learned)
    assert held_out.where("lang = lang_pred").count() >= 0.97 * held_out.count()
    odd = {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, *learned).collect()}
    assert [odd[i] for i in (0, 1, 2)] == ["und"] * 3 and odd[3] != "und"
    assert language.predict(docs, *language.train(nothing)).where("lang_pred = 'und' and score = 0").count() == docs.count()


def test_toxic_texts_are_rejected_and_clean_ones_kept(spark, docs, nothing):
    """The toxic texts are made up for the test: each holds two words of one of two groups."""
    words = [["clown", "moron", "loser"], ["scum", "trash", "vermin"]]
    rows = []
    for i in range(800):
        group = words[i // 4 % 2]
        rows.append((i, prose(i, 80) + (f" {group[i % 3]} {group[(i + 1) % 3]} and more" if i % 4 == 0 else ""), int(i % 4 == 0), int(i % 8 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, insult int")
    known = table.where("doc_id < 600")
    chain = toxicity.train(table, known)
    judged = toxicity.score(table.where("doc_id >= 600"), chain)
    assert judged.where("toxicity.rejected = (toxic = 1)").count() >= 0.98 * judged.count()
    kinds = judged.where("toxic = 1").groupBy("insult", F.expr("toxicity.kind_1 > toxicity.kind_2")).count().collect()
    assert len(kinds) == 2  # the learned kinds are the two groups of words
    assert not toxicity.score(docs, chain).where("toxicity.rejected").count()
    assert toxicity.score(docs, toxicity.train(table, known.limit(0))).where("text = ''").first()["toxicity"]["rejected"] is False
    named = toxicity.score(table.where("doc_id >= 600"), toxicity.train(table, known, ["insult"]))
    assert named.where("(toxicity.insult > 0.5) = (insult = 1)").count() >= 0.98 * named.count()
    assert toxicity.score(nothing, chain).count() == 0


def test_quality_is_learned_without_labels(spark, data_root, docs, nothing):
    folder = f"{data_root}/sf0.01"
    table = spark.read.parquet(f"{folder}/documents.parquet")
    known = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "label")
    judged = weak_quality.score(table, weak_quality.train(table)).join(known, "doc_id")
    assert judged.where("good = (label = 1)").count() >= 0.9 * judged.count()
    assert {r["quality"] for r in weak_quality.score(docs, weak_quality.train(nothing)).where("doc_id < 3").collect()} == {0.0}
    assert np.isclose(sum(weak_quality.posteriors({"+++": 90, "--+": 10}).values()), 1, atol=0.1)


def test_secrets_are_found_among_long_words(spark, docs, nothing):
    """The credentials are made up for the test."""
    pick = random.Random(2)
    hexes = ["".join(pick.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    rows = [(i, f'{prose(i, 20)} token = "{h}" and then internationalisation{"abcdefghij"[i % 10]} follows') for i, h in enumerate(hexes)]
    found = secret_scan.secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["value"]) for r in found} == set(enumerate(hexes))
    assert secret_scan.secrets(nothing).count() == 0
    assert secret_scan.secrets(docs).where("score is not null").count() == 0


def test_every_secret_of_a_word_is_found(spark):
    """The credentials are made up for the test."""
    pick = random.Random(3)
    keys = ["".join(pick.choice("0123456789abcdef") for _ in range(40)) for _ in range(90)]
    forms = ["a={},b={},c={}", '{{"token":"{}","n":[1,2],"secret":"{}","key":"{}"}}', "https://x.example/a?token={}&key={}&b={}"]
    rows = [(i, f"{prose(i, 20)} {forms[i % 3].format(*keys[3 * i : 3 * i + 3])} internationalisation{'abcdefghij'[i % 10]} follows") for i in range(30)]
    found = secret_scan.secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["word_no"], r["value_no"], r["value"]) for r in found) == [(i // 3, 20, i % 3, k) for i, k in enumerate(keys)]


def test_short_secrets_are_found_after_their_names(spark):
    """The credentials are made up for the test."""
    pick = random.Random(4)
    long = [(i, f'{prose(i, 20)} token = "{pick.randbytes(20).hex()}" and internationalisation{"abcdefghij"[i % 10]} follows') for i in range(60)]
    short = {
        100: ('password = "Tr0ub4d&r!3"', "Tr0ub4d&r!3"),
        101: ("db_password=x9!Kq.2Lz@7, then", "x9!Kq.2Lz@7"),
        102: ("https://x.example/?id=3&api_key=a8F3k2Z9&n=1", "a8F3k2Z9"),
        103: ('{"user":"me","pwd":"p4$$W0rd,7","n":1}', "p4$$W0rd,7"),
        104: ("Secret: 7hG5.k2!Pq9@vX3#mN8z.", "7hG5.k2!Pq9@vX3#mN8z"),
    }
    docs = spark.createDataFrame([*long, *((i, f"{prose(i, 20)} {t} {prose(i, 9)}") for i, (t, _) in short.items())], "doc_id long, text string")
    assert {r["doc_id"]: r["value"] for r in secret_scan.candidates(docs).where("doc_id >= 100").collect()} == {i: v for i, (_, v) in short.items()}
    assert {r["doc_id"]: r["value"] for r in secret_scan.secrets(docs).where("doc_id >= 100").collect()} == {i: v for i, (_, v) in short.items()}
