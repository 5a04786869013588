"""The text operators on small made-up corpora, against plain loops, round trips and held-out rows."""

import base64
import datetime as dt
import glob
import gzip
import hashlib
import io
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from humus.llm import (
    decontamination, licenses, near_duplicates, packing, quality, substrings, token_counts, toxicity, url_filter, warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, places int"


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Rows made up for the tests: copies, near copies, shared passages, nulls, empty, short and repeated rows."""
    base, passage = words(1, 200), words(2, 60)
    near = base[:100] + ["changed"] + base[101:]
    texts = {
        1: " ".join(base), 2: "\n ".join(base), 3: " ".join(near), 4: " ".join(words(3, 80) + passage + words(4, 30)),
        5: " ".join(passage + words(5, 90)), 6: None, 7: "", 8: " \t\n", 9: "two words", 10: "two words",
        11: " ".join(words(6, 9000)), 12: " ".join(["again"] * 300), 13: "ünï ﬁ 'tis <|endoftext|> ½ %%% Don't\x1cx",
    }
    rows = [(k, t, None if k == 9 else "en", "s", len(t or ""), "x", 1) for k, t in texts.items()]
    rows += [rows[4], (5, "another text under a known id", "en", "s", 0, "x", 1), (None, texts[1], None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(corpus, empty):
    got = near_duplicates.near_duplicate_classes(corpus).collect()
    assert len(got) == corpus.count()
    assert {r.doc_id: r.class_id for r in got if r.doc_id != 5} == {
        None: None, 1: 1, 2: 1, 3: 1, 4: 4, 6: 6, 7: 7, 8: 8, 9: 9, 10: 9, 11: 11, 12: 12, 13: 13}
    kept = near_duplicates.one_of_each_class(corpus)
    assert kept.columns == corpus.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([None, 1, 4, 5, 5, 6, 7, 8, 9, 11, 12, 13])
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_near_duplicates_in_a_crowd_of_unlike_texts(spark):
    """Texts made up of one long common passage and an own part: only the pairs with equal own parts belong together."""
    common = words(1, 150)
    texts = [" ".join(common + words(100 + k // 2, 60) + words(900 + k, 2)) for k in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {k: k - k % 2 for k in range(80)}


def test_near_duplicates_in_a_crowd_just_below_the_limit(spark):
    """Texts made up of one common passage and an own sixth; some own parts are nearly equal."""
    common = words(1, 100)
    texts = [" ".join(common + words(100 + k // 3, 18) + words(900 + k, 1)) for k in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {k: k - k % 3 for k in range(240)}


def test_classes_equal_a_comparison_of_all_pairs(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: tuple((r.text or "").encode().split()) for r in docs.collect()}
    shingles = {k: Counter(t[i: i + 5] for i in range(len(t) - 4)) for k, t in texts.items()}
    holders, parent = {}, {k: k for k in texts}

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for k in sorted(texts):
        common = Counter()
        for shingle, n in shingles[k].items():
            for other, m in holders.get(shingle, ()):
                common[other] += min(n, m)
            holders.setdefault(shingle, []).append((k, n))
        size = shingles[k].total()
        links = [other for other, n in common.items() if n >= 0.8 * (size + shingles[other].total() - n)]
        links += [other for other in texts if other < k and texts[k] and texts[other] == texts[k]]
        for other in links:
            low, high = sorted((top(other), top(k)))
            parent[high] = low
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {k: top(k) for k in texts}


def test_stages_with_dots_in_column_names(spark, corpus):
    named = corpus.withColumnRenamed("doc", "a.b").withColumnRenamed("places", "row")
    for stage in (near_duplicates.one_of_each_class, substrings.with_unique_passages):
        assert stage(named).columns == named.columns and stage(named).count() > 5


def test_signatures_estimate_weighted_jaccard():
    left = words(1, 400) + ["again"] * 60
    right = left[:330] + words(2, 70) + ["again"] * 30
    texts = pa.array([" ".join(left), " ".join(right)])
    (found,) = near_duplicates.word_hashes(texts)
    best, _ = near_duplicates.signatures(found, 4096)
    a, b = (Counter(tuple(x[i: i + 5]) for i in range(len(x) - 4)) for x in (left, right))
    assert abs((best[0] == best[1]).mean() - (a & b).total() / (a | b).total()) < 0.03


def test_repeated_passages(corpus, empty):
    got = {(r.doc_id, r.n_words): (r.n_removed, r.kept_text) for r in substrings.remove_repeated_passages(corpus).collect()}
    assert got[2, 200] == (200, "") and got[3, 200][0] == 199 and got[5, 150] == (60, " ".join(words(5, 90)))
    assert got[5, 6][0] == got[4, 170][0] == got[6, 0][0] == got[12, 300][0] == got[None, 200][0] == 0
    whole = substrings.with_unique_passages(corpus)
    assert whole.schema.names == corpus.schema.names and whole.where("doc_id = 8").first().text == " \t\n"
    assert substrings.with_unique_passages(empty).count() == 0


def test_benchmark_items(spark, corpus, empty):
    text = words(6, 9000)
    items = [(1, " ".join(text[4000:4030])), (2, " ".join(text[70:75])), (3, "too short"), (4, None),
             (5, " ".join(text[500:540] + words(9, 5))), (6, " ".join(words(8, 40)))]
    items = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark_items(corpus, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(11, 1), (11, 2), (11, 5)]
    assert decontamination.without_benchmark_items(corpus, items).count() == corpus.count() - 1
    assert decontamination.find_benchmark_items(empty, items.limit(0)).count() == 0


def test_benchmark_items_in_capitals(spark):
    item = " ".join([*words(1, 20), "Größe", *words(2, 20)])
    docs = spark.createDataFrame([(1, " ".join([*words(3, 90), item.upper(), *words(4, 90)])), (2, item), (3, " ".join(words(5, 90)))],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = decontamination.find_benchmark_items(docs, items).collect()
    assert sorted((r.doc_id, r.containment) for r in got) == [(1, 1.0), (2, 1.0)]
    assert decontamination.without_benchmark_items(docs, items).collect() == docs.where("doc_id = 3").collect()


def test_packing(corpus, empty):
    tokenizer = packing.Tokenizer.from_file(f"{packing.os.environ['TOKENIZER_DIR']}/{packing.TOKENIZER_FILE}")
    wanted = Counter()
    for row in corpus.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        wanted.update((row.doc_id, k, len(ids[k: k + 4096]), zlib.crc32(np.array(ids[k: k + 4096], "<u4").tobytes()))
                      for k in range(0, len(ids), 4096))
    got = packing.packed_documents(corpus).collect()
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in got) == wanted
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(r.length for r in got) // 4096)
    assert packing.packed_documents(empty).count() == 0


def test_fullest_combination():
    for left, room, best in (([(7, 1), (5, 2), (3, 1)], 10, 10), ([(6, 5), (4, 1)], 15, 12), ([(9, 1)], 8, 0)):
        chosen = packing.fullest_combination(left, room)
        assert sum(k * n for k, n in chosen.items()) == best and all(n <= dict(left)[k] for k, n in chosen.items())


def test_token_counts(corpus):
    scores = {"▁a": -1.0, "b": -3.0, "ab": -2.0, "▁": -2.5, "▁ab": -3.5, "abc": -2.2, "c": -3.0, "a": -3.0}
    trie = token_counts.ScoreTrie(scores)

    def plain(text):
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            n = len(text[end - 1].encode())
            options = [(best[end - 1][0] + n * trie.byte_score, best[end - 1][1] + n)]
            options += [(best[k][0] + scores[text[k:end]], best[k][1] + 1) for k in range(end) if text[k:end] in scores]
            best.append(max(options, key=lambda x: x[0]))
        return best[-1][1]

    for word in ("abc", "ab", "abcabc", "cab", "zabé", "b"):
        assert trie.count(word.encode()) == plain("▁" + word)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(corpus).collect()}
    assert got[6] == got[7] == got[8] == 0 and got[9] == got[10] > 0


def test_urls(spark):
    urls = [(1, "HTTP://A.Example.COM/en/x?q"), (2, "https://www.example.com/en/"), (3, "http://com"), (4, None),
            (5, "no scheme"), (6, "http://xexample.com/en/"), (7, "http://b.net#/es/"), (8, "http://b.net/es/1")]
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(
        spark.createDataFrame(urls, "page_id long, url string"), rules).collect()}
    assert got == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("com", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("xexample.com", "/en/", "com/", "allow"), 7: ("b.net", "", None, "allow"), 8: ("b.net", "/es/1", "net/es/", "block")}


def test_archives_round_trip(spark, scratch_dir):
    long = "é€" * 30_000 + "\r\n\r\nWARC/1.1\r\n"
    pages = {1: "a", 2: long, 3: "a", 4: None, 5: "", 6: "WARC-Type: response\r\n\r\n0\r\n\r\n"}
    urls = {1: "http://a.example/x?y=1#z", 2: "http://b.example/ü \r\nWARC-Type: fake", 3: "http://c.example/%20", 4: None, 5: "", 6: "x"}
    rows = [(k, urls[k], html) for k, html in pages.items()]
    captured = dt.datetime(2024, 3, 1, 12, tzinfo=dt.UTC)
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/archives", captured)
    got = {r.record_id[10:-1]: r for r in warc.read_archives(spark, f"{scratch_dir}/archives").collect()}
    assert {k: r.payload and r.payload.decode() for k, r in got.items()} == {
        "1": None, "2": long, "3": "a", "4": None, "5": b"", "6": pages[6]}
    assert got["1"].refers_to == "<urn:page:3>" and got["4"].record_type == "revisit"
    assert got["2"].payload_digest == base64.b32encode(hashlib.sha1(long.encode()).digest()).decode()
    assert {k: r.target_uri for k, r in got.items()} == {
        "1": urls[1], "2": "http://b.example/%C3%BC%20%0D%0AWARC-Type:%20fake", "3": urls[3], "4": "urn:page:4", "5": "urn:page:5", "6": "x"}
    records = [fields for file in glob.glob(f"{scratch_dir}/archives/*.gz") for fields, _ in warc.parse_records(gzip.open(file))]
    assert len(records) > len(pages) and {r["WARC-Date"] for r in records} == {"2024-03-01T12:00:00Z"}
    assert all(r.keys() >= {"WARC-Type", "WARC-Record-ID", "WARC-Target-URI", "Content-Length"} for r in records)


def test_damaged_archives_are_refused():
    record = next(warc.page_records("1", b"text", None, None, "2024-03-01T12:00:00Z")) + b"\r\n\r\n"
    assert len(list(warc.parse_records(io.BytesIO(record * 2)))) == 2
    for damaged in (record[:-1], record[:40], record[:-9] + b"\r\n\r\n", b"x" + record):
        with pytest.raises(ValueError):
            list(warc.parse_records(io.BytesIO(damaged)))


def test_empty_archives(spark, scratch_dir):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/archives")
    assert warc.read_archives(spark, f"{scratch_dir}/archives").count() == 0


def test_archives_of_repeated_and_unnamed_pages(spark, scratch_dir):
    long = "long page " * 5_000
    pages = [(1, long), (1, long), (1, long + "!"), (1, "a"), (2, "b"), (None, "b"), (None, "c"), (None, long + "?"), (None, None), (3, "a")]
    table = spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit("http://a.example/"))
    warc.write_archives(table.repartition(3), f"{scratch_dir}/archives")
    got = warc.read_archives(spark, f"{scratch_dir}/archives").withColumn("page_id", warc.page_number("record_id")).collect()
    payloads = {r.record_id: r.payload.decode() for r in got if r.record_type == "response"}
    assert len({r.record_id for r in got}) == len(pages) and len(payloads) == len({html for _, html in pages})
    assert Counter((r.page_id, payloads[r.refers_to or r.record_id]) for r in got) == Counter((k, html or "") for k, html in pages)


def test_quality_rules_keep_good_documents(spark):
    good = [(i, " ".join(words(i, 60)), "en", "s", 0, "x", 1) for i in range(600)]
    junk = [(i, " ".join(w + "%%%" for w in words(i, 60)), "en", "s", 0, "x", 1) for i in range(600, 700)]
    docs = spark.createDataFrame(good + junk + [(700, None, None, "s", 0, "x", 1)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 600), 0) for i in range(0, 700)], "doc_id long, quality int, toxic int")
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(600))
    few = quality.document_quality(docs, labels.where("doc_id % 10 = 0"))  # too few labels to prove any cutoff
    assert few.where("kept").count() == 700


def test_quality_measures(spark):
    """Measures of odd texts made up for the test, against a plain loop."""
    draw = random.Random(9)
    texts = [None, "", " \n\t", "a b c a b c a b c", "a a a a", "x|y\nx|y\n \n\nx|y \n", "é\u00a0é #\x1c$", "one\r\ntwo\x0bthree\x0cone"]
    texts += ["".join(draw.choice(["a ", "b ", "c\n", "# ", "d\t"]) for _ in range(draw.randrange(1, 120))) for _ in range(60)]
    rows = quality.with_measures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i: i + 3]) for i in range(len(found) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), text
        assert r.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))


def test_quality_rules_bound_what_they_reject_together(spark):
    """Each rule alone would lose under 2 % of good documents, all three together more."""
    def measures(i):
        kind = i % 100 if i < 20_000 else i % 3  # one good document in a hundred looks like junk to each rule
        return (i, "en", False, 100, 90 * (kind == 0), 10, 9 * (kind == 1), 100, 90 * (kind == 2))

    schema = ("doc_id long, stratum string, base_failed boolean, word_chars long, n_symbols long, n_lines long, "
              "n_dup_lines long, n_words long, n_repeat_words long")
    measured = spark.createDataFrame([measures(i) for i in range(26_000)], schema)
    labels = measured.select("doc_id", (F.col("doc_id") < 20_000).cast("int").alias("quality"))
    known = labels.where("quality = 1")
    proposed = spark.createDataFrame([("en", 100, 100, 100)], "stratum string, symbols int, lines int, repeats int")
    steps = F.struct(*[quality._step(r).alias(r) for r in quality.RULES]).alias("steps")
    good = measured.join(known, "doc_id").select("stratum", steps)
    assert tuple(quality._proven_cutoffs(good, proposed, -3.0).first()) == ("en", 100, None, None)
    lost = quality.judged(measured, quality.choose_cutoffs(measured, labels)).join(known, "doc_id").where("NOT kept").count()
    assert lost <= quality.MAX_FALSE_REJECTION * known.count()


def test_binomial_tail(spark):
    from math import comb, log
    cases = [(0, 100), (3, 400), (7, 1000)]
    got = spark.createDataFrame(cases, "k int, n int").select(quality.binomial_log_tail(F.col("k"), F.col("n"), 0.02)).collect()
    for (k, n), row in zip(cases, got):
        assert abs(row[0] - log(sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)))) < 1e-9


def test_licenses(spark):
    grant = next(text for name, text in licenses.NOTICES if name == "MIT" and len(text) > 100)
    docs = [(1, " ".join(words(1, 77) + [grant.upper()] + words(2, 50))), (2, "x\nReleased under the\nMIT License."),
            (3, " ".join(words(3, 500))), (4, None), (5, ""), (6, grant[:60])]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: []}


def test_toxicity_on_held_out_documents(spark):
    # "grumble" and "snarl" stand for insults; they are made up for the test.
    rows = [(i, " ".join(words(i, 40) + (["Grumble,"] if i % 4 == 0 else []) + (["snarl."] if i % 8 == 0 else []))) for i in range(600)]
    docs = spark.createDataFrame(rows + [(600, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - (i % 5 == 0), int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    got = [r for r in toxicity.toxic_documents(docs, labels).collect() if r.doc_id >= 300]
    assert sum(r.toxic == (r.doc_id % 4 == 0 and r.doc_id < 600) for r in got) >= 0.97 * len(got)
    assert not any(r.toxic for r in toxicity.toxic_documents(docs, labels.limit(0)).collect())


def test_toxicity_by_word_beginnings(spark):
    # "vrakto" stands for the stem of insults; each of its words has an ending of its own. All are made up for the test.
    rows = [(i, " ".join(words(i, 40) + ([f"vrakto{x}" for x in words(5000 + i, 3)] if i % 4 == 0 else []))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    got = [r for r in toxicity.toxic_documents(docs, labels).collect() if r.doc_id >= 300]
    assert sum(r.toxic == (r.doc_id % 4 == 0) for r in got) >= 0.97 * len(got)


def test_word_beginnings_by_letters():
    (found,) = toxicity.word_hashes(pa.array(["grüßen grüßt grü", None, "", "x grüß"]), [4])
    ((long, hashes),) = found.beginnings
    assert long.tolist() == [0, 1, 4] and len(set(hashes.tolist())) == 1
