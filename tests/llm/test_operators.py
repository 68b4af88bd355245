"""Each operator against a plain version on small rows made up for the test, odd ones included."""

import base64
import hashlib
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sectorpulse.llm import decontamination, licenses, line_dedup, mixing, ngram_join, pii, quality_rules, toxicity, url_filter, warc
from sectorpulse.sources.tables import run_folder

WORDS = [f"w{k}" for k in range(400)]


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


BASE = _text(1, 120)
LINE = "This line is long enough to be compared, Ä."
TEXTS = [
    None, "", " \t\n", "one", "one two", "ONE two", BASE, BASE.upper(), BASE.replace(BASE.split()[60], "changed"), BASE + " more",
    _text(2, 5000), f"{LINE}\nx", f" {LINE.replace('This', 'THIS')}\t\ny", LINE, f"{LINE}\n{LINE}", f"{LINE}\n\n", "\n\n", _text(1, 60), "äöü ß 世界 🙂 " * 12,
]
SCHEMA = "doc_id bigint, text string, source string, N_LINES string, score string, slot string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, None if k % 5 == 0 else f"s{k % 3}", "x", "x", "x") for k, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 85), (2, 100)])
def test_similar_groups(spark, docs, empty, words, percent):
    rule, sets = ngram_join.Similarity(words, percent), []
    for text in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(spark, docs, rule).collect()}
    assert found == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    assert ngram_join.similar_groups(spark, empty, rule).count() == 0


def test_repeated_lines(spark, docs, empty):
    result = line_dedup.drop_repeated_lines(spark, docs)
    found = {r.doc_id: r for r in result.collect()}
    assert result.columns == ["doc_id", "text", "source", "score", "slot", "n_lines", "n_dropped"]
    assert [found[k].text for k in (11, 12, 13, 14, 15)] == ["x", "y", "", "", f"{LINE}\n\n"]
    assert [found[k].n_dropped for k in (11, 12, 13, 14, 15)] == [1, 1, 1, 2, 0]
    assert all(found[k].text == t for k, t in enumerate(TEXTS) if not 11 <= k <= 15)
    assert line_dedup.drop_repeated_lines(spark, empty).count() == 0


def test_perfect_hash_fills_all_slots():
    high, low = np.random.default_rng(0).integers(0, 2**64, (2, 5000), dtype=np.uint64)
    assert sorted(line_dedup.PerfectHash.build(high, low).slots(high, low)) == list(range(5000))


def test_benchmark_passages(spark, docs, empty):
    parts = BASE.split()
    items = spark.createDataFrame([("b", " ".join(parts[30:45])), ("a", "One, TWO!"), ("c", None), ("d", "")], "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark(spark, docs, items).collect()}
    assert [found[k]["items"] for k in (4, 5, 6, 7, 17)] == [["a"], ["a"], ["b"], ["b"], ["b"]]
    assert (found[4].n_hit, found[6].n_hit, found[3].n_hit, found[0].n_words) == (2, 15, 0, 0)
    assert decontamination.find_benchmark(spark, empty, items).count() == 0
    assert {r.n_hit for r in decontamination.find_benchmark(spark, docs, items.where("false")).collect()} == {0}
    near = spark.createDataFrame([(0, " ".join(parts[30:35] + ["extra"] + parts[35:40]))], "doc_id int, text string")
    exact, loose = (decontamination.find_benchmark(spark, near, items, slop=s).first().n_hit for s in (0, 1))
    assert exact == 0 and loose > 0


def test_common_phrases_in_a_benchmark_remove_nothing(spark, docs, tmp_path):
    parts = BASE.split()
    items = [("a", "One, TWO!"), ("b", " ".join(parts[30:37])), ("c", " ".join(parts[100:108])), ("d", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()}
    assert kept == set(range(len(TEXTS))) - {6, 7, 8, 9}


def test_quality_rules(docs, empty):
    rows = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    assert (rows[18].n_words, rows[18].word_chars, rows[18].n_repeat_words) == (48, 84, 48)
    assert (rows[14].n_dup_lines, rows[0].n_words, rows[10].n_repeat_words) == (1, 0, 0)
    report = {r.rule: r.n_failed for r in quality_rules.ablations(quality_rules.ledger(docs), quality_rules.BASE).collect()}
    assert report["few_words"] == sum(len((t or "").split()) < 20 for t in TEXTS)
    assert quality_rules.ledger(empty).count() == 0


def test_mixing_keeps_within_a_block_of_the_targets(spark, docs, empty):
    weights = {"a": 7, "b": 2, "c": 1, "d": 3}
    slots = mixing.period(weights)
    assert sorted(sum(slots.values(), [])) == list(range(13))
    for t in range(14):
        assert all(abs(sum(x < t for x in slots[s]) - Fraction(w * t, 13)) < 1 for s, w in weights.items())
    mixed = mixing.interleave(spark, docs, mixing.Mixture(block_chars=50)).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(len(TEXTS)))
    owner = {}
    assert all(owner.setdefault(r.slot, r.source or "") == (r.source or "") for r in mixed)
    assert mixing.interleave(spark, empty).count() == 0


def test_archive_shards_are_even_for_any_page_ids(spark):
    ids = [-(2**63), *range(400), 2**63 - 1]
    pages = spark.createDataFrame([(k, "http://a.example/", f"{k}" * 10) for k in ids], "page_id bigint, url string, html string")
    folder = run_folder(spark, "archive")
    manifest = warc.write_archive(spark, pages, folder, warc.Layout(shard_bytes=20_000))
    records = [r.records for r in manifest.collect()]
    assert sum(records) == len(ids) and len(records) >= 10 and max(records) < 80
    assert spark.read.parquet(f"{folder}/_written").select(F.input_file_name()).distinct().count() == len(records)
    assert sorted(r.page_id for r in warc.read_archive(spark, folder).collect()) == ids


def test_archives_round_trip(spark):
    html = ["<p>ä</p>", None, "", "<p>ä</p>", "x" * 300_000, "a\r\n\r\nb", "<p>ä</p>"]
    pages = spark.createDataFrame([(k * 10**9, None if k == 2 else f"http://a.example/{k} ü", h, 1) for k, h in enumerate(html)], "page_id bigint, url string, html string, file int")
    folder = run_folder(spark, "archive")
    manifest = warc.write_archive(spark, pages, folder, warc.Layout(file_bytes=600))
    assert manifest.count() > 1
    rows = {r.page_id // 10**9: r for r in warc.read_archive(spark, folder).collect()}
    last = {h or "": k for k, h in enumerate(html)}
    for k, h in enumerate(html):
        body, first = (h or "").encode(), last[h or ""]
        assert rows[k].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (rows[k].payload_bytes, rows[k].refers_to) == (len(body), None if first == k else first * 10**9)
        assert rows[k].payload == (body if first == k else None)
    again = run_folder(spark, "archive")
    assert sorted(warc.write_archive(spark, pages, again, warc.Layout(file_bytes=600)).collect()) == sorted(manifest.collect())
    none = run_folder(spark, "archive")
    warc.write_archive(spark, pages.where("false"), none)
    assert warc.read_archive(spark, none).count() == 0


def test_toxicity_finds_unseen_spellings(spark, docs, empty):
    # Invented texts; the label follows one made-up insult.
    rows = [(k, f"{_text(k, 30)} {'blargwit' if k % 2 else 'greeting'} {_text(k + 500, 10)}", k % 2) for k in range(240)]
    table = spark.createDataFrame(rows, "doc_id int, text string, label int")
    model = toxicity.train(table.drop("label"), table.drop("text"))
    fresh = [(k, f"{_text(k + 900, 30)} {'blargwitt' if k % 2 else 'greetings'}") for k in range(40)]
    scored = toxicity.score(spark.createDataFrame(fresh, "doc_id int, text string"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored) >= 36
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, model).collect())
    assert toxicity.score(empty, toxicity.train(table.drop("label"), table.select("doc_id", "label").where("false"))).count() == 0


def test_toxicity_knows_how_frequent_each_label_is(spark):
    # Invented texts that say nothing of their label; one in ten is labelled toxic.
    table = spark.createDataFrame([(k, _text(k, 30), int(k % 10 == 0)) for k in range(1000)], "doc_id int, text string, label int")
    model = toxicity.train(table.drop("label"), table.drop("text"), toxicity.Training(per_label=100, epochs=1, rate=0.01))
    fresh = spark.createDataFrame([(k, _text(k + 2000, 30)) for k in range(50)], "doc_id int, text string")
    assert all(0.05 < r.score < 0.2 for r in toxicity.score(fresh, model).collect())


@pytest.mark.parametrize("rows", ["false", "doc_id > 1000", "label = 1"])
def test_documents_stay_without_labels_to_learn_from(spark, docs, tmp_path, rows):
    labels = spark.range(2000).selectExpr("id as doc_id", "int(id % 2) as label").where(rows)
    labels.withColumnRenamed("label", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()} == {0.5}
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == len(TEXTS)


def test_license_notices(spark, docs, empty):
    text = f"{BASE} Licensed under the apache license, Version 2.0. {BASE}\nReleased under the MIT License\n{_text(3, 40)} licensed under the Apache License version 2.0"
    found = licenses.scan(spark.createDataFrame([(1, text), (2, None), (3, "the license")], "doc_id int, text string")).collect()
    assert Counter(r.license for r in found) == {"Apache-2.0": 2, "MIT": 1}
    assert licenses.scan(docs).count() == licenses.scan(empty).count() == 0


def test_full_license_texts(spark):
    texts = licenses.full_texts()
    edited = texts["MIT"].replace("free of charge", "without charge").replace("SOFTWARE", "PROGRAM").replace("sublicense, ", "")
    rows = [(name, f"{BASE}\n{text}\n{BASE}") for name, text in sorted(texts.items())] + [("MIT", f"{BASE} {edited} {BASE}"), ("All-rights-reserved", f"{BASE} All rights reserved. {BASE}")]
    table = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id int, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.scan(table).collect())
    assert found == [(k, name) for k, (name, _) in enumerate(rows)]


def test_related_licenses_are_told_apart(spark):
    texts = {
        "Licensed under CC BY-SA 4.0": [], "Licensed under CC BY-ND 4.0": [], "Licensed under CC BY 3.0": [],
        "This work is licensed under the GNU Affero General Public License, version 3": [],
        "This work is licensed under the GNU General Public License, version 1": [],
        "Here all the rights are reserved.": [],
        "Licensed under CC BY-SA 4.0. Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0": ["CC-BY-4.0", "CC-BY-NC-4.0"],
        "This work is licensed under GNU General Public License version 3": ["GPL-3.0"],
        licenses.full_texts()["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL"): [],
        "GNU General Public": [],
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [(r.doc_id, r.license) for r in licenses.scan(table).orderBy("doc_id", "first_word").collect()]
    assert found == [(k, name) for k, names in enumerate(texts.values()) for name in names]


def test_all_spellings_of_a_phone_number_stay_linked(spark):
    # Invented numbers.
    spellings = {
        "33": ["+33 1 23 45 67 89", "+33123456789", "+33 (0)1 23 45 67 89", "+33-1-23-45-67-89"],
        "1": ["+1 (017) 555-7713", "+10175557713", "+1.017.555.7713"],
        "353": ["+353 1 555 7713", "+35315557713"],
    }
    table = spark.createDataFrame([(c, t) for c, texts in spellings.items() for t in texts], "code string, text string")
    new = {}
    for r in pii.pseudonymise(table, "key").collect():
        assert r.n_replaced == 1
        new.setdefault(r.code, set()).add(re.sub(r"\D", "", r.text.replace("(0)", "")))
    for code, texts in spellings.items():
        (digits,) = new[code]
        assert digits.startswith(code) and digits != re.sub(r"\D", "", texts[0])


def test_pseudonyms(spark, docs, empty):
    # Invented values; 4111 1111 1111 1111 is a well-known test number.
    texts = ["card 4111 1111 1111 1111, 2024-02-29", "x 4111111111111111 and 4111111111111112", "a.b@c.example 10.1.2.3 +1 (017) 555-7713", "2023-02-30"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    a, b, c, d = (r.text for r in pii.pseudonymise(table, "key").orderBy("doc_id").collect())
    first, second = re.search(r"card ([\d ]{19}), \d{4}-\d\d-\d\d$", a)[1], re.search(r"x (\d{16}) and 4111111111111112$", b)[1]
    assert first.replace(" ", "") == second != "4111111111111111"
    assert not any(x in c for x in ("a.b@", "10.1.2.3", "555-7713")) and d == texts[3]
    assert {r.doc_id: r.text for r in pii.pseudonymise(docs, "key").collect()} == dict(enumerate(TEXTS))
    assert pii.pseudonymise(empty, "key").count() == 0


def test_pseudonyms_beside_other_numbers(spark):
    # Invented values around well-known test numbers; the last is a long row of plain numbers.
    card, other = "4111 1111 1111 1111", "5500-0000-0000-0004"
    texts = [
        "4111111111111111 12/27", f"{card} 123", f"2 {card}", f"{card} {other}", f"7 {card} 2024-02-29", f"{card} 10.1.2.3", f"{card} 2nd",
        "+33 1 23 45 67 89", "+41 44 668 18 00", f"+45 12 34 56 78 {card}", f"{'abcdefgh' * 4}xyz@c.example", "12 " * 20_000,
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = pii.pseudonymise(table, "key").orderBy("doc_id").collect()
    new = re.sub(r"\D", "", rows[0].text[:16])
    spaced = " ".join(new[k : k + 4] for k in range(0, 16, 4))
    assert new != "4111111111111111" and rows[0].text == f"{new} 12/27"
    assert (rows[1].text, rows[2].text, rows[6].text) == (f"{spaced} 123", f"2 {spaced}", f"{spaced} 2nd")
    assert rows[3].text.startswith(f"{spaced} ") and other not in rows[3].text
    assert rows[4].text.startswith(f"7 {spaced} ") and "2024-02-29" not in rows[4].text
    assert rows[5].text.startswith(f"{spaced} ") and "10.1.2.3" not in rows[5].text
    assert rows[7].text.startswith("+33 ") and "23 45 67 89" not in rows[7].text and "668 18 00" not in rows[8].text
    assert rows[9].text.endswith(f" {spaced}") and "34 56 78" not in rows[9].text
    assert "abcdefgh" not in rows[10].text and "xyz@" not in rows[10].text and len(rows[10].text) == len(texts[10])
    assert [r.n_replaced for r in rows[:11]] == [1, 1, 1, 2, 2, 2, 1, 1, 1, 2, 1] and len(rows[11].text) == len(texts[11])


def test_url_verdicts(spark):
    # Invented URLs; those of one site are unwanted.
    known = spark.createDataFrame([(f"http://{'win-big' if k % 2 else 'garden'}{k}.example/p", k % 2) for k in range(60)], "url string, label int")
    urls = ["HTTP://A.Org/x?y", "http://a.org", "http://n.a.org/x/1", None, "plain", "http://win-big99.example/p", "http://garden99.example/p", "http://xa.org/x/"]
    rules = [url_filter.Rule("a.org/", "allow"), url_filter.Rule("a.org/x/", "block")]
    pages = spark.createDataFrame([(k, u, "z") for k, u in enumerate(urls)], "page_id int, url string, HOST string")
    rows = {r.page_id: r for r in url_filter.judge(pages, rules, url_filter.train(known)).collect()}
    assert [rows[k].rule for k in range(8)] == ["a.org/", None, "a.org/x/", None, None, None, None, None]
    assert [rows[k].verdict for k in (0, 2, 3, 4, 5, 6)] == ["allow", "block", "allow", "allow", "block", "allow"]
    assert (rows[0].host, rows[0].path, rows[3].host) == ("a.org", "/x", "")


def test_urls_without_labels(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (2, "http://b.net/"), (3, None)], "page_id int, url string")
    rules = [url_filter.Rule("a.org/", "block")]
    for labels in ([], [("http://b.net/", 1)]):
        model = url_filter.train(spark.createDataFrame(labels, "url string, label int"))
        verdicts = {r.page_id: r.verdict for r in url_filter.judge(pages, rules, model).collect()}
        assert verdicts == {1: "block", 2: "allow", 3: "allow"}
    assert url_filter.judge(pages.where("false"), rules, None).count() == 0


def test_large_groups_in_pieces(spark, monkeypatch):
    # Texts made up for the test: copies of two texts with more and more words changed, and of one that drifts away.
    random, texts = np.random.default_rng(11), []
    for seed in (21, 22):
        for n in range(60):
            words = _text(seed, 200).split()
            for place in random.integers(0, 200, n // 12):
                words[place] = f"x{random.integers(1000)}"
            texts.append(" ".join(words))
    texts += [" ".join(_text(23, 400).split()[k : k + 200]) for k in range(0, 160, 4)]
    rows = [(None if k == 70 else k, texts[k]) for k in random.permutation(len(texts)).tolist()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)

    def groups():
        return sorted((r.doc_id, r.component_id) for r in ngram_join.similar_groups(spark, docs).collect() if r.doc_id is not None)

    whole, later = groups(), []
    places = ngram_join._later_places
    monkeypatch.setattr(ngram_join, "PIECE", 7)
    monkeypatch.setattr(ngram_join, "_later_places", lambda *x: later.append(1) or places(*x))
    assert groups() == whole and later
    sizes = Counter(c for _, c in whole)
    assert sorted(sizes.values())[-3] > 20


def test_a_small_memory_finds_the_same(spark, monkeypatch):
    # Made-up lines and items: many shards of lines, and a benchmark that comes in many parts.
    line = "a line that stands in many of the documents, number {}"
    texts = ["\n".join(line.format(k) for k in range(n % 7, 60, 7)) for n in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(2)
    items = spark.createDataFrame([(k, line.format(k)) for k in range(0, 90, 2)], "item_id bigint, text string")

    def results():
        kept = line_dedup.drop_repeated_lines(spark, docs)
        stricter = line_dedup.drop_repeated_lines(spark, docs, line_dedup.RepeatedLines(min_docs=6), line_dedup.build_index(spark, docs))
        found = decontamination.find_benchmark(spark, docs, items)
        return [sorted(x.collect()) for x in (kept, stricter, found)]

    whole = results()
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 3)
    monkeypatch.setattr(decontamination, "QUERY_BYTES", 200)
    assert results() == whole
    assert {r.n_dropped for r in whole[0]} > {0} and all(r.n_hit for r in whole[2])
    assert sum(r.n_dropped for r in whole[1]) < sum(r.n_dropped for r in whole[0])
