"""Queries over whole tables, each against a plain rendering of the same rules."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from sectorpulse.llm import queries

from table_checks import data_dir

WORDS = re.compile(r"[^ \t-\r]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def rows_of(result, *columns):
    return {r[0]: tuple(r)[1:] for r in result.select(*columns).collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_measurements(spark, tables, texts):
    def measure(text):
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = defaultdict(list)
        for k in range(len(words) - 7):
            windows[tuple(words[k : k + 8])].append(k)
        repeated = {k + n for starts in windows.values() if len(starts) > 1 for k in starts for n in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed

    found = rows_of(queries.quality_verdicts(spark, tables), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {k: v[:6] for k, v in found.items()} == {k: measure(t or "") for k, t in texts.items()}
    assert not any(failed and kept for *_, failed, kept in found.values())


def test_repeated_lines(spark, tables, texts):
    keys = {k: [x.strip(" \t\n\v\f\r").translate(LOWER) for x in (t or "").split("\n")] for k, t in texts.items()}
    holders = defaultdict(set)
    for k, own in keys.items():
        for key in own:
            holders[key].add(k)
    expected = {}
    for k, own in keys.items():
        stays = [len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == k for key in own]
        text = "\n".join(x for x, stay in zip((texts[k] or "").split("\n"), stays) if stay)
        expected[k] = len(own), len(own) - sum(stays), sha256(text)
    assert any(dropped for _, dropped, _ in expected.values())
    assert rows_of(queries.documents_without_repeated_lines(spark, tables), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_benchmark_passages(spark, tables, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        own = words(r.text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k : k + 10])].add(str(r.item_id))
    sizes, expected = {len(w) for w in windows}, {}
    for doc_id, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                if ids := windows.get(tuple(own[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= ids
        expected[doc_id] = len(own), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)
    assert any(v[-1] for v in expected.values())
    assert rows_of(queries.benchmark_overlap(spark, tables), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_near_copies(spark, tables, texts):
    sets = {}
    for k, text in texts.items():
        words = WORDS.findall((text or "").translate(LOWER))
        sets[k] = {tuple(words[n : n + 3]) for n in range(max(1, len(words) - 2))} if words else set()
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 90 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    assert len(set(group.values())) < len(group)
    assert rows_of(queries.near_copy_groups(spark, tables), "doc_id", "n_shingles", "component_id") == {k: (len(sets[k]), group[k]) for k in sets}


def test_archived_pages(spark, tables):
    payloads = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    newest = {}
    for k in sorted(payloads):
        newest[payloads[k]] = k
    expected = {}
    for k, payload in payloads.items():
        first = newest[payload] == k
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[k] = len(payload), digest, "response" if first else "revisit", None if first else newest[payload]
    assert rows_of(queries.archived_pages(spark, tables), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_toxicity_on_held_out_labels(spark):
    root = data_dir("sf0.1")  # smaller tables have too few toxic documents to judge by
    scored = rows_of(queries.toxicity_scores(spark, root), "doc_id", "held_out", "score", "predicted")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    assert all(held == (zlib.crc32(str(k).encode()) % 5 == 0) and 0 <= score <= 1 and said == (score >= 0.5) for k, (held, score, said) in scored.items())
    held = [(labels[k], score) for k, (out, score, _) in scored.items() if out and k in labels]
    toxic, clean = (np.array([s for label, s in held if label == kind]) for kind in (1, 0))
    assert (toxic[:, None] > clean).mean() > 0.9
    assert (clean >= 0.5).mean() < 0.1


def test_packed_documents(spark, tables, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain.encode_special_tokens = True
    expected = Counter()
    for k, text in texts.items():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for start in range(0, len(ids), 4096):
            own = ids[start : start + 4096]
            expected[k, start // 4096, start, len(own), zlib.crc32(own.tobytes())] += 1
    found = queries.packed_documents(spark, tables).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([0] + [n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(places) <= sum(r.length for r in found) / 4096 + 4
