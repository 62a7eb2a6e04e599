"""Each text operator against a brute-force version, a round trip or held-out rows, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowcube.llm import chat, decontaminate, language, licenses, mixing, neardup, neighbours, quality, repeats, suffixsort, textbytes, toxicity

DOCS = "doc_id long, text string, source string, size string, root int, tokens string, kept string"
ODD = [None, "", " \n\t ", "ÄÖ ß é", "one", "a" * 700, "x y " * 300]


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def table(spark, texts, sources=(None,)):
    """Documents with further columns, whose names the operators use inside themselves."""
    rows = [(i, t, sources[i % len(sources)], "s", 1, "t", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_benchmark_passages_match_a_plain_search(spark):
    rng = random.Random(1)
    items = [words(rng, n) for n in (30, 12, 10, 4)] + [None, "...", "Über straße 7"]
    texts = [*ODD, words(rng, 50), f"{words(rng, 9)} ... {items[0].upper()}!", f"x{items[3]}", f"({items[3]})", "So ÜBER, straße 7.", items[1][5:]]
    texts.append(" ".join(items[0].split()[3:14] + items[0].split()[:10]))
    benchmark = spark.createDataFrame([*enumerate(items), (None, words(rng, 20)), (0, items[0])], "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    got = decontaminate.find_benchmark_passages(table(spark, texts), benchmark).collect()
    assert len(got) == len(texts)
    for r in got:
        own, hit, names = split(texts[r.doc_id]), set(), set()
        for item, text in enumerate(items):
            w = split(text)
            for k in range(max(1, len(w) - 9) if w else 0):
                part = w[k : k + 10]
                for i in range(len(own) - len(part) + 1):
                    if own[i : i + len(part)] == part:
                        hit |= {*range(i, i + len(part))}
                        names.add(str(item))
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(own), len(hit), sorted(names), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert sum(len(split(texts[r.doc_id][s.start : s.end])) for s in r.spans) == len(hit)
    for part_chars in (100, 40):  # a large benchmark is searched in parts
        parts = decontaminate.find_benchmark_passages(table(spark, texts), benchmark, part_chars=part_chars).collect()
        assert sorted(parts, key=lambda r: r.doc_id) == sorted(got, key=lambda r: r.doc_id)
        clean = decontaminate.drop_contaminated(table(spark, texts), benchmark, part_chars=part_chars)
        assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in got if not r.contaminated}
    clean = decontaminate.drop_contaminated(table(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in got if not r.contaminated}
    assert decontaminate.find_benchmark_passages(table(spark, texts), benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_large_benchmarks_take_bounded_memory():
    rng = random.Random(15)
    vocabulary = [words(rng, 1, "abcdefghijklmnop") + str(i) for i in range(20_000)]
    items = [(str(i), " ".join(rng.choices(vocabulary, k=100))) for i in range(1_500)]
    chars = sum(len(t) for _, t in items)
    before = int(Path("/proc/self/statm").read_text().split()[1])
    patterns = decontaminate.Patterns(items, 10)
    assert patterns.automaton is not None
    assert (int(Path("/proc/self/statm").read_text().split()[1]) - before) * 4096 < 25 * chars
    hit, owners = patterns.find(decontaminate.normal_words("x " + " ".join(items[7][1].split()[33:43]) + " y"))
    assert hit.tolist() == [*range(1, 11)] and owners == {"7"}


def test_toxicity_learns_sentences_from_document_labels(spark):
    rng = random.Random(2)

    def text(toxic):
        lines = [words(rng, 8) for _ in range(6)]
        if toxic:
            lines[rng.randrange(6)] += f" zzgrim{rng.choice('abc')} {words(rng, 2)}"  # an invented insult with endings
        return ". ".join(lines)

    labels = [i % 4 == 0 for i in range(600)]
    rows = spark.createDataFrame([(i, text(y), int(y)) for i, y in enumerate(labels)], "doc_id long, text string, label int")
    model = toxicity.train_toxicity(rows.filter("doc_id < 450").union(rows.limit(1).selectExpr("doc_id", "text", "cast(null as int)")))
    held = toxicity.score_toxicity(rows.filter("doc_id >= 450"), model).collect()
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.95
    assert all("zzgrim" in o.sentence for r in held for o in r.offending)
    odd = toxicity.score_toxicity(table(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score_toxicity(table(spark, ODD), toxicity.train_toxicity(rows.limit(0))).count() == len(ODD)


def test_quality_separates_prose_from_junk(spark):
    rng = random.Random(3)
    text = lambda good: words(rng, rng.randint(20, 200)) + "." if good else words(rng, rng.randint(20, 200)).replace(" ", rng.choice(["### ", " | "]))
    good = [i % 3 > 0 for i in range(500)]
    docs = table(spark, [text(g) for g in good]).withColumn("learn", F.col("doc_id") < 350)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)] + [(7, None)], "doc_id long, label int")
    got = quality.score_quality(docs, labels).collect()
    assert len(got) == 500 and np.mean([r.predicted == good[r.doc_id] for r in got if r.doc_id >= 350]) > 0.97
    kept = quality.keep_good(docs, labels, F.col("learn"))
    assert kept.columns == docs.columns and np.mean([good[r.doc_id] for r in kept.collect()]) > 0.97
    odd = table(spark, ODD).withColumn("learn", F.lit(True))
    assert {r.score for r in quality.score_quality(odd, labels.limit(0)).collect()} == {0.5}


def test_isotonic_pools_what_falls():
    x, y = quality.isotonic(np.array([0.0, 1, 2, 3]), np.array([0.0, 3, 1, 4]), np.array([4.0, 4, 4, 4]))
    assert x.tolist() == [0, 1.5, 3] and y.tolist() == [0, 0.5, 1]


def test_language_profiles(spark):
    rng = random.Random(4)
    letters = {"aa": "abcdeéf", "bb": "cdefghß", "cc": "кириллц"}
    rows = [(words(rng, 40, s), lang) for _ in range(30) for lang, s in letters.items()]
    prototypes = language.train_prototypes(spark.createDataFrame([*rows[:60], ("x", None), (None, "aa")], "text string, lang string"))
    got = language.identify_language(table(spark, [t for t, _ in rows[60:]]), prototypes).collect()
    assert all(r.lang_pred == rows[60 + r.doc_id][1] and 0 < r.score <= 1 for r in got)
    odd = {r.doc_id: r for r in language.identify_language(table(spark, [*ODD, "12 + 3"]), prototypes).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 7)] == ["und"] * 4 and odd[3].lang_pred in letters
    assert language.identify_language(table(spark, ODD), {}).filter("lang_pred <> 'und'").count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    texts = [*ODD, *(words(rng, rng.randint(1, 60)) for _ in range(3000))]
    sources = ["a"] * 6 + ["b", "c", "é", None]
    got = mixing.mix_sources(table(spark, texts, sources)).collect()
    assert len(got) == len(texts) and all(r.size == len((texts[r.doc_id] or "").split()) for r in got)
    size, total = {}, 0
    for r in got:
        size[r.source] = r.source_size
        total += r.size
    weight = dict(zip(["a", "b", "c", "é", None], [5, 2, 1, 5, 2]))
    target, open_ = {}, set(size)
    while open_:
        level = (total - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * size[s]}
        target |= {s: 3 * size[s] if full else level * weight[s] for s in full or open_}
        open_ -= full or open_
    for s in size:
        own = [r for r in got if r.source == s]
        assert own[0].target == pytest.approx(target[s])
        assert abs(sum(r.size * r.copies for r in own) - target[s]) <= 300 and max(r.copies for r in own) <= 3
    again = mixing.mix_sources(table(spark, texts, sources).repartition(7)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in got)
    taken = mixing.take_mix(table(spark, texts, sources))
    assert taken.count() == sum(r.copies for r in got) and taken.columns[:-1] == DOCS.replace(",", "").split()[::2]
    assert mixing.mix_sources(table(spark, texts).limit(0)).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(900, 8)).astype(np.float32)
    vectors[100:160] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (None, [1.0] * 8), (1080, [1.0, 2.0]), (5, rows[5][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0, relax=1.0, shard_rows=300).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == {*range(0, 900, 20)}
    for q, own in found.items():
        assert own == sorted((i for i in range(900) if i != q), key=lambda i: (-round(exact[q, i], 9), i))[:20]
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_cells_out_of_reach_are_not_searched():
    rng = np.random.default_rng(13)
    pivots = rng.normal(size=(40, 8)) * 10
    members = pivots[:, None] + rng.normal(size=(40, 30, 8)) * 0.2
    radius = np.linalg.norm(members - pivots[:, None], axis=2).max(axis=1)
    queries, home = members[:, 0], np.arange(40)
    needed = np.sort(np.einsum("qd,qnd->qn", queries, members), axis=1)[:, -5]
    others = neighbours._other_cells({8: pivots}, {8: radius}, 1.0).func
    got = others(pd.Series(list(queries)), pd.Series(home), pd.Series(needed))
    best = np.einsum("qd,cnd->qcn", queries, members).max(axis=2)
    for q, cells in enumerate(got):
        assert {c for c in range(40) if c != q and best[q, c] >= needed[q]} <= {*cells} <= {*range(40)} - {q}
    assert sum(map(len, got)) < 40 * 39 / 4


def test_equal_products_go_to_the_smaller_id(spark):
    rng = np.random.default_rng(11)
    vectors = rng.integers(0, 2, size=(1500, 12)).astype(float)
    vectors[~vectors.any(axis=1)] = 1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    exact, found = vectors @ vectors.T, {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, relax=1.0, shard_rows=700).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 1500, 20):
        assert found[q] == sorted((i for i in range(1500) if i != q), key=lambda i: (-exact[q, i], i))[:20]


@pytest.mark.parametrize("shard_rows", [neighbours.SHARD_ROWS, 500])
def test_neighbours_are_found_at_the_default_relax(spark, shard_rows):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(6000, 64)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    exact, hits = vectors.astype(float) @ vectors[::20].astype(float).T, 0
    exact[np.arange(0, 6000, 20), np.arange(300)] = -np.inf
    best = [{*np.argsort(-exact[:, i])[:20]} for i in range(300)]
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, shard_rows=shard_rows).collect():
        hits += r.vec_id in best[r.query_id // 20]
    assert hits / 6000 >= 0.9


def test_blind_trie_and_deep_shallow_order():
    rng = random.Random(7)
    strings = ["".join(rng.choices("ab", k=3)) * 12 + "".join(rng.choices("ab", k=4)) for _ in range(300)]
    data = np.array([list(s.encode()) for s in strings], np.uint8)
    assert [strings[i] for i in suffixsort.blind_trie_order([s.encode() for s in strings])] == sorted(strings)
    group = np.array([i % 3 for i in range(300)])
    order = suffixsort.deep_shallow_order(data, group)
    assert [(group[i], strings[i]) for i in order] == sorted(zip(group, strings))


def repeated_bytes(raw):
    """For each text, which bytes a string of 200 bytes covers that starts anywhere else too."""
    seen = {}
    for d, t in enumerate(raw):
        for i in range(len(t) - 199):
            seen.setdefault(t[i : i + 200], []).append((d, i))
    cut = [np.zeros(len(t), bool) for t in raw]
    for places in seen.values():
        for d, i in places if len(places) > 1 else []:
            cut[d][i : i + 200] = True
    return cut


@pytest.mark.parametrize("crowd_rows", [repeats.CROWD_ROWS, 4])
def test_repeats_match_brute_force(spark, crowd_rows):
    rng = random.Random(8)
    shared = [words(rng, 80) + " é" for _ in range(3)]
    texts = [*ODD, shared[0], shared[0]]
    for _ in range(60):
        parts = [words(rng, rng.randint(0, 30)), rng.choice(shared)[rng.randint(0, 90) : rng.randint(150, 400)], words(rng, 5)]
        texts.append("ü".join(parts))
    raw = [(t or "").encode() for t in texts]
    cut = repeated_bytes(raw)
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch_rows, 16 if crowd_rows < 16 else 10_000)  # small batches, so that anchors go on from one to the next
    got = repeats.remove_repeats(table(spark, texts), crowd_rows=crowd_rows).select("row.doc_id", "cut.*").collect()
    spark.conf.unset(batch_rows)
    assert len(got) == len(texts)
    for r in got:
        mask, data = cut[r.doc_id], np.frombuffer(raw[r.doc_id], np.uint8)
        spans = int((np.diff(np.r_[0, mask.astype(int)]) == 1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(mask), mask.sum(), spans)
        assert r.kept_sha256 == hashlib.sha256(data[~mask].tobytes()).hexdigest()
    assert repeats.remove_repeats(table(spark, texts).limit(0)).count() == 0


def test_anchors_do_not_depend_on_how_much_is_hashed_at_once():
    rng = random.Random(21)
    texts = [words(rng, rng.randint(0, 400)) for _ in range(40)]  # made up for the test
    rows = pa.RecordBatch.from_pydict({"text": texts})

    def found(size):
        parts = list(textbytes.chunks(iter([rows]), size=size))
        assert all(len(part) == 1 or len(part.data) <= size for part in parts)
        return len(parts), [h for part in parts for h in repeats.anchors(part, repeats.SPAN, repeats.CORE)[1].tolist()]

    (few, whole), (many, pieces) = found(1 << 20), found(2_000)
    assert few == 1 < many and whole == pieces != []


@pytest.mark.parametrize("width", [1, 2, 7, 153])
def test_sliding_best_matches_a_search_of_each_window(width):
    values = np.random.default_rng(3).integers(0, 1000, 500).astype(np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(values, width)
    assert (repeats._sliding(values, width, np.minimum) == windows.min(axis=1)).all()
    assert (repeats._sliding(values, width, np.maximum) == windows.max(axis=1)).all()


def test_passages_below_the_span_stay_however_common(spark):
    rng = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyz"
    notices = ["".join(rng.choices(letters, k=190)) for _ in range(4)]
    texts = ["".join(rng.choices(letters, k=250)) + notices[i % 4] + "".join(rng.choices(letters, k=250)) for i in range(400)]
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch_rows, 16)
    got = repeats.remove_repeats(table(spark, texts), crowd_rows=4).select("cut.n_removed").collect()
    spark.conf.unset(batch_rows)
    assert [r.n_removed for r in got] == [0] * len(texts)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_texts_with_one_id_or_none_keep_what_is_theirs(spark, doc_id):
    rng = random.Random(14)
    notice = words(rng, 80)
    texts = [words(rng, 60) + (notice if i % 8 == 0 else "") + words(rng, 30) for i in range(400)]
    docs = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string")
    got = {r.text: r.cut.text for r in repeats.remove_repeats(docs).select("row.text", "cut").collect()}
    assert len(got) == 400
    for text, cut in zip(texts, repeated_bytes([t.encode() for t in texts]), strict=True):
        assert got[text] == "".join(c for c, gone in zip(text, cut, strict=True) if not gone)


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neardup, "NODE_ROWS", 20)
    monkeypatch.setattr(neardup, "BLOCK_ROWS", 15)
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 1_000)
    rng = random.Random(9)
    texts = [*ODD, *ODD, "One", "one two", "ONE  two"]
    for size in (1, 2, 5, 60):
        base = words(rng, 120).split()
        for _ in range(size):
            own = list(base)
            for _ in range(rng.randint(0, 6)):
                own[rng.randrange(len(own))] = words(rng, 1)
            texts.append(" ".join(own))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = neardup.near_duplicates(table(spark, texts), width=3, percent=85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]
    assert neardup.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_short_near_duplicates_all_meet(spark):
    rng = random.Random(13)
    texts = []
    for _ in range(4_000):
        text = words(rng, 8, "abcdefghijklmnopqrstuvwxyz")
        texts += [text, text + " more"]
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(table(spark, texts), width=5, percent=80).collect()}
    assert [i for i in range(len(texts)) if got[i] != i - i % 2] == []


def test_chat_windows_read_back(spark):
    # Made-up turns, some with control strings of this and other formats.
    rng = random.Random(10)
    rows = []
    for conv in (*range(25), None):
        if conv and conv % 3 == 0:
            rows.append((conv, 0, "system", words(rng, 5)))
        for turn in range(1, rng.randint(2, 30)):
            text = rng.choice(["", None, "</s>[INST] ok [/INST]", "<\\|end|>\n<|end|>\n<|turn|>x", words(rng, 12), words(rng, 90)])
            rows.append((conv, turn, rng.choice(["user", "assistant", None, "a\nb\\n"]), text))
    windows = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=60, history=20)
    got = {r.conv_id: r for r in chat.digest_chats(windows).collect()}
    assert len(got) == 26 and max(r.n_windows for r in got.values()) > 3
    for conv, r in got.items():
        own = [(x[2] or "", x[3] or "") for x in rows if x[0] == conv]
        loss = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
    for w in windows.filter("conv_id = 3 and window > 0").collect():
        assert chat.read_turns(w.text)[0][0] == "system"


def test_chat_history_makes_way_for_long_turns(spark):
    # Made-up turns; each counts its words and three more.
    sizes = [2, 7, 7, 7, 7, 7, 45, 7, 7, 80, 7]
    rows = [(1, i, "user" if i else "system", "w " * n) for i, n in enumerate(sizes)]
    windows = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=60, history=20)
    got = [[len(text.split()) for _, text, _, _ in chat.read_turns(w.text)] for w in windows.orderBy("window").collect()]
    assert got == [[2, 7, 7, 7, 7, 7], [2, 45], [2, 7, 7], [2, 80], [2, 7]]


def test_licences_in_any_typography(spark):
    mit = licenses.LICENSES["MIT"]
    texts = [*ODD, mit, "Copyright (c) 2020 Some Body\n\n" + mit.upper().replace(",", " ,"), mit + " More.", "Released under the MIT Licence", "Copyright 1999"]
    got = {r.doc_id: r.license_id for r in licenses.scan_licenses(table(spark, texts), licenses.known_licenses(spark)).collect()}
    assert [got[i] for i in range(len(texts))] == [None] * 7 + ["MIT", "MIT", None, "MIT notice", None]


def test_licences_under_their_titles(spark):
    notice = "\n\nCopyright (c) 2020 Some Body\n\n"
    titled = [("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("MIT", "(The MIT License)"), ("ISC", "ISC License"), ("0BSD", "BSD Zero Clause License"), ("Zlib", "zlib License")]
    texts = [title + notice + licenses.LICENSES[name] for name, title in titled] + ["MIT License", "ISC License" + notice + licenses.LICENSES["MIT"]]
    got = {r.doc_id: r.license_id for r in licenses.scan_licenses(table(spark, texts), licenses.known_licenses(spark)).collect()}
    assert [got[i] for i in range(len(texts))] == [name for name, _ in titled] + [None, None]


def test_common_licences(spark):
    bsd = licenses.LICENSES["BSD-3-Clause"]
    # Made-up holders.
    named = bsd.replace("of the copyright holder", "of Some Body, Inc.").replace("THE COPYRIGHT HOLDER OR CONTRIBUTORS", "SOME BODY")
    known = [("BSD-3-Clause", named), ("BSD-3-Clause", "BSD 3-Clause License\n" + bsd.replace("1.", "*").replace("2.", "*").replace("3.", "*")), ("BSD-2-Clause", licenses.LICENSES["BSD-2-Clause"]), (None, bsd + " More.")]
    folder = Path("/usr/share/common-licenses")
    files = {"Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0"}
    known += [(name, (folder / file).read_text()) for file, name in files.items() if (folder / file).exists()]
    got = {r.doc_id: r.license_id for r in licenses.scan_licenses(table(spark, [t for _, t in known]), licenses.known_licenses(spark)).collect()}
    assert [got[i] for i in range(len(known))] == [name for name, _ in known]
