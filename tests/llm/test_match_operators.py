"""Searches and duplicate detection against brute force, and archives read back."""

import hashlib
import random
import re

import numpy as np
import xxhash

from heatpanel.llm import decontamination, hamming_search, passages, simhash, warc
from heatpanel.llm.components import connected_components
from heatpanel.session import scratch_path

DOCS = "doc_id bigint, text string"


def words(rng, n):
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def roots(nodes, links):
    """Smallest reachable node, by union and find."""
    top = {n: n for n in nodes}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)] + \
            [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)] + [(1, 0), (0, 1)]
    apart = [p for p in links if p[0] != p[1]]
    want = roots({n for p in apart for n in p}, apart)
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(got) == len(want) and {r["node"]: r["root"] for r in got} == want
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 256, (20, 8), np.uint8)
    codes = [(centres[i % 20] ^ np.packbits(rng.random(64) < 0.1)).tobytes() for i in range(600)] + [centres[0].tobytes()] * 300
    rows = [(i, c) for i, c in enumerate(codes)]
    df = spark.createDataFrame([*rows, (None, codes[0]), (5000, None), (3, codes[3])], "id bigint, code binary")
    got = {}
    for r in hamming_search.nearest_codes(df, df.where("id % 50 = 0"), 7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["distance"], r["neighbour_id"]))
    bits = np.array([np.frombuffer(c, "<u8")[0] for c in codes])
    for q in range(0, 900, 50):
        distance = np.bitwise_count(bits ^ bits[q])
        best = sorted(zip(distance.tolist(), range(900)))[:7]
        assert sorted(got[q]) == [(k + 1, *x) for k, x in enumerate(best)]
    few = df.limit(3)
    assert hamming_search.nearest_codes(few, few, 7).count() == 9
    assert hamming_search.nearest_codes(df.limit(0), df.limit(0), 7).count() == 0


def reference_print(text):
    own = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_bit_by_bit():
    rng = random.Random(3)
    for text in ["", None, "A", "a b", "É É x y", "x\x0by\x0cz \r\n", " ".join(words(rng, 200)), "same " * 50]:
        assert simhash.fingerprint(text) % (1 << 64) == reference_print(text)


def test_close_fingerprints_equal_all_pairs(spark):
    rng = random.Random(4)
    prints = set()
    for _ in range(60):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(8)}
    signed = sorted(simhash._signed(p) for p in prints)
    near = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) % (1 << 64)).bit_count() <= 3}
    got = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp bigint")).collect()
    assert near and {(r["a"], r["b"]) for r in got} == near and len(got) == len(near)


def test_near_duplicate_groups_and_odd_rows(spark):
    rng = random.Random(5)
    base = words(rng, 400)
    rows = [(10, " ".join(base)), (4, " ".join(base).upper()), (12, " ".join([*base, "end"])), (3, " ".join(words(rng, 300))),
            (20, None), (21, ""), (22, " \n"), (None, " ".join(base)), (10, " ".join(base))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", component_id string")
    got = simhash.near_duplicate_groups(docs).collect()
    want = {10: 4, 4: 4, 12: 4, 3: 3, 20: 20, 21: 20, 22: 20, None: 4}
    assert len(got) == len(rows) and {r["doc_id"]: r["component_id"] for r in got} == want
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r[0] or -1 for r in kept.collect()) == [-1, 3, 4, 20]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def best_substring(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(6)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc ") for _ in range(rng.randint(1, 90))) for _ in range(2))
        assert decontamination.edit_distance_within(item, text) == best_substring(item, text)


def test_leaks_with_and_without_edits(spark):
    rng = random.Random(7)
    items = [(i, " ".join(words(rng, 30)).capitalize()) for i in range(30)] + [(90, None), (91, ""), (92, "ab"), (93, None), (None, "no id " * 9)]
    items.append((50, items[2][1].upper()))
    around = lambda x: " ".join([*words(rng, 50), x, *words(rng, 50)])

    def edited(text, n):
        chars = list(text)
        for at in rng.sample(range(len(chars)), n):
            chars[at] = rng.choice(["", "#", chars[at] + "#"])
        return "".join(chars)

    docs = [(1, around(items[1][1])), (2, around(items[2][1].replace(" ", "\n"))), (4, items[4][1]), (5, None), (6, ""), (7, around("ab")),
            (None, items[1][1]), (9, around(items[1][1] + " " + items[8][1])), (9, around(items[8][1]))]
    docs += [(100 + i, around(edited(items[i][1], len(items[i][1]) // 25))) for i in range(10, 30)]
    docs += [(200 + i, around(edited(items[i][1], len(items[i][1]) // 3))) for i in range(10, 30)]
    df, bench = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(df, bench).collect()}
    # a short item counts as a whole word
    short = {(i, 92) for i, t in docs if i is not None and re.search(r"(?<![a-z])ab(?![a-z])", (t or "").lower())}
    assert (7, 92) in short
    want = {(1, 1), (2, 2), (4, 4), (9, 1), (9, 8)} | {(100 + i, i) for i in range(10, 30)} | short
    assert got == want
    assert decontamination.without_leaks(df, bench).count() == len(docs) - sum(i in {d for d, _ in want} for i, _ in docs)
    assert decontamination.benchmark_leaks(df, bench.limit(0)).count() == 0


def test_compact_windows_cover_every_long_stretch():
    rng = np.random.default_rng(8)
    row = rng.integers(1, 40, 300).astype(np.uint64)
    row[[0, 90, 91, 200, 299]] = 0
    span, windows = 12, list(zip(*(x.tolist() for x in passages.compact_windows(row, 12))))
    for i in range(300 - span):
        for j in (i + span, min(299, i + 30)):
            part = row[i:j]
            holding = [c for lo, c, hi in windows if lo <= i and j - 1 <= hi and i <= c < j]
            if (part == 0).any():
                assert not holding
            else:
                assert holding and row[holding[0]] == part.min()


def test_shared_passages_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(9)
    shared, phrase = words(rng, 55), words(rng, 12)
    near = list(words(rng, 300))
    changed = [w if i % 90 else "changed" for i, w in enumerate(near)]
    text = lambda *parts: " ".join(w for p in parts for w in p)
    docs = [(i, text(words(rng, rng.randint(0, 200)), shared, words(rng, 80))) for i in range(20, 40)]
    docs += [(i, text(words(rng, 60), phrase, words(rng, 60))) for i in range(50, 70)]
    docs += [(80, text(near)), (81, text(words(rng, 30), changed)), (90, None), (91, ""), (92, "short"), (None, text(near)), (80, text(near))]
    got = passages.repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    by_doc = dict(docs[:-1])
    for r in got:
        own, source = by_doc[r["doc_id"]].split(), by_doc[r["source_id"]].split()
        assert r["n_words"] >= 50 and r["similarity"] >= 0.8
        a, b = own[r["start"]:r["start"] + r["n_words"]], source[r["source_start"]:r["source_start"] + r["n_words"]]
        assert len(a) == len(b) == r["n_words"] and np.mean([x == y for x, y in zip(a, b)]) > 0.9
    assert {r["doc_id"] for r in got} | {r["source_id"] for r in got} == {*range(20, 40), 80, 81}
    assert max(r["n_words"] for r in got if r["doc_id"] == 81) > 250
    assert passages.repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_every_close_stretch_is_found():
    runs = lambda *sizes: np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    covered = lambda same: {i for start, end in passages.close_stretches(same) for i in range(start, end)}
    assert covered(runs(200, 10, 70)) >= {*range(200), *range(210, 280)}
    assert list(passages.close_stretches(runs(200, 60, 70))) == [(0, 200), (260, 330)]
    assert list(passages.close_stretches(runs(38, 5, 38))) == [(0, 81)]
    assert list(passages.close_stretches(runs(1000, 100, 1))) == [(0, 1000), (1100, 1101)]
    assert list(passages.close_stretches(np.zeros(9, bool))) == []


def test_short_passages_with_one_changed_place_are_found(spark):
    rng = random.Random(10)
    docs, whole = [], {}
    for i in range(0, 60, 2):
        n = (50, 85, 90)[i % 3]
        near = words(rng, n)
        at = rng.randint(6, n - 6) if n == 50 else n // 2
        changed = near[:at] + [["changed"], ["changed", near[at]], []][i % 3 if n > 50 else 0] + near[at + 1:]
        docs += [(i, " ".join(words(rng, 40) + near + words(rng, 9))), (i + 1, " ".join(words(rng, 20) + changed + words(rng, 70)))]
        whole[i + 1] = (i, 20, 40, len(changed))
    got = passages.repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert {r["doc_id"]: (r["source_id"], r["start"], r["source_start"], r["n_words"]) for r in got} == whole


def test_passages_are_found_behind_a_line_that_an_earlier_document_holds(spark):
    rng = random.Random(11)
    line, more, other = words(rng, 45), words(rng, 10), words(rng, 10)
    ends = [[], more, other, more, other, []]
    docs = [(i, " ".join(words(rng, 30) + line + end + words(rng, 30))) for i, end in enumerate(ends)]
    got = passages.repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert {(r["doc_id"], r["source_id"], r["start"], r["n_words"]) for r in got} == {(3, 1, 30, 55), (4, 2, 30, 55)}


def test_passages_are_found_although_earlier_documents_hold_each_of_their_lines(spark):
    rng = random.Random(13)
    lines = [words(rng, 33) for _ in range(3)]
    apart = lambda: " ".join(w for line in lines for w in line + words(rng, 40))
    near = [w for line in lines for w in line][:98]
    changed = [("changed" if i in (30, 70) else w) for i, w in enumerate(near)]
    docs = [(1, apart()), (2, apart()), (3, " ".join(words(rng, 20) + near + words(rng, 30))), (4, " ".join(words(rng, 50) + changed))]
    got = passages.repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert {(r["doc_id"], r["source_id"], r["start"], r["source_start"], r["n_words"]) for r in got} == {(4, 3, 50, 20, 98)}


def test_passages_are_found_in_documents_that_have_another_source_there(spark):
    rng = random.Random(15)
    docs, whole = [], set()
    for i in range(0, 36, 3):
        before, line, after = words(rng, 10), words(rng, 45), words(rng, 5)
        texts = (before + line, before + line + after, line + after)
        docs += [(i + k, " ".join(words(rng, 30) + text + words(rng, 30))) for k, text in enumerate(texts)]
        whole |= {(i + 1, i, 30, 55), (i + 2, i + 1, 30, 50)}
    got = passages.repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert {(r["doc_id"], r["source_id"], r["start"], r["n_words"]) for r in got} == whole


def test_a_passage_in_many_documents_has_one_source_in_each(spark):
    rng = random.Random(16)
    line, more = words(rng, 45), words(rng, 10)
    docs = [(i, " ".join(words(rng, 30) + line + (more if i else []) + words(rng, 30))) for i in range(12)]
    got = passages.repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted((r["doc_id"], r["source_id"], r["start"], r["n_words"]) for r in got) == [(i, 1, 30, 55) for i in range(2, 12)]


def test_runs_are_only_followed_where_a_document_has_more_of_the_words_around_their_end(spark):
    ends = [(7, 1, 10, [1, 2, 0, 0, 0]), (7, 2, 20, [1, 2, 3, 4, 0]), (7, 3, 30, [8, 9, 0, 0, 0]), (7, 5, 50, [1, 2, 3, 4, 5]), (6, 4, 40, [11, 12, 13, 14, 15])]
    known = spark.createDataFrame(ends, "key bigint, doc_id bigint, at int, around array<bigint>")
    got = passages._closest(known, known).collect()
    assert {(r["doc_id"], r["source_id"], r["source_at"], r["at"]) for r in got} == {(2, 1, 10, 20), (5, 2, 20, 50)}


def test_25_words_around_the_end_of_a_run_are_recognized():
    rng = random.Random(17)
    for inside in range(9, 25):
        for back in (1, -1):
            core, around = words(rng, 25), []
            for _ in range(2):
                texts = [words(rng, 60) + core[::back] + words(rng, 60), words(rng, 70) + core[:inside][::back] + words(rng, 60)]
                hashes, begins = passages.word_hashes([" ".join(t).encode() for t in texts])
                own, source = (passages._Text(passages._runs(hashes[lo:hi], passages.SHINGLE)) for lo, hi in zip(begins, begins[1:]))
                at = 60 if back > 0 else 85 - inside
                turns = passages.edges(source, own, np.array([at]), np.array([at - 70]))
                _, keys, _, stretches = passages._ends(own, [], *turns)
                around.append({(k, i, x) for k, row in zip(keys.tolist(), stretches[:, :3].tolist()) for i, x in enumerate(row)})
            assert around[0] & around[1]


def test_passages_equal_a_search_of_all_pairs_of_stretches(spark):
    rng = random.Random(14)
    pool, docs = [words(rng, rng.randint(20, 120)) for _ in range(12)], []
    for i in range(60):
        parts = []
        for _ in range(rng.randint(1, 3)):
            parts += [w if rng.random() > 0.012 else "changed" for w in rng.choice(pool)] + words(rng, rng.randint(0, 40))
        docs.append((i, parts))
    shingles = {i: [tuple(d[k:k + 5]) for k in range(len(d) - 4)] for i, d in docs}
    want = set()  # (document, start) of every 50-word stretch that an earlier document holds at a similarity of 0.8
    for i, own in shingles.items():
        for a in range(len(own) - 45):
            mine = set(own[a:a + 46])
            for j in range(i):
                near = [k for k, s in enumerate(shingles[j][:-45]) if s == own[a] or shingles[j][k + 45] == own[a + 45]]
                if any(len(mine & (s := set(shingles[j][k:k + 46]))) >= 0.8 * len(mine | s) for k in near):
                    want.add((i, a))
                    break
    got = passages.repeated_passages(spark.createDataFrame([(i, " ".join(d)) for i, d in docs], DOCS)).collect()
    found = {(r["doc_id"], k) for r in got for k in range(r["start"], r["start"] + r["n_words"] - 49)}
    assert len(want) > 1000 and len(want & found) >= 0.9 * len(want)


def test_overlapping_passages_keep_their_places_in_the_source(spark):
    rng = random.Random(12)
    text = words(rng, 140)
    docs = [(1, " ".join(text[60:] + words(rng, 200) + text[:80])), (2, " ".join(text))]
    got = passages.repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert {(r["start"], r["source_start"], r["n_words"]) for r in got} == {(0, 280, 80), (60, 0, 80)}


def test_archives_read_back(spark):
    rng = random.Random(10)
    big = rng.randbytes(5 * warc.CHUNK // 2)
    rows = [(1, "http://a.example/", b"x" * 2000), (9, "http://b.example/ \r\nX: 1", b"x" * 2000), (5, None, b"x" * 2000), (2, "u", b"small"), (3, "u", b"small"),
            (4, "u", b""), (6, "u", b"WARC/1.1\r\n\r\n" * 100), (7, "u", big), (None, "u", b"y" * 1500), (8, "u", b"\r\n" * 700)]
    pages = spark.createDataFrame(rows, "record_id bigint, url string, payload binary")
    archives = warc.write_archives(warc.with_revisits(pages), scratch_path(spark, "archives"), archive_bytes=500)
    chunks = warc.read_chunks(archives).collect()
    last = {r["record_id"]: r for r in chunks if r["last"]}
    assert len(last) == len(rows) and archives.count() > 1
    for i, _, payload in rows:
        r = last[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 9) if i in (1, 5) else ("response", None))
        if r["record_type"] == "response":
            assert b"".join(c["data"] or b"" for c in sorted((c for c in chunks if c["record_id"] == i), key=lambda c: c["chunk"])) == payload
    assert sum(c["record_id"] == 7 for c in chunks) == 3
    assert warc.read_chunks(warc.write_archives(warc.with_revisits(pages.limit(0)), scratch_path(spark, "archives"))).count() == 0
