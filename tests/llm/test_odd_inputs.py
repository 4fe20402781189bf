"""Inputs that operators must not stumble over: equal lengths, shared ids, short items, foreign archives."""

import gzip
import hashlib
import random

from pyspark.sql import functions as F

from heatpanel.llm import decontamination, line_chunks, packing, warc
from heatpanel.session import scratch_path


def filled(placed, counts, capacity):
    """Tokens in every sequence, having checked that pieces neither overlap nor leave gaps."""
    spans, seen = {}, {}
    for length, rank, n, first, offset in placed:
        seen.setdefault(length, []).extend(range(rank, rank + n))
        for s in range(first, first + n):
            spans.setdefault(s, []).append((offset, length))
    assert all(sorted(seen[k]) == list(range(n)) for k, n in counts.items())
    for parts in spans.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert sorted(spans) == list(range(len(spans)))
    return [sum(length for _, length in parts) for parts in spans.values()]


def test_pieces_of_equal_length_share_sequences():
    for counts in ({6: 3000}, {100: 10_000}, {2048: 3, 1025: 5, 1: 7}, {700: 100, 650: 100, 3: 50}):
        used = filled(packing.place_lengths(counts, 2048), counts, 2048)
        if len(counts) == 1:
            assert sum(u < 0.9 * 2048 for u in used) <= 1
    pick = random.Random(1)
    counts = {n: pick.randint(1, 60) for n in pick.sample(range(1, 700), 400)}
    used = filled(packing.place_lengths(counts, 2048), counts, 2048)
    assert sum(used) / (2048 * len(used)) > 0.99


def removed(rows):
    """``rows`` (doc_id, text) without chunks that an earlier place holds, by a plain loop over the operator's own chunks."""
    first, out = {}, []
    for doc_id, _, chunks in rows:
        for pos, c in enumerate(chunks):
            if "\n" in c:
                first[c] = min(first.get(c, (doc_id, pos)), (doc_id, pos))
    for doc_id, _, chunks in rows:
        out.append((doc_id, "\n".join(c for pos, c in enumerate(chunks) if "\n" not in c or first[c] == (doc_id, pos))))
    return sorted(out)


def test_repeated_chunks_of_texts_that_share_an_id(spark):
    pick = random.Random(3)
    # made-up lines in runs that many texts share
    runs = [[f"line {pick.randrange(10**6)}" for _ in range(pick.randint(4, 9))] for _ in range(12)]
    docs = [(pick.randrange(40), "\n".join(line for run in pick.choices(runs, k=pick.randint(1, 5)) for line in run)) for _ in range(90)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    chunks = [tuple(r) for r in df.select("doc_id", "text", line_chunks.chunks()).collect()]
    got = line_chunks.remove_repeated_chunks(df)
    assert sorted((r["doc_id"], r["text"]) for r in got.collect()) == removed(chunks)
    assert got.agg(F.sum("removed_chunks")).first()[0] > 50


def test_short_items_and_blocks_of_the_benchmark(spark):
    items = [(1, "Who  wrote it?"), (2, "who wrote it?"), (3, "art"), (4, ""), (5, None), (None, "who"), (6, "The quick brown fox jumps over the lazy dog again")]
    docs = [(1, "Tell me: WHO wrote\nit?"), (2, "He who wrote items"), (3, "part of it"), (4, "(art)"), (5, "art"), (6, None), (7, ""),
            (8, "so the quick brown fax jumps over the lazy dog again."), (None, "art")]
    benchmark, documents = spark.createDataFrame(items, "item_id int, text string"), spark.createDataFrame(docs, "doc_id int, text string")
    want = {(1, 1, 0), (4, 3, 0), (5, 3, 0), (8, 6, 1)}
    for block_chars in (decontamination.BLOCK_CHARS, 10):
        assert {tuple(r) for r in decontamination.benchmark_leaks(documents, benchmark, block_chars).collect()} == want


def test_leaks_equal_all_pairs_of_documents_and_items(spark):
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abcde") for _ in range(pick.randint(1, 6)))
    items = [" ".join(word() for _ in range(n)) for n in (2, 3, 6, 9, 14, 20, 30) for _ in range(4)]
    docs = []
    for i in range(80):
        held = list(pick.choice(items))
        for _ in range(pick.randint(0, 4)):
            at = pick.randrange(len(held))
            held[at:at + pick.randint(0, 1)] = pick.choice(["", "x", "yy"])
        docs.append((i, " ".join([word(), "".join(held), word()])))

    def least(item, text):
        """Fewest edits between an item and any part of a text, by the plain table of distances."""
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        return min(row)

    want = set()
    for doc_id, text in docs:
        text = decontamination.plain(text)
        for k, item in enumerate(items):
            if len(item) < 25:
                if f" {item} " in f" {text} ":
                    want.add((doc_id, k))
            elif least(item, text) <= len(item) // 25:
                want.add((doc_id, k))
    got = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id int, text string"),
                                          spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want


def test_archives_of_other_writers_and_clashing_columns(spark, tmp_path):
    body = b"<p>made up</p>" * 200_000
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    records = [({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:uuid:1>", "Content-Type": "application/warc-fields"}, b"software: other\r\n"),
               ({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:2>", "Content-Type": "application/http; msgtype=response"}, http + body),
               ({"WARC-Type": "revisit", "WARC-Record-ID": "<urn:uuid:3>", "WARC-Refers-To": "<urn:uuid:2>", "Content-Type": "application/http"}, http)]
    with open(tmp_path / "a.warc.gz", "wb") as out:
        for head, block in records:
            lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
            out.write(gzip.compress(f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"))
    chunks = warc.read_chunks(spark.createDataFrame([(f"file://{tmp_path}/a.warc.gz",)], "archive string")).collect()
    last = {r["record_uri"]: r for r in chunks if r["last"]}
    assert set(last) == {"urn:uuid:1", "urn:uuid:2", "urn:uuid:3"} and all(r["record_id"] is None for r in chunks)
    assert (last["urn:uuid:2"]["payload_bytes"], last["urn:uuid:2"]["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
    assert b"".join(r["data"] for r in sorted(chunks, key=lambda r: r["chunk"]) if r["record_uri"] == "urn:uuid:2") == body
    assert (last["urn:uuid:3"]["refers_to_uri"], last["urn:uuid:3"]["payload_bytes"]) == ("urn:uuid:2", None)

    pages = spark.createDataFrame([(1, "u", b"x" * 2000, 5, "a"), (2, "u", b"x" * 2000, 6, "b")],
                                  "record_id bigint, url string, payload binary, refers_to bigint, payload_digest string")
    again = warc.read_chunks(warc.write_archives(warc.with_revisits(pages), scratch_path(spark, "clash"))).collect()
    assert {(r["record_id"], r["refers_to"]) for r in again} == {(1, 2), (2, None)}
