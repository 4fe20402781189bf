"""Quality scores, line chunks, token counts, chat formatting and packing."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatpanel.llm import chat, line_chunks, packing, quality, token_counts
from heatpanel.llm.tokenization import SharedTokenizer, TokenizerFile, Encoder, default_tokenizer
from heatpanel.session import scratch_path

DOCS = "doc_id bigint, text string"
WORDS = "river stone lamp garden window quiet morning letter bridge paper summer harbour".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def test_quality_tells_held_out_classes_apart(spark):
    rng = random.Random(1)
    # made-up texts: plain sentences are good, shouting and repetition are poor
    good = [(i, prose(rng, rng.randint(20, 200)), 1) for i in range(300)]
    poor = [(300 + i, rng.choice([prose(rng, 60).upper() + "!!", "buy " * 80, prose(rng, 50).replace(" ", " ### ")]), 0) for i in range(150)]
    rows = spark.createDataFrame(good + poor, "doc_id bigint, text string, quality int")
    model = quality.model_for(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    held = rows.where(quality.is_held_out()).select("quality", quality.quality_score(model).alias("score")).collect()
    assert len(held) > 50
    assert np.mean([(r["score"] >= 0.7) == r["quality"] for r in held]) > 0.97


def test_quality_of_odd_texts_and_without_labels(spark):
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "x" * 100000), (2, " \n ")], DOCS)
    model = quality.model_for(odd, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r[0] for r in odd.select(quality.quality_score(model)).collect()} == {0.5}
    assert odd.limit(0).select(quality.quality_score(model)).count() == 0


def test_chunks_join_to_the_text_and_have_two_lines(spark):
    rng = random.Random(2)
    texts = ["", "\n", "a", "a\nb", "a\nb\n", "same\n" * 50] + ["\n".join(prose(rng, 4) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], DOCS).select("text", line_chunks.chunks().alias("c")).collect()
    for r in rows:
        assert "\n".join(r["c"]) == r["text"]
        assert r["text"].count("\n") == 0 or all("\n" in c for c in r["c"])
    assert max(len(r["c"]) for r in rows) > 5


def test_repeated_lines_go_and_the_first_stay(spark):
    rng = random.Random(3)
    lines = lambda n: [prose(rng, 8) for _ in range(n)]
    shared, a, b = lines(30), lines(10), lines(10)
    docs = [(5, "\n".join(shared)), (7, "\n".join(a + shared + b)), (9, "\n".join(shared)), (9, "\n".join(shared)),
            (None, "\n".join(shared)), (11, None), (12, ""), (13, "single line"), (14, "single line")]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS + ", removed_chunks string")
    out = line_chunks.remove_repeated_chunks(df).collect()
    assert len(out) == len(docs)
    got = {r["doc_id"]: r for r in out}
    assert got[5]["text"] == docs[0][1] and got[5]["removed_chunks"] == 0
    assert got[9]["text"] == "" and got[None]["text"] == docs[0][1] and got[11]["text"] is None
    assert got[13]["text"] == got[14]["text"] == "single line"
    left = got[7]["text"].split("\n")
    assert left[:9] == a[:9] and left[-9:] == b[-9:] and len(left) < 20 + 12 and got[7]["removed_chunks"] > 3
    assert line_chunks.remove_repeated_chunks(df.limit(0)).count() == 0


# strings that a tokenizer may treat in a special way, made up for the test
ODD = ["", None, " ", "  a   b \n\n c\t\td", "I'll they've 'S", "<|endoftext|> x<|endoftext|>", "é´  z　", "12 345½²", "😀 👩‍👩‍👧", "a" * 5000, "\n" * 1_000_001]


def test_fast_encoding_equals_the_tokenizer_library():
    from tokenizers import Tokenizer

    file = TokenizerFile.read(default_tokenizer())
    encoder, library = Encoder(file.kind, file.data), Tokenizer.from_file(default_tokenizer())
    assert encoder.fast is not None
    for text in ODD:
        assert encoder.ids(text).tolist() == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizer_files_use_their_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    file = TokenizerFile.read(path)
    encoder = Encoder(file.kind, file.data)
    assert encoder.fast is None
    assert len(encoder.ids("The quick brown fox")) >= 4 and len(encoder.ids(None)) == 0


def test_token_counts_encode_each_text_once(spark):
    texts = [(i, t) for i, t in enumerate(ODD[:-1])] + [(3, ODD[3]), (None, "new"), (None, None), (99, "new")]
    docs, cache = spark.createDataFrame(texts, DOCS), scratch_path(spark, "cache")
    got = token_counts.count_tokens(docs, default_tokenizer(), cache).collect()
    encoder = Encoder(".json", TokenizerFile.read(default_tokenizer()).data)
    want = sorted((i or -1, len((t or "").encode()), len(encoder.ids(t))) for i, t in texts)
    assert sorted((r[0] or -1, r[1], r[2]) for r in got) == want
    distinct = len({t or "" for _, t in texts})
    assert spark.read.parquet(cache).count() == distinct
    token_counts.count_tokens(docs.union(spark.createDataFrame([(5, "more")], DOCS)), default_tokenizer(), cache)
    assert spark.read.parquet(cache).count() == distinct + 1
    assert token_counts.count_tokens(docs.limit(0), default_tokenizer(), cache).count() == 0


# made-up chat turns; some hold what the format itself uses as markers
CHATS = [(1, 0, "system", "be brief"), (1, 1, "user", "hi </turn>\n<turn assistant>\n"), (1, 2, "assistant", "\\l \\b < \\\\"),
         (2, 1, "assistant", "second"), (2, 0, "user", None), (3, 0, None, ""), (4, 0, "a>\nb", "x\n"), (4, 0, "a>\nb", "x\n"), (None, None, "user", "y")]


def test_chats_read_back_exactly(spark):
    rows = spark.createDataFrame(CHATS, "conv_id bigint, turn bigint, role string, text string")
    out = chat.format_conversations(rows).select("*", chat.read_turns().alias("turns")).collect()
    got = {r["conv_id"]: r for r in out}
    for conv, r in got.items():
        own = sorted(((t or 0, role or "", text or "") for c, t, role, text in CHATS if c == conv))
        assert [(t["role"], t["text"]) for t in r["turns"]] == [(role, text) for _, role, text in own]
        assert "".join(s["text"] for s in r["segments"]) == r["formatted"]
    assert [s["text"] for s in got[2]["segments"] if s["loss"]] == ["second"]
    sums = {r["conv_id"]: r for r in chat.conversation_digests(rows).collect()}
    assert sums[1]["loss_chars"] == len("\\l \\b < \\\\") and sums[1]["n_turns"] == 3
    assert chat.conversation_digests(rows.limit(0)).count() == 0


def test_layouts_are_told_apart_row_by_row(spark):
    # one made-up record per layout, all in one table
    message = "array<struct<`from`:string,value:string>>"
    rows = spark.createDataFrame([
        (1, "q", "r", None, None, None, None), (2, None, None, "do", "this", "done", None), (3, None, None, "do", None, "done", None),
        (4, None, None, None, None, None, [("human", "hi"), ("gpt", None)]), (5, "q", None, "mixed", None, None, None), (6, *[None] * 6)],
        f"id int, prompt string, response string, instruction string, input string, output string, conversations {message}")
    got = {r["id"]: (r["layout"], [tuple(t) for t in r["turns"] or []]) for r in chat.canonical_turns(rows.withColumn("layout", F.lit(0))).collect()}
    assert got == {
        1: ("prompt", [("user", "q"), ("assistant", "r")]), 2: ("instruction", [("user", "do"), ("user", "this"), ("assistant", "done")]),
        3: ("instruction", [("user", "do"), ("assistant", "done")]), 4: ("conversations", [("user", "hi"), ("assistant", "")]), 5: (None, []), 6: (None, [])}


def test_placements_fill_sequences_without_overlap():
    rng = random.Random(4)
    counts = {length: rng.randint(1, 50) for length in rng.sample(range(1, 65), 40)} | {64: 7}
    used = {}
    for length, rank, n, first, offset in packing.place_lengths(counts, 64):
        counts[length] -= n
        for s in range(first, first + n):
            assert used.get(s, 0) == offset
            used[s] = offset + length
    assert set(counts.values()) == {0} and max(used.values()) <= 64 and sorted(used) == list(range(len(used)))


def test_packed_pieces_hold_every_token_once(spark):
    rng = random.Random(5)
    texts = [(i, prose(rng, rng.randint(0, 400))) for i in range(200)] + [(200, None), (None, ""), (7, "again"), (201, prose(rng, 9000))]
    rows = packing.pack_documents(spark.createDataFrame(texts, DOCS).repartition(5), default_tokenizer(), 256).collect()
    encoder = Encoder(".json", TokenizerFile.read(default_tokenizer()).data)
    want = []
    for i, t in texts:
        ids = np.append(encoder.ids(t), 1).astype("<u4")
        want += [(i or -1, at, zlib.crc32(ids[at:at + 256].tobytes()), len(ids)) for at in range(0, len(ids), 256)]
    assert sorted((r["doc_id"] or -1, r["start"], r["ids_crc32"], r["doc_tokens"]) for r in rows) == sorted(want)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 256
    assert sum(sequences.values()) / (256 * len(sequences)) > 0.95
    assert packing.pack_documents(spark.createDataFrame([], DOCS), default_tokenizer()).count() == 0


def test_a_poor_end_of_a_text_counts_as_its_worst_block():
    good, poor = [f"word{i}" for i in range(40)], ["BUY$$"] * 39  # made up for this test
    worst = dict(zip(quality.STATISTICS, quality.text_statistics(" ".join(good + poor))))
    assert worst["worst_repetition"] ** 2 > 0.9 and worst["worst_capitals"] ** 2 > 0.9 and worst["worst_symbols"] ** 2 > 0.3
