"""The corpus pipeline on small tables built here."""

import random

from heatpanel.session import scratch_path


def test_each_stage_takes_out_what_it_is_for(spark):
    import corpus_pipeline

    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(2, 7))) for _ in range(3000)]
    prose = lambda n: "\n".join(" ".join(rng.choice(words) for _ in range(12)) for _ in range(n))
    item = " ".join(rng.choice(words) for _ in range(30))
    # made-up documents: 0-79 good, 80-119 shouting, then a near copy, a copy and one with a benchmark item
    docs = [(i, prose(20)) for i in range(80)] + [(i, prose(20).upper().replace(" ", "!! ")) for i in range(80, 120)]
    docs += [(200, docs[3][1] + " end"), (201, docs[4][1]), (202, prose(10) + " " + item + " " + prose(10))]
    folder = scratch_path(spark, "tables")
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in docs], "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 80)) for i in range(120)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept, before = [], spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, folder)
        assert after.columns == before.columns
        kept.append({r["doc_id"] for r in after.select("doc_id").collect()})
        before = after
    good = set(range(80))
    assert kept[0] == good | {200, 201, 202}
    assert 201 not in kept[1] and good <= kept[1]
    assert good <= kept[2] and kept[3] == kept[2] - {202}
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == kept[3]
