import random

import corpus_pipeline


def test_rows_with_null_and_shared_ids_are_judged_by_their_text(spark, tmp_path):
    """Made-up prose; one row is too short to be kept, one nearly repeats another, one holds a benchmark item."""
    dice = random.Random(6)
    words = "the of and to in is that it was for on are with as his they at be this have from river house water bread".split()
    prose = lambda: " ".join(" ".join(dice.choices(words, k=12)).capitalize() + "." for _ in range(12))
    a, b, c, d = (prose() for _ in range(4))
    item = "which old town lies between seven green hills and a quiet northern lake"
    docs = spark.createDataFrame(
        [(None, a, 0), (None, b, 0), (None, "too short", 0), (1, c, 0), (1, "short too", 0), (2, c, 0), (None, f"{d} {item}.", 0)],
        "doc_id long, text string, n_chars long",
    )
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = lambda table: {(r.doc_id, r.text) for r in table.collect()}
    good = corpus_pipeline.quality_rules(spark, docs, str(tmp_path)).checkpoint()
    assert rows(good) == {(None, a), (None, b), (1, c), (2, c), (None, f"{d} {item}.")}
    single = corpus_pipeline.near_duplicates(spark, good, str(tmp_path)).checkpoint()
    assert rows(single) == {(None, a), (None, b), (1, c), (None, f"{d} {item}.")}
    cut = corpus_pipeline.repeated_passages(spark, single, str(tmp_path)).checkpoint()
    assert cut.columns == docs.columns and {r.doc_id for r in cut.collect()} == {None, 1} and cut.count() == 4
    clean = corpus_pipeline.benchmark_items(spark, single, str(tmp_path))
    assert rows(clean) == {(None, a), (None, b), (1, c)}
