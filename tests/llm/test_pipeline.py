"""All stages of the corpus pipeline on one small corpus, made up here."""

from __future__ import annotations

import random

import corpus_pipeline

DRAW = random.Random(4)
WORDS = ["".join(DRAW.choices("abcdefghij", k=DRAW.randint(2, 9))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=n))


def test_every_stage_takes_what_it_should(spark, tmp_path):
    passage, item = prose(60), prose(40)
    texts = {i: prose(80) + (" blarg zonk " if i % 5 == 0 else " ") + prose(20) for i in range(400)}
    texts |= {500: texts[1], 501: prose(50) + " " + passage, 502: passage + " " + prose(50),
              503: prose(30) + " " + item + " " + prose(30), 504: None, 505: ""}
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = corpus_pipeline.table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = {i for i in texts if i >= 400 or i % 5}
    assert set(kept["toxicity"]) == clean
    assert set(kept["near_duplicates"]) == clean - {500, 505}
    assert passage in kept["shared_passages"][501] and passage not in kept["shared_passages"][502]
    assert set(kept["contamination"]) == set(kept["shared_passages"]) - {503}
    sequences = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in sequences} == set(kept["contamination"])
    assert max(r.offset + r.length for r in sequences) <= 2048
