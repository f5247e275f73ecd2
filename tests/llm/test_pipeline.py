"""The whole corpus pipeline on odd documents, and learning that leaves held-out rows alone. All texts are made up for the test."""

import random
import zlib

import corpus_pipeline
from cardsieve.llm import queries

DOCS = "doc_id long, text string, lang string, source string, n_chars int, mixed_order string"


def _held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_documents_with_missing_and_repeated_ids_pass_through(spark, scratch):
    pick = random.Random(3)
    words = [a + b for a in "ba ke li mo nu ro si ta vu we".split() for b in "den fil gor han jup kes lam".split()]
    text = lambda: " ".join(pick.choices(words, k=120))
    item = " ".join(pick.choices(words, k=30))
    whole, leaked = [text() for _ in range(40)], f"{text()} {item} {text()}"
    rows = [(i if i < 30 else 7 if i < 35 else None, t, "en", "one", None, "clash") for i, t in enumerate(whole)]
    rows += [(100, whole[0], "en", "one", None, None), rows[3], (None, leaked, None, "one", 0, None), (7, leaked, None, "one", 0, None),
             (101, None, None, None, None, None), (102, "", "en", "one", 0, ""), (103, "too short", "en", "one", 9, None)]
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
    assert docs.columns == DOCS.replace(",", "").split()[::2]
    assert sorted(r.text for r in docs.collect()) == sorted(whole)

    ids = [r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()]
    assert 15 < len(ids) < 80 and set(ids) <= {*range(30), None} and None in ids


def test_labels_of_held_out_documents_do_not_matter(spark, scratch):
    pick = random.Random(4)
    good, bad = "The river ran past the old mill and people met there.", "BUY NOW!!! $$$ click click click >>> 99% 99%"
    rows = [(i, " ".join(pick.choices([good, bad][i % 2].split(), k=60)), "en" if i % 4 < 2 else "de", "s", 9) for i in range(240)]
    labels = [(i, 1 - i % 2, 0) for i in range(240)]
    results = []
    for name, spoilt in (("a", False), ("b", True)):
        changed = lambda i: spoilt and _held_out(i)
        spark.createDataFrame([(*r[:2], "xx" if changed(r[0]) else r[2], *r[3:]) for r in rows],
                              "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.createDataFrame([(i, 1 - q if changed(i) else q, t) for i, q, t in labels],
                              "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/{name}/labels.parquet")
        scores = sorted(map(tuple, queries.quality_scores(spark, f"{scratch}/{name}").collect()))
        assert [row[1] for row in scores] == [_held_out(row[0]) for row in scores]
        results.append((scores, sorted(map(tuple, queries.languages(spark, f"{scratch}/{name}").collect()))))
    assert results[0] == results[1]
    assert sum(row[3] == 1 - row[0] % 2 for row in results[0][0]) > 230
