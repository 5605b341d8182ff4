"""The corpus pipeline on made-up documents, stage after stage."""

from __future__ import annotations

import random

import corpus_pipeline as cp


def test_stages_on_made_up_documents(spark, tmp_path):
    random.seed(4)
    some = lambda n: " ".join("".join(random.choices("abcdefghij", k=6)) for _ in range(n))
    item, twin = some(30), some(80)
    # The password is invented for this test.
    texts = [some(90), twin, twin, f"{item} {some(60)}", f'{some(70)} password = "Zq81kLmN0p" end', "too short", None, "", some(20_000)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", item), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    left = []
    for _, stage in cp.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
    assert left == [{0, 1, 2, 3, 4, 8}, {0, 1, 3, 4, 8}, {0, 1, 4, 8}, {0, 1, 4, 8}]
    changed = {r.doc_id: r for r in kept.collect()}
    assert changed[4].text.endswith("[secret] end") or "Zq81kLmN0p" not in changed[4].text
    assert changed[4].n_chars == len(changed[4].text) and changed[0].text == texts[0]
    done = cp.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in done} == {0, 1, 4, 8} and all(r.exact for r in done)
