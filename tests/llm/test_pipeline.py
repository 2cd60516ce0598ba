"""All stages of the corpus pipeline over a small corpus. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch_dir):
    draw = random.Random(21)
    clean = {k: prose(draw, 80) for k in range(60)}
    toxic = {100 + k: " ".join([prose(draw, 15), "you zorgling", prose(draw, 15), "vile zorg"]) for k in range(30)}
    item, line = prose(draw, 40), prose(draw, 55)
    rows = [*clean.items(), *toxic.items()]
    rows += [(200, clean[7]), (201, clean[7] + " more"), (202, f"{prose(draw, 60)} {item} {prose(draw, 60)}")]
    rows += [(300 + k, f"{prose(draw, 70)}\n{line}\n{prose(draw, 70)}") for k in range(12)]
    rows += [(400, None), (401, ""), (None, prose(draw, 50)), (402, prose(draw, 50)), (402, prose(draw, 50))]
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(k, int(k in toxic)) for k in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch_dir).collect()
    texts = {r.doc_id: r.text for r in found}
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == sorted([*clean, *range(300, 312), 402, 402])
    assert sum(r.doc_id is None for r in found) == 1
    assert all(texts[k] == text for k, text in clean.items())
    assert [line in texts[300 + k] for k in range(12)] == [True] + [False] * 11
    assert all(r.piece_ids for r in found)
