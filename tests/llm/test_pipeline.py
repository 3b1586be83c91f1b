"""The pipeline's stages take effect one after the other and keep the documents' columns."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    item, first, page = prose(20), prose(300), [prose(80) for _ in range(40)]
    docs = [(i, f"{t}\nShare this page", "en", "s", 0) for i, t in enumerate(page)]
    docs += [(100, first, "en", "s", 0), (101, first, "en", "s", 0), (102, "too short", "en", "s", 0)]
    docs += [(103, f"{prose(90)} {item} {prose(5)}", None, None, 0), (104, None, "en", "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, rows, kind in (
        ("documents", docs, schema),
        ("labels", [(1, 1)], "doc_id long, quality int"),
        ("benchmark", [(7, item)], "item_id long, text string"),
    ):
        spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/{name}.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, table, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        table = spark.read.parquet(f"{tmp_path}/{i}")
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append({r["doc_id"]: r for r in table.collect()})
    good, lines, single, clean, mixed = seen
    assert set(good) == {*range(40), 100, 101, 103}
    assert {lines[i]["text"] for i in range(40)} == set(page) and lines[0]["n_chars"] == len(page[0])
    assert set(single) == set(good) - {101}
    assert item.split()[5] not in clean[103]["text"] and set(clean) == set(single)
    assert set(mixed) <= set(clean) and len(mixed) > 30
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= len(mixed)
