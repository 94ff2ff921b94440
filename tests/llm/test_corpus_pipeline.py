"""All stages of the corpus pipeline on made-up documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from claimscreen.llm import mixing


def words(r, n):
    return " ".join("".join(r.choice("bdfgklmnprst") + r.choice("aeiou") for _ in range(3)) for _ in range(n))


def test_stages_take_out_what_they_should(spark, tmp_path):
    r = random.Random(8)
    rows = [(k, words(r, 60), "en", f"s{k % 3}") for k in range(400)]
    passage = words(r, 30)
    copied, secret = words(r, 80), "AKIA" + "Q7" * 10  # made-up key
    rows += [(500 + k, copied, "en", "s0") for k in range(9)]
    rows += [(600, words(r, 20) + " " + passage + " " + words(r, 20), "en", "s1")]
    rows += [(700, words(r, 30) + f" key {secret} " + words(r, 30), "en", None)]
    rows += [(800 + k, words(r, 40) + " zorgly blarg " + words(r, 10), "en", "s2") for k in range(100)]
    rows += [(900, None, None, None), (901, "", "en", "s0"), (902, "word " * 30_000, "xx", "s1"), (None, words(r, 50), "en", "s1")]
    rows += [rows[5], rows[5]]
    documents = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows],
                                      "doc_id bigint, text string, lang string, source string, n_chars bigint")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    labels = [(k, 1, int(800 <= k)) for k in [*range(0, 400, 2), *range(800, 900, 2)]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, left = documents, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        left.append({x.doc_id: x for x in docs.collect()})
        assert docs.columns[:5] == documents.columns
    toxic, single, clean, redacted, mix = left
    kept = set(range(400)) | {700, 900, 901, 902, None}
    assert len([k for k in toxic if k and 800 <= k < 900]) <= 5 and len(kept - set(toxic)) <= 5
    assert {k for k in single if k and 500 <= k < 600} == {500}
    assert 600 in single and 600 not in clean and len(set(clean) & kept) == len(set(single) & kept)
    assert secret not in redacted[700].text and set(redacted) == set(clean)
    assert set(mix) <= set(redacted) and 900 not in mix
    for x in mix.values():
        size = len(x.text.split())
        part = len((x.mix_part or "").split())
        assert x.mix_words == x.mix_copies * size + part and x.text.startswith(x.mix_part or "")


def test_stages_take_empty_tables(spark, tmp_path):
    documents = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for name, schema in (("benchmark", "item_id bigint, text string"), ("labels", "doc_id bigint, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, str(tmp_path)).count() == 0
    assert mixing.mixed_documents(documents).count() == 0
