"""The corpus stages on small invented documents: what each removes, and that the rest is packed whole."""

import random

import corpus_pipeline
from tests.llm.test_text_operators import random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed_lines string"


def run_stages(spark, folder, texts, toxic):
    rows = [(i, t, None, "s", len(t or ""), "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i in toxic)) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(folder))
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    return kept, corpus_pipeline.run(spark, str(folder)).collect()


def test_stages_remove_what_they_should_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(19)
    texts = [random_text(rng, 60) + " Vile, zorg!" * (i % 8 == 0) for i in range(160)]
    passage = "\n".join(random_text(rng, 30) for _ in range(2))
    texts += [f"{random_text(rng, 20)}\n{passage}\n{random_text(rng, 20)}" for _ in range(2)]
    texts += [texts[1], texts[2] + " end", None, ""]
    toxic = set(range(0, 160, 8))
    kept, packed = run_stages(spark, tmp_path, texts, toxic)
    clean = set(range(166)) - toxic
    assert set(kept["toxicity"]) == set(kept["line_dedup"]) == clean
    assert kept["line_dedup"][160] == texts[160] and passage not in kept["line_dedup"][161]
    assert set(kept["near_duplicates"]) == clean - {162, 163}
    assert {r.doc_id for r in packed} == clean - {162, 163}


def test_stages_accept_an_empty_table(spark, tmp_path):
    kept, packed = run_stages(spark, tmp_path, [], set())
    assert not any(kept.values()) and packed == []
