"""The corpus pipeline from documents to token ids. All rows are made up."""

import tempfile

import corpus_pipeline
from legiscope.llm.tables import written


def test_each_stage_keeps_clean_documents_and_acts_on_others(spark):
    clean = {i: " ".join(f"topic{i}word{j}" for j in range(60 + i)) for i in range(12)}
    texts = clean | {20: clean[3], 21: "You are an idiot. You are an idiot. You stupid idiot.", 22: clean[5] + " write to bob@example.com"}
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t)) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(folder + "/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = written(stage(spark, docs, folder), "pipeline_test")
        kept[name] = docs.collect()
        assert docs.columns == columns or name == "token ids"
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert ids["toxicity"] == texts.keys() - {21}
    assert clean.keys() <= ids["near copies"] and 20 not in ids["near copies"]
    assert not any("@" in r.text for r in kept["personal data"]) and ids["personal data"] == ids["near copies"]
    assert ids["token ids"] == ids["source mix"] <= ids["near copies"] and all(r.ids for r in kept["token ids"])
