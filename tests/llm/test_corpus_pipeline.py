"""Each stage of the corpus pipeline, and the whole of it. All documents are made up for the tests."""

import pytest

import corpus_pipeline

ITEM = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, vocabularies):
    folder = str(tmp_path_factory.mktemp("corpus"))
    plain = [(i, f"The cat number {i} sat on the mat and the dog {i * 7} slept by the door of house {i * 13}.", "en") for i in range(1, 9)]
    plain += [(i, f"Der Hund {i} und die Katze {i * 7} schlafen nicht in dem Haus {i * 13} an der Ecke.", "de") for i in range(11, 19)]
    odd = [(20, plain[0][1], None), (21, f"Note: {ITEM}.", "en"), (22, "Write to the owner of the dog at ann@example.com today.", None),
           (23, None, "en"), (24, "12 34", "en")]
    docs = spark.createDataFrame([(*row, "web", 9) for row in plain + odd], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_acts_on_what_it_is_for(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    every = {r.doc_id for r in docs.collect()}
    kept = {r.doc_id: r for r in corpus_pipeline.keep_languages(spark, docs, tables).collect()}
    assert set(kept) == every - {23, 24} and kept[20].lang == "en" and kept[11].lang == "de"
    ids = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, tables).collect()}
    assert 20 not in ids and {1, 11, 21} <= ids
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, tables).collect()} == every - {21}
    masked = {r.doc_id: r.text for r in corpus_pipeline.mask_personal_data(spark, docs, tables).collect()}
    assert masked[22] == "Write to the owner of the dog at <EMAIL> today." and masked[1] == docs.where("doc_id = 1").first().text


def test_the_pipeline_applies_all_stages(spark, tables, monkeypatch, vocabularies):
    monkeypatch.setenv("TOKENIZER_DIR", vocabularies)
    found = corpus_pipeline.run(spark, tables)
    ids = {r.doc_id for r in found.collect()}
    assert ids.isdisjoint({20, 21, 23, 24}) and 22 in ids and len(ids) > 10
