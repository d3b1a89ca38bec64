import os

import pytest

import corpus_pipeline
from tests.llm.corpus import ODD, frame, prose, rows

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")


def write(spark, folder, docs, benchmark):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_decision_takes_effect_and_clean_documents_stay(spark, tmp_path):
    leaked = prose(77, 14).replace("\n", " ").replace(",", "")
    clean = [prose(i, 80) for i in range(20)]
    texts = [*clean, clean[3], f"{clean[4]} more", f"{prose(50, 40)} {leaked}", "mail jo@example.org " + prose(51, 60), *ODD]
    write(spark, tmp_path, frame(spark, rows(*texts)), [(1, leaked)])
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(20)) <= got.keys() and 23 in got
    assert not got.keys() & {20, 22, 24, 25, 26, 27}
    assert all(r.decodes for r in got.values())


def test_stages_return_the_columns_of_documents(spark, tmp_path):
    docs = frame(spark, [*rows(*ODD, *(prose(i, 30) for i in range(5))), (None, prose(8, 30), None, None, None, None, None, None),
                         (None, prose(9, 30), None, None, None, None, None, None)])
    write(spark, tmp_path, docs, [])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema.names == docs.schema.names
    assert corpus_pipeline.drop_near_copies(spark, docs, "").where("doc_id IS NULL").count() == 2


def test_other_languages_in_the_same_script_go(spark):
    foreign = ["Bugün hava çok güzel ve çocuklar parkta top oynuyor, akşam eve dönecekler.",
               "Tänään on kaunis ilma ja lapset leikkivät puistossa ennen kuin he palaavat kotiin.",
               "Hari ini cuaca sangat cerah dan anak-anak bermain bola di taman sebelum pulang ke rumah."]
    own = [(i, prose(i, 60, lang), lang, "s", 0, 0.0, 0, 0) for i, lang in enumerate(["en", "de"] * 20)]
    docs = frame(spark, [*own, *((100 + i, t, None, "s", 0, 0.0, 0, 0) for i, t in enumerate(foreign))])
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()} == set(range(40))


def test_distinct_texts_under_one_id_stay(spark):
    texts = [prose(i, 60) for i in range(6)]
    docs = frame(spark, [(7, t, "en", "s", 0, 0.0, 0, 0) for t in [*texts, texts[0]]])
    assert sorted(r.text for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == sorted(texts)


def test_an_empty_table_passes_through(spark, tmp_path):
    write(spark, tmp_path, frame(spark, []), [(1, "x")])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
