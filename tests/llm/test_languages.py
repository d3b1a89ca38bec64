import numpy as np

from tests.llm.corpus import ODD, frame, prose, rows
from tillhouse.llm import languages


def test_automaton_counts_greedy_phrases():
    sample, text = "abracadabra", "cadabrazzabrab"
    codes = languages.symbol_codes([sample])
    table = languages.suffix_automaton(languages.encode(sample, codes))
    model = languages.LanguageModel(("x",), codes, (table,))
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end <= len(text) and text[at:end] in sample:
            end += 1
        phrases, at = phrases + 1, max(at + 1, end - 1)
    assert languages.count_phrases([text], model)[1].tolist() == [[phrases]]


def test_held_out_texts_are_told_apart(spark):
    train = [(i, prose(i, 120, lang), lang, "s", 0, 0.0, 0, 0) for i, lang in enumerate(["en", "de"] * 20)]
    model = languages.fit(frame(spark, [*train, (99, None, "en", "", 0, 0.0, 0, 0), (98, "x", None, "", 0, 0.0, 0, 0)]))
    texts = [prose(1000 + i, 30, lang) for i, lang in enumerate(["en", "de"] * 10)]
    found = languages.identify(frame(spark, rows(*texts, *ODD)), model, ["doc_id", "score"]).toArrow().to_pylist()
    assert [r["lang_pred"] for r in found[:20]] == ["en", "de"] * 10
    assert [r["lang_pred"] for r in found[20:24]] == ["und"] * 4
    assert found[26]["lang_pred"] == found[27]["lang_pred"]
    assert languages.identify(frame(spark, []), model, ["doc_id"]).count() == 0


def test_long_texts_are_read_to_the_end():
    samples = {lang: prose(5, 2000, lang) for lang in ("en", "de")}
    codes = languages.symbol_codes(list(samples.values()))
    model = languages.LanguageModel(tuple(samples), codes, tuple(
        languages.suffix_automaton(languages.encode(t, codes)) for t in samples.values()))
    text = prose(1, 300, "en") + " " + prose(2, 3000, "de")
    assert languages.predict([text], model)[0] == ["de"]
    assert np.isclose(languages.predict([None], model)[1][0], 0)


def test_many_labelled_texts_without_an_id_are_learned_from(spark):
    train = [(None if i % 3 else i, prose(i, 30, lang), lang, "s", 0, 0.0, 0, 0) for lang in ("en", "de") for i in range(60)]
    model = languages.fit(frame(spark, train), docs_per_language=20)
    assert languages.predict([prose(900, 30, "en"), prose(901, 30, "de")], model)[0] == ["en", "de"]


def test_without_rows_or_labels(spark, tmp_path):
    frame(spark, []).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert languages.run_identify(spark, f"{tmp_path}/empty").collect() == []
    frame(spark, rows("some text", None, lang=None)).write.parquet(f"{tmp_path}/unlabelled/documents.parquet")
    assert [r.lang_pred for r in languages.run_identify(spark, f"{tmp_path}/unlabelled").collect()] == ["und", "und"]
