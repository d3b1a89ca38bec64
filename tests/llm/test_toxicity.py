import random

import numpy as np

from tests.llm.corpus import ODD, frame, prose, rows
from tillhouse.llm import toxicity

# Made-up insults; "muslim" is on most toxic texts only to mislead the fit.
INSULTS = ["zorkface", "blarghead", "snivelwit"]


def texts(n: int, seed: int) -> list[tuple[str, int]]:
    draw = random.Random(seed)
    out = []
    for i in range(n):
        toxic = int(draw.random() < 0.4)
        words = prose(seed * 1000 + i, 30).split()
        if toxic:
            words.insert(draw.randrange(30), draw.choice(INSULTS))
        group = "muslim" if draw.random() < (0.8 if toxic else 0.1) else draw.choice(["christian", "jewish", "hindu"])
        out.append((" ".join([*words, group]), toxic))
    return out


def test_held_out_texts_and_group_mentions(spark):
    train = texts(300, 1)
    labels = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(train)] + [(999, None)], "doc_id long, toxic int")
    model = toxicity.fit(frame(spark, rows(*(t for t, _ in train))), labels)
    test = texts(200, 2)
    scores = np.array(toxicity.score([t for t, _ in test], model)[0])
    assert np.mean((scores >= 0.5) == np.array([t for _, t in test])) > 0.95
    neutral = [f"the {g} people came to the market" for g in ("muslim", "christian", "jewish")]
    mentions = toxicity.score(neutral, model)[0]
    assert max(mentions) < 0.5 and max(mentions) - min(mentions) < 0.1
    got = toxicity.score_documents(frame(spark, rows(*ODD)), model, ["doc_id"]).orderBy("doc_id").collect()
    assert got[0].score == got[1].score and all(0 <= r.score <= 1 for r in got)
    assert toxicity.score_documents(frame(spark, []), model, ["doc_id"]).count() == 0


def test_the_swap_penalty_evens_out_group_weights():
    draw = np.random.default_rng(1)
    rows_ = (draw.random((400, 3)) < 0.5).astype(np.float32)
    toxic = ((rows_[:, 0] > 0) | (rows_[:, 1] > 0) & (draw.random(400) < 0.6)).astype(int)
    swaps = np.array([[0, -1, 1], [0, 1, -1]], np.float32)
    free, _ = toxicity.solve(rows_, toxic, swaps[:0])
    held, _ = toxicity.solve(rows_, toxic, swaps)
    assert abs(held[1] - held[2]) < 0.3 * abs(free[1] - free[2])


def write_tables(spark, folder, documents, labels):
    frame(spark, documents).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_mentions_of_a_group_stay_clean_in_the_whole_job(spark, tmp_path):
    swap = {"muslim": "femmes", "christian": "hommes"}
    train = [(" ".join(swap.get(w, w) for w in text.split()), toxic) for text, toxic in texts(300, 1)]
    neutral = [f"the {g} came to the market" for g in ("femmes", "hommes")]
    write_tables(spark, tmp_path, rows(*(t for t, _ in train), *neutral), [(i, 1, t) for i, (_, t) in enumerate(train)])
    got = {r.doc_id: r for r in toxicity.run_score_documents(spark, str(tmp_path)).collect()}
    women, men = got[300].score, got[301].score
    assert max(women, men) < 0.5 and abs(women - men) < 0.1
    assert np.mean([got[i].predicted == t for i, (_, t) in enumerate(train) if got[i].held_out]) > 0.95


def test_without_rows_or_labels(spark, tmp_path):
    write_tables(spark, tmp_path / "empty", [], [])
    assert toxicity.run_score_documents(spark, str(tmp_path / "empty")).collect() == []
    write_tables(spark, tmp_path / "unlabelled", rows("a", None), [(0, 1, None)])
    assert [r.predicted for r in toxicity.run_score_documents(spark, str(tmp_path / "unlabelled")).collect()] == [0, 0]
