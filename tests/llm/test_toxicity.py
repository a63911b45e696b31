"""Toxic sentences on rows built here; the insults are made up for the tests."""

import numpy as np

from courtside.llm import toxicity

INSULTS = ["zorfhead", "grubnik", "zorfling"]


def _corpus(seed=3, n=700):
    """Documents of plain sentences; every fourth has an insult in one known sentence."""
    draw = np.random.default_rng(seed)
    word = lambda: "".join(draw.choice(list("etaoinshrdlu"), draw.integers(2, 9)))
    rows, where = [], {}
    for i in range(n):
        sentences = [" ".join(word() for _ in range(draw.integers(3, 12))) for _ in range(draw.integers(1, 20))]
        if i % 4 == 0:
            at = int(draw.integers(0, len(sentences)))
            sentences[at] += f" {INSULTS[i // 4 % 3].upper() if i % 8 else INSULTS[i // 4 % 3]} {word()}"
            where[i] = (sum(len(s) + 2 for s in sentences[:at]), sentences[at])
        rows.append((i, ". ".join(sentences) + ".", 0.5))
    return rows, where


def test_toxic_documents_and_sentences_are_found(spark):
    rows, where = _corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i in where)) for i, *_ in rows] + [(9999, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    got = toxicity.score_toxicity(docs, model).withColumn("held_out", toxicity.is_held_out()).collect()
    assert len(got) == len(rows)
    unseen = [r for r in got if r["held_out"]]
    assert len(unseen) > 100 and sum((r["score"] >= 0.3) == (r["doc_id"] in where) for r in unseen) >= 0.98 * len(unseen)
    texts = {i: text for i, text, _ in rows}
    right = 0
    for r in unseen:
        if r["doc_id"] in where and r["toxic_sentences"]:
            found = [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["toxic_sentences"]]
            right += len(found) == 1 and where[r["doc_id"]][1] in found[0]
    assert right >= 0.9 * sum(r["doc_id"] in where for r in unseen)


def test_odd_texts_and_tables(spark):
    """Nulls, empty and very long texts, repeated rows, other alphabets, clashing and dotted column names, empty tables."""
    known, plain = toxicity.SentenceModel(np.arange(0), np.zeros(0), -9.0), "so it goes on"
    hashed = np.unique(toxicity._distinct(b" grubnik "))
    model = toxicity.SentenceModel(hashed, np.full(len(hashed), 4.0), -9.0)
    long = f"{plain}. " * 150_000 + "Ein GRUBNIK ß! " + "x" * 1_200_000
    texts = [None, "", "a", "İ 你好。grubnik。你好", long, plain, plain, "grubnik"]
    docs = spark.createDataFrame([(i if i != 6 else 5, t, "kept", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, `a.b` string, toxic_sentences int")
    rows = toxicity.score_toxicity(docs, model).collect()
    assert rows[0].asDict().keys() == {"doc_id", "text", "a.b", "score", "toxic_sentences"}
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == 8 and all(0 <= r["score"] <= 1 and r["a.b"] == "kept" for r in rows)
    cut = lambda i: [texts[i][s["start"]:s["end"]].strip("。! .") for s in got[i]["toxic_sentences"]]
    assert cut(3) == ["grubnik"] and cut(7) == ["grubnik"] and "Ein GRUBNIK ß" in cut(4)
    assert [got[i]["toxic_sentences"] for i in (0, 1, 2, 5)] == [[]] * 4
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, toxic int")
    assert toxicity.train_toxicity(docs, labels.limit(0)) == 0.0 and toxicity.train_toxicity(docs.limit(0), labels) == 0.0
    assert toxicity.train_toxicity(docs, labels.where("toxic = 1")) == 1.0
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    assert {r["score"] for r in toxicity.score_toxicity(docs, 0.0).collect()} == {0.0}
    assert toxicity.score_text("grubnik", known, known.lookup(), 0.3)[0] < 0.01


def test_noisy_or_of_sentences():
    """The score of a text is one minus the chance that no sentence is toxic, and training lowers the loss it implies."""
    hashed = toxicity._distinct(b" grubnik ")
    model = toxicity.SentenceModel(hashed, np.linspace(0, 0.4, len(hashed)), -3.0)
    text = "a grubnik. plain words. two grubnik grubnik! end"
    logits, _ = model.sentence_logits(text.encode(), model.lookup())
    expected = 1 - np.prod(1 - 1 / (1 + np.exp(-logits)))
    assert len(logits) == 4 and abs(toxicity.score_text(text, model, model.lookup(), 0.3)[0] - expected) < 1e-12
    texts = ["plain words. " * (i % 5 + 1) + ("a grubnik here" if i % 2 else "") for i in range(40)]
    toxic = np.arange(40) % 2 == 1
    loss = lambda m: -np.mean([np.log(p if t else 1 - p) for t, p in zip(toxic, (toxicity.score_text(x, m, m.lookup(), 0.3)[0] for x in texts))])
    before = loss(model)
    model.fit([model.evidence(x.encode(), model.lookup())[:2] + (x.count(".") + 1,) for x in texts], toxic, np.ones(40))
    assert loss(model) < 0.1 < before
