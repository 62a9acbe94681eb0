"""Language identification by held-out accuracy, and its answers for odd rows."""

from __future__ import annotations

from tickvault.llm import languages


def test_held_out_accuracy_and_calibration(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = languages.fit(docs.filter(~languages.held_out()), per_language=100)
    rows = languages.predict(docs.filter(languages.held_out()), model).collect()
    right = [r.lang == r.lang_pred for r in rows]
    assert len(rows) > 200 and sum(right) / len(rows) > 0.97
    assert abs(sum(r.score for r in rows) / len(rows) - sum(right) / len(rows)) < 0.05
    assert (model.weights == 0).mean() > 0.2  # sparse


def test_odd_rows(spark):
    # Made-up texts; the columns have names that the operator uses itself.
    schema = "doc_id long, text string, lang string, id string, cells string"
    rows = [(i, ("the cat and the dog " if i % 2 else "der Hund und die Katze ") * (i % 5 + 1), "en" if i % 2 else "de", "", None)
            for i in range(80)]
    odd = [(100, None, "en", "", ""), (101, "", None, "", ""), (102, "12 34 !?", "xx", "", ""), (103, "the and", None, "", ""),
           (104, "die und " * 300_000, None, "", "")]
    docs = spark.createDataFrame(rows + odd + rows[:3], schema)
    model = languages.fit(docs)
    assert model.languages == ["de", "en"]
    got = languages.predict(docs, model)
    assert got.columns == [*docs.columns, "lang_pred", "score"] and got.count() == docs.count()
    by_id = {r.doc_id: r for r in got.collect()}
    assert [by_id[i].lang_pred for i in (100, 101, 102, 103, 104)] == ["und", "und", "und", "en", "de"]
    assert by_id[100].score == 0 and all(0 <= r.score <= 1 for r in by_id.values())
    nothing = languages.fit(docs.filter("false"))
    assert {r.lang_pred for r in languages.predict(docs, nothing).collect()} == {"und"}
    assert languages.predict(docs.filter("false"), model).collect() == []


def test_long_texts_count_as_a_whole(monkeypatch):
    text = "Ein Satz, zwei Sätze. " * 400
    whole = languages.ngram_counts(text)
    monkeypatch.setattr(languages, "STEP", 1000)
    parts = languages.ngram_counts(text)
    assert (whole == parts).all() and languages.ngram_counts("..12") is None
    monkeypatch.setattr(languages, "STEP", 10_000)
    short = languages.ngram_counts(text[:200])
    for step in (1, 2, 3):
        monkeypatch.setattr(languages, "STEP", step)
        assert (languages.ngram_counts(text[:200]) == short).all()


def test_letters_of_all_planes_count():
    for letter in ("a", "日", "\U00020000", "\U00030000", "\U000323af"):
        assert languages.ngram_counts(f"1 {letter} 2") is not None
