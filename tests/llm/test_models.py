"""The classifiers on held-out rows, and the URL rules."""

import random

import numpy as np

from marketlens.llm import toxicity, url_filter


def _texts(rng, grade):
    """Invented texts; the made-up words bad0 to bad5 stand for toxic terms, worst0 to worst2 for the worst ones."""
    words = [f"w{rng.randrange(500)}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(rng.randint(20, 80))]
    words += [f"bad{'abcdef'[rng.randrange(6)]}" for _ in range(3 * (grade >= 1))] + [f"worst{'abc'[rng.randrange(3)]}" for _ in range(2 * (grade == 2))]
    rng.shuffle(words)
    return " ".join(words)


def test_severity_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, _texts(rng, g), g) for i, g in enumerate(rng.choices([0, 1, 2], [8, 2, 1], k=1500))]
    model = toxicity.fit_severity(spark.createDataFrame(rows[:1000], "doc_id long, text string, grade int"))
    assert (np.diff(model.thresholds) > 0).all()
    held_out = spark.createDataFrame([*rows[1000:], (9000, None, 0), (9001, "", 0)], "doc_id long, text string, severity int")
    found = {r["id"]: r for r in toxicity.score_severity(held_out, model).collect()}
    assert np.mean([found[i]["toxic"] == (g > 0) for i, _, g in rows[1000:]]) > 0.98
    means = [np.mean([found[i]["severity"] for i, _, g in rows[1000:] if g == k]) for k in range(3)]
    assert means[0] < 0.3 and means[0] < means[1] < means[2]
    assert not found[9000]["toxic"] and not found[9001]["toxic"]
    assert toxicity.drop_toxic(held_out, model).count() == sum(not r["toxic"] for r in found.values())


def test_rare_toxic_term_among_many_texts(spark):
    """The made-up word rarebad stands for a toxic term of a language with few texts."""
    rows = [("good day" if i % 10 else "good badword", int(i % 10 == 0)) for i in range(6000)] + [("good rarebad", 1)] * 8
    model = toxicity.fit_severity(spark.createDataFrame(rows, "text string, grade int"))
    assert model.at_least("a rarebad day")[0] > model.at_least("a day")[0]
    assert "rarebad" in model.weights


def test_no_labels_means_no_severity(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.fit_severity(toxicity.labelled_texts(docs, labels)) is None
    assert toxicity.score_severity(docs, None).first()["severity"] == 0


def test_url_rules_and_parts(spark):
    urls = [
        "https://A.Example.ORG/en/15?x=1", "http://example.org/es/2", "https://www.example.com/fr/1#a", "http://com/de/", "http://notexample.org", None, "no address",
        "ftp://x.net?q=a://b/c", "https://example.org/en/2", "http://a.com/de", "", "x://h\n/p\n/q",
    ]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert found[0] == ("a.example.org", "/en/15", "example.org/en/1", "block")
    assert found[1][2:] == ("example.org/es/", "block")
    assert found[2][:3] == ("www.example.com", "/fr/1", "com/fr/")
    assert found[3][2:] == ("com/de/", "block")
    assert found[4][:3] == ("notexample.org", "", None)
    assert found[5][:3] == found[6][:3] == found[10][:3] == ("", "", None)
    assert found[7][:3] == ("x.net", "", None)
    assert found[8][2:] == ("org/", "allow")
    assert found[9][:3] == ("a.com", "/de", None)
    assert found[11][:2] == ("h\n", "/p\n/q")
    assert all(verdict in ("allow", "block") for *_, verdict in found.values())


def test_classifier_learns_the_labelled_table(spark):
    rng = random.Random(3)
    rows = [(f"{rng.choice(['casino', 'slots'] if bad else ['school', 'library'])}{rng.randrange(1000)}.net", f"/{rng.randrange(100)}", float(bad)) for bad in rng.choices([0, 1], k=600)]
    model = url_filter.fit_url_classifier(spark.createDataFrame(rows[:400], "host string, path string, label double"))
    held_out = url_filter._with_trigram_sources(spark.createDataFrame(rows[400:], "host string, path string, label double"))
    assert model.transform(held_out).where("prediction = label").count() > 190


def test_no_pages(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
