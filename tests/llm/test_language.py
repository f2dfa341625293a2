"""Language from text, declaration, host and suffix.  The texts are made up."""

import random

from pyspark.sql import functions as F

from telemetra.llm import language

WORDS = {"aa": ["the", "with", "house", "and"], "bb": ["über", "nicht", "schon", "zwei"]}


def find(df):
    return language.identified(df, F.col("text"), F.col("lang"), F.col("host"), F.col("suffix"))


def test_evidence_is_joined(spark):
    rng = random.Random(0)
    speak = lambda name, n=40: " ".join(rng.choice(WORDS[name]) for _ in range(n))
    rows = [(i, speak(x), x, f"h{i % 5}.{x}", x) for i in range(200) for x in [("aa", "bb")[i % 2]]]
    odd = [
        (900, speak("bb"), None, None, None),
        (901, speak("bb"), "aa", "new.aa", "aa"),  # wrongly declared
        (902, "", None, "h1.bb", "bb"),
        (903, None, "bb", None, None),
        (904, None, None, None, None),
        (None, speak("aa", 20_000), None, "h0.aa", "aa"),
    ]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, host string, suffix string")
    got = {r.doc_id: r for r in find(df.withColumn("confidence", F.lit("mine"))).collect()}
    assert len(got) == len(rows) + len(odd)
    assert [i for i, _, x, _, _ in rows if got[i].language != x] == []
    assert [got[i].language for i in (900, 901, 902, 903, None)] == ["bb", "bb", "bb", "bb", "aa"]
    assert 0.3 < got[904].confidence < 0.7
    assert all(0 < r.confidence <= 1 for r in got.values())


def test_other_languages_are_unlikely(spark):
    rng = random.Random(0)
    words = {
        "en": "the of and to in is that for it was on are with as his they at be this from have or by one had not but what all were when we there can".split(),
        "es": "de la que el en y los se del las un por con no una su para es al lo como más pero sus le ya este porque esta entre cuando muy sin sobre".split(),
    }
    others = [
        "все люди рождаются свободными и равными в своем достоинстве и правах они наделены разумом и совестью",
        "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan heille on annettu järki ja omatunto",
        "人人生而自由在尊严和权利上一律平等他们赋有理性和良心并应以兄弟关系的精神相对待",
        " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(40)),
    ]
    speak = lambda x: " ".join(rng.choice(words[x]) for _ in range(60))
    rows = [(i, speak(x), x if i % 5 else None, "h", None) for i in range(400) for x in ["es" if i % 10 == 1 or i == 0 else "en"]]
    rows += [(1000 + i, text, None, "h", None) for i, text in enumerate(others)]
    got = {r.doc_id: r for r in find(spark.createDataFrame(rows, "doc_id long, text string, lang string, host string, suffix string")).collect()}
    assert [i for i in range(400) if got[i].confidence < 0.9 or got[i].language != ("es" if i % 10 == 1 or i == 0 else "en")] == []
    assert [others[i] for i in range(len(others)) if got[1000 + i].confidence >= 0.5] == []


def test_every_declared_language_is_modelled(spark):
    name = lambda i: "".join(chr(97 + i // 26**k % 26) for k in range(3))
    rows = [(i, f"{name(i % 260) * 3} " * 20, name(i % 260), None, None) for i in range(520)]
    got = find(spark.createDataFrame(rows, "doc_id long, text string, lang string, host string, suffix string")).collect()
    assert [r.doc_id for r in got if r.language != r.lang] == []


def test_nothing_declared(spark):
    df = spark.createDataFrame([(1, "a b c", None, "h", None)], "doc_id long, text string, lang string, host string, suffix string")
    assert [(r.language, r.confidence) for r in find(df).collect()] == [(None, None)]
    assert find(df.limit(0)).collect() == []


def test_host_priors_are_smoothed(spark):
    rows = [("a", "h1", "s")] * 60 + [("b", "h2", "s")] * 20
    df = spark.createDataFrame(rows, "language string, host string, suffix string")
    got = {r.host: r.prior for r in language.host_priors(df, ["a", "b"]).collect()}
    of_suffix = (60 + 20 * 0.75) / 100
    assert abs(got["h1"][0] - (60 + 20 * of_suffix) / 80) < 1e-9
    assert abs(got["h2"][0] - 20 * of_suffix / 40) < 1e-9
