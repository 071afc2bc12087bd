from itertools import islice, product

from pyspark.sql import functions as F

from stormlake.llm.language_id import fit_languages, language_of


def test_a_language_is_learned_beside_one_with_many_words(spark):
    many = " ".join(islice(map("".join, product("abcdefghijklmnop", repeat=5)), 210_000))
    model = fit_languages(spark.createDataFrame([(1, many, "aa"), (2, "zwei drei", "zz")], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "zz"] and len(model.words) == 210_002
    assert model.predict("drei")[0] == "zz"


def test_long_runs_of_letters_are_learned_to_their_end(spark):
    model = fit_languages(spark.createDataFrame([(1, "a" * 45 + "bcdef", "aa")], "doc_id long, text string, lang string"))
    assert "bcdef" in model.grams and "cdef " in model.grams and "aaaa " not in model.grams


def test_unseen_texts_are_told_apart_and_odd_ones_are_defined(spark):
    # Sentences made up for this test.
    texts = {"en": "the weather was good and the children were playing near the water", "de": "das wetter war gut und die kinder spielten gerne nahe dem wasser"}
    learned = spark.createDataFrame([(i, t, lang, 0) for i, (lang, t) in enumerate(texts.items())] + [(7, None, "fr", 0), (8, "x", None, 0)], "doc_id long, text string, lang string, score int")
    odd = [None, "", "½ ² 12 _ !", "the children", "Kinder! WASSER", "weathering the waters", "spielte", "日本", "das " * 200_000, "das " * 200_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "i int, text string")
    model = fit_languages(learned)
    found = [r["found"] for r in rows.select("i", language_of(F.col("text"), model).alias("found")).orderBy("i").collect()]
    assert [f["lang"] for f in found] == ["und", "und", "und", "en", "de", "en", "de", "de", "de", "de"]
    assert all(0 <= f["score"] <= 1 for f in found)
    none = rows.select(language_of(F.col("text"), fit_languages(learned.limit(0))).alias("found"))
    assert {r["found"]["lang"] for r in none.collect()} == {"und"}
    assert rows.limit(0).select(language_of(F.col("text"), model)).count() == 0
