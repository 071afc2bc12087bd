import random
import string

from pyspark.sql import functions as F

from stormlake.llm.secret_scan import Formats, all_spans, fit_formats, learn_formats, pattern_spans, secret_spans


def test_a_format_is_learned_from_few_examples_among_many_documents(spark):
    made_up = F.concat(F.lit("AKIA"), F.upper(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 16)))  # keys made up for this test
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4_000 == 0, made_up).otherwise("an ordinary text").alias("text"))
    assert len(fit_formats(docs).known) == 1


def test_credentials_are_found_by_their_format_alone():
    # Credentials and words made up for this test.
    draw = random.Random(4)

    def text(letters, n):
        return "".join(draw.choices(letters, k=n))

    alphanumeric = string.ascii_letters + string.digits
    kinds = [lambda: "ghp_" + text(alphanumeric, 36), lambda: "sk_live_" + text(alphanumeric, 24)]
    labelled = [f"token={draw.choice(kinds)()}" for _ in range(300)]
    syllables = ["tion", "ing", "the", "ver", "heit", "ment", "an", "er", "lich", "que"]
    words = ["".join(draw.choices(syllables, k=draw.randint(5, 9))) for _ in range(600)] + [text(string.digits, 16) for _ in range(60)]
    words = [w for w in words if len(w) >= 16]
    formats = learn_formats({"assign": [t[v:e] for t in labelled for _, _, e, v in pattern_spans(t)]}, words[::2])
    assert len(formats.known[0][0].automaton) > 30
    for kind in kinds:
        assert sum(all_spans(f"see {kind()} there", formats) != [] for _ in range(200)) >= 180
    assert sum(formats.match(w) for w in words[1::2]) <= len(words) / 200


def test_spans_of_odd_texts(spark):
    # A credential made up for this test.
    texts = [None, "", "é password = abc123def x", "password=short", "a" * 1_000_000, "api_key: abcdef12345 " * 20_000]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", secret_spans(F.col("text"), Formats([], None)).alias("spans"))
    spans = [[tuple(s) for s in r["spans"]] for r in found.orderBy("i").collect()]
    assert spans[:4] == [[], [], [("assign", 2, 22)], []] and len(spans[4]) == 1 and len(spans[5]) == 20_000
    none = fit_formats(spark.createDataFrame([], "text string"))
    assert none.known == [] and found.limit(0).count() == 0
