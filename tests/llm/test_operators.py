import math
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormlake.llm import packing
from stormlake.llm.lm_scoring import score_texts
from stormlake.llm.packing import best_fit, byte_level_encoding, pack, token_ids
from stormlake.llm.piece_sampling import sample_pieces
from stormlake.llm.quality_rules import judge
from stormlake.llm.secret_scan import MASK, Formats, mask_secrets
from stormlake.llm.simhash_dedup import link_fingerprints

ODD = [None, "", " ", "one", "a ▁ b  c\n\n d\t", "é<|endoftext|>x", "x" * 5000, "the cat sat on the mat " * 40]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row and a column with a clashing name."""
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate([*ODD])] + [(3, "one", "extra")], "doc_id long, text string, score string")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_are_those_of_the_tokenizer_file():
    path = tokenizer("byte_bpe_50k.json")
    ours, theirs = byte_level_encoding(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    for text in ODD[1:]:
        assert ours.encode(text, allowed_special="all") == theirs.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(odd):
    pieces = pack(odd, tokenizer("byte_bpe_50k.json"), length=64).toPandas()
    by_sequence = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (by_sequence["length"].cumsum() - pieces["length"] == pieces["offset"]).all() and by_sequence["length"].sum().max() <= 64
    assert pieces.drop_duplicates(["doc_id", "start"]).groupby("doc_id")["length"].sum().eq(pieces.groupby("doc_id")["doc_tokens"].first()).all()
    assert best_fit([6, 5, 4, 3], 9) == [[0, 3], [1, 2]]


def test_very_long_white_space_has_the_ids_of_the_tokenizer_file():
    path = tokenizer("byte_bpe_50k.json")
    ours, theirs = byte_level_encoding(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    for text in (" " * 1_000_000, "a" + "\n" * 700_001 + "b  c" + "\t " * 60_000, "\u3000" * 100_000 + "<|endoftext|>"):
        assert token_ids(ours, text).tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_rests_that_fit_with_none_are_not_packed_again_and_again(monkeypatch):
    calls = []
    monkeypatch.setattr(packing, "BLOCK", 64)
    monkeypatch.setattr(packing, "best_fit", lambda lengths, length: calls.append(len(lengths)) or best_fit(lengths, length))
    encoding = byte_level_encoding(open(tokenizer("byte_bpe_50k.json"), encoding="utf-8").read())
    docs = pd.DataFrame({"doc_id": range(3000), "text": " a" * 60})
    packed = pd.concat(packing._pack(iter([docs]), encoding, 100, 0))
    assert len(packed) == 3000 and packed["sequence_id"].nunique() == 3000
    assert max(calls) <= 64 and sum(calls) <= 3 * 3000


def test_sampled_pieces_decode_to_the_text_and_repeat(odd):
    first, again = (sample_pieces(odd, tokenizer("piece_bpe_32k.model")).orderBy("doc_id").collect() for _ in range(2))
    assert first == again and all(r["text"] == r["decoded"] for r in first)


def test_word_counts_behind_the_scores(odd):
    rows = score_texts(odd.withColumn("learn", F.col("doc_id") != 7), "learn").collect()
    tokens = {i: (t or "").encode().lower().split() + [b""] for i, t in enumerate(ODD)}
    counts = Counter(w for i in [*range(7), 3] for w in tokens[i])
    total = sum(counts.values())
    for r in rows:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words))
        assert r["score"] < 0


def test_fingerprints_link_over_two_bits(spark):
    rows = [(1, 0), (2, 3), (3, 15), (4, 255), (5, -1), (5, -1), (None, 0)] + [(10 + i, (1 << 40) | (1 << i)) for i in range(38)]
    found = {r["doc_id"]: r["component_id"] for r in link_fingerprints(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, None: 1} | {10 + i: 1 for i in range(38)}


def test_masks_and_rules_on_odd_rows(odd, spark):
    made_up = spark.createDataFrame([("password=abc123def x",), (None,)], "text string")  # a credential made up for this test
    assert [r[0] for r in made_up.select(mask_secrets(F.col("text"), Formats([], None))).collect()] == [f"{MASK} x", None]
    kept = judge(odd, [], "score").select("score.kept").collect()
    assert len(kept) == 9 and not any(r["kept"] for r in kept)
