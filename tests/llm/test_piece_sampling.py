import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash

from stormlake.llm.piece_sampling import Pieces, sample_texts


@pytest.fixture(scope="module")
def pieces():
    return Pieces(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())


def segmentations(pieces, texts, keys):
    ids, ends = sample_texts(pieces, texts, keys)
    return np.split(ids, ends[:-1])


def every_way(pieces, text):
    """All ways to spell a text in pieces, each with its weight."""
    if not text:
        return {(): 1.0}
    ways = {}
    for end in range(1, len(text) + 1):
        if text[:end] in pieces.weights:
            for rest, weight in every_way(pieces, text[end:]).items():
                ways[(text[:end], *rest)] = weight * pieces.weights[text[:end]]
    return ways


def test_segmentations_are_drawn_by_their_weight(pieces):
    rows = 20_000
    drawn = Counter(tuple(pieces.spelled[i].decode().replace(" ", "▁") for i in ids) for ids in segmentations(pieces, ["later"] * rows, [xxhash.xxh64_intdigest(str(i)) for i in range(rows)]))
    ways = every_way(pieces, "▁later")
    total = sum(ways.values())
    assert set(drawn) <= set(ways)
    for way, weight in ways.items():
        share = weight / total
        assert abs(drawn[way] / rows - share) < 5 * (share / rows) ** 0.5 + 1e-3


def test_a_text_is_cut_alike_among_other_texts(pieces):
    texts = ["", "one two", "▁ \0 \n\n é\U0001f600 ", "x" * 3000, "one two"]
    together = segmentations(pieces, texts, [1, 2, 3, 4, 2])
    assert [pieces.decode(i) for i in together] == texts
    assert np.array_equal(together[1], together[4])
    for text, key, ids in zip(texts, [1, 2, 3, 4, 2], together):
        assert np.array_equal(segmentations(pieces, [text], [key])[0], ids)
