"""Phone numbers become tokens wherever they stand, and nothing else changes."""

import hashlib
import hmac
import json

import pytest

from stormlake.plans.pseudonyms import write_pseudonymised

SECRET = b"made up for this test"
A, B = "912345678", "987654321"  # numbers made up for this test


def token(number):
    digest = hmac.new(SECRET, number.encode(), hashlib.sha256).hexdigest()
    return f"1{int(digest[:15], 16):019d}{int(digest[15:30], 16):019d}"


@pytest.mark.parametrize(("text", "numbers"), [
    (A, [A]),
    (f" {A}\t", [A]),
    (f"{A},{B};{A}", [A, B, A]),
    (f"id_{A}-x phone={B}.", [A, B]),
    (f"x{A} {A}x 0{A} {A}0 3.{A} 812345678", []),
    (f'{{"phone": "\\t{A}", "n": {B}, "u": "\\u0009{A}\\n"}}', [A, B, A]),
    (f'{{"path": "c:\\\\t{A}"}}', []),  # the backslash is itself escaped, so the t is a letter
    ("é" + A + "é", [A]),
    ("", []),
    (None, []),
])
def test_each_number_gets_its_token(spark, tmp_path, text, numbers):
    table = spark.createDataFrame([(text, 5), (text, 5)], "`the text` string, other int")
    counts = write_pseudonymised({"notes": table}, str(tmp_path), SECRET).collect()
    assert [tuple(r) for r in counts] == [("notes", 2, 2 * len(numbers), len(set(numbers)), len(set(numbers)))]
    expected = text
    for number in set(numbers):
        expected = expected.replace(number, token(number))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "notes")).collect()] == [(expected, 5)] * 2
    if numbers and text.startswith("{"):
        assert json.loads(expected)["n"] == int(token(B))
