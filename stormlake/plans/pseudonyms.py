"""Copies of tables in which phone numbers are replaced by tokens that only the holder of a secret can trace."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number stands alone: no letter, digit or point before it and no letter or digit after it.
# The letters and digits of a JSON escape do not count, which begins with an odd number of backslashes.
_ESCAPE = r"(?<=(?<!\\)(?:\\\\){0,500}\\(?:[bfnrt]|u[0-9A-Fa-f]{4}))"
_ALONE = rf"(?=%s(?![A-Za-z0-9]))(?:(?<![A-Za-z0-9.])|{_ESCAPE})%s"
NUMBER = _ALONE % (("9[0-9]{8}",) * 2)
#: Tokens are whole numbers themselves, so that JSON in which a number stands without quotes stays valid.
TOKEN = _ALONE % (("1[0-9]{38}",) * 2)


class PhoneNumberLeft(ValueError):
    """A copy still holds a phone number."""


def token(number: Column, secret: bytes) -> Column:
    """39 digits that stand for ``number``: 120 bits of its HMAC-SHA-256 under ``secret`` (up to 64 bytes)."""
    inner, outer = (F.lit(bytes(b ^ pad for b in secret.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(number, "UTF-8")), 256))), 256)
    halves = [F.lpad(F.conv(F.substring(digest, start, 15), 16, 10), 19, "0") for start in (1, 16)]
    return F.concat(F.lit("1"), *halves)


def pseudonymised(text: Column, secret: bytes) -> Column:
    """``text`` with a token in place of every phone number, and all else as it was."""
    tokens = F.transform(F.regexp_extract_all(text, F.lit(NUMBER), F.lit(0)), lambda number: token(number, secret))
    pieces = F.zip_with(F.split(text, NUMBER, -1), tokens, lambda between, t: F.concat(between, F.coalesce(t, F.lit(""))))
    return F.when(text.rlike(NUMBER), F.array_join(pieces, "")).otherwise(text)


def _text_columns(table: DataFrame) -> list[str]:
    return [name for name, kind in table.dtypes if kind == "string"]


def _matches(table: DataFrame, pattern: str) -> DataFrame:
    """``match, times`` for each distinct match of ``pattern`` in the text columns of ``table``."""
    found = [F.regexp_extract_all(F.col(f"`{c}`"), F.lit(pattern), F.lit(0)) for c in _text_columns(table)]
    return table.select(F.explode(F.flatten(F.array_compact(F.array(*found)))).alias("match")).groupBy("match").agg(F.count("*").alias("times"))


def write_pseudonymised(tables: dict[str, DataFrame], out: str, secret: bytes) -> DataFrame:
    """Write a copy of each table to ``out/<name>``, check that no number is left, and count what was replaced.

    The same secret gives a number the same token in every table and run. Keep
    it apart from the copies: with it, all numbers can be tried.
    """
    counts = []
    for name, table in tables.items():
        texts = {c: pseudonymised(F.col(f"`{c}`"), secret) for c in _text_columns(table)}
        table.withColumns(texts).write.parquet(f"{out}/{name}")
        copy = table.sparkSession.read.parquet(f"{out}/{name}")
        if not _matches(copy, NUMBER).isEmpty():
            raise PhoneNumberLeft(f"the copy of {name} still holds phone numbers")
        rows = copy.agg(F.count("*").alias("rows"))
        numbers = _matches(table, NUMBER).agg(F.coalesce(F.sum("times"), F.lit(0)).alias("occurrences"), F.count("*").alias("numbers"))
        tokens = _matches(copy, TOKEN).agg(F.count("*").alias("tokens"))
        counts.append(rows.join(numbers).join(tokens).select(F.lit(name).alias("table_name"), "rows", "occurrences", "numbers", "tokens"))
    return reduce(DataFrame.unionByName, counts)
