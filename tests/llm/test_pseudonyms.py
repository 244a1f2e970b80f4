"""Pseudonyms keep format and validity, are one-to-one, and link equal values.  All personal data here is made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from echoframe.llm import pseudonyms as p

KEY = "test key"


def luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0


def one(spark, text, **more):
    return p.pseudonymize(spark.createDataFrame([(1, text)], "doc_id long, text string"), "test key").first()


def test_digits_of_one_length_are_permuted(spark):
    rows = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    got = [r[0] for r in rows.select(p.permute_digits(F.col("d"), F.lit(KEY))).collect()]
    assert sorted(got) == [f"{i:03}" for i in range(1000)] and got != sorted(got)


def test_dates_of_a_century_are_permuted(spark):
    for first, days in (("1901-01-01", 36525), ("2001-01-01", 36524)):
        rows = spark.range(days).select(F.date_format(F.date_add(F.lit(first).cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("d"))
        both = rows.select("d", p.date_pseudonym(F.col("d"), F.lit(KEY)).alias("new")).toPandas()
        assert set(both.d) == set(both.new) and (both.d != both.new).mean() > 0.99


def test_formats_stay_and_equal_values_stay_linked(spark):
    text = "Pay 4111 1111 1111 1111, call +1 (212) 555-0187 or 212-555-0187.\nborn 24.12.1987 / 1987-12-24; x.y@mail.example.org at 10.1.2.3."
    r = one(spark, text + "\n" + text)
    first, second = r.text[:len(r.text) // 2], r.text[len(r.text) // 2 + 1:]
    assert first == second
    shape = r"Pay (4\d{3} \d{4} \d{4} \d{4}), call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\d{3}-\d{3}-\d{4})\.\nborn (\d\d)\.(\d\d)\.(\d{4}) / (\d{4})-(\d\d)-(\d\d); ([0-9a-f]{16})@mail\.example\.org at (\d+\.\d+\.\d+\.\d+)\."
    m = re.fullmatch(shape, first)
    assert m and luhn(m[1]) and (m[4], m[5], m[6]) == (m[9], m[8], m[7]) and all(int(x) < 256 for x in m[11].split("."))
    assert all(old not in r.text for old in ("4111 1111", "555-0187", "24.12.1987", "x.y@", "10.1.2.3"))
    assert m[2][-14:].translate({40: None, 41: None}).replace(" ", "-").strip("-") == m[3]
    assert (r.n_email, r.n_ip, r.n_date, r.n_card, r.n_phone) == (2, 2, 4, 2, 4)


def test_common_spellings_are_found(spark):
    found = {"ip=10.1.2.3": "n_ip", "card=4111111111111111": "n_card", "dob=1990-02-03": "n_date", "at 2024-01-02T10:00:00Z": "n_date",
             "+14155552671": "n_phone", "+49 151 12345678": "n_phone", "3782 822463 10005": "n_card", "41111 11111 111111": "n_card"}
    rows = spark.createDataFrame([(t, t) for t in found], "old string, text string")
    for r in p.pseudonymize(rows, KEY).collect():
        assert r[found[r.old]] == 1 and r.text != r.old, r
    assert re.sub(r"\D", "", one(spark, "+1 415 555 2671").text) == re.sub(r"\D", "", one(spark, "+14155552671").text)


def test_neighbouring_dates_stay_dates(spark):
    days = spark.range(300).select(F.date_format(F.date_add(F.lit("1980-01-01").cast("date"), (F.col("id") * 20).cast("int")), "yyyy-MM-dd").alias("d"))
    rows = p.pseudonymize(days.select(F.concat_ws(" ", "d", "d").alias("text"), "d"), KEY).collect()
    for r in rows:
        first, second = r.text.split(" ")
        assert first == second and re.fullmatch(r"19\d\d-(0[1-9]|1[0-2])-([0-2]\d|3[01])|2000-\d\d-\d\d", first) and (r.n_date, r.n_card) == (2, 0)


def test_names_of_all_languages_and_further_kinds(spark):
    old = "josé@example.org, jürgen.müller@example.org; DE89 3704 0044 0532 0130 00 = DE89370400440532013000, 2001:db8::ff00:42:8329 and 2001:0DB8:0:0:0:ff00:42:8329, 123-45-6789 on 12/24/1987"
    r = one(spark, old)
    assert (r.n_email, r.n_account, r.n_ip6, r.n_ssn, r.n_date) == (2, 2, 2, 1, 1)
    m = re.fullmatch(r"\w{16}@example.org, \w{16}@example.org; (DE[\d ]+) = (DE\d+), ([\da-f:]{39}) and ([\da-f:]{39}), \d{3}-\d\d-\d{4} on (\d\d)/(\d\d)/(\d{4})", r.text)
    assert m and m[1].replace(" ", "") == m[2] != "DE89370400440532013000" and int(m[2][4:] + "1314" + m[2][2:4]) % 97 == 1 and m[3] == m[4] and int(m[5]) <= 12
    for text in ("DE88370400440532013000", "at 10:30:45 or 1:2:3", "std::vector", "1:2:3:4:5:6:7:8:9", "a::b"):
        assert one(spark, text).text == text


def test_what_is_not_valid_stays(spark):
    for text in ("4111111111111112", "2023-02-30", "300.1.2.3", "version 1.2.3.4.5", "id=4111111111111111x", "3.14159 and 1,000,000", "a @ b", "", " "):
        r = one(spark, text)
        assert r.text == text and r.n_card + r.n_date + r.n_ip + r.n_email + r.n_phone == 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "own"), (None, "10.0.0.1", None), (2, "word " * 50000 + "10.0.0.1", ""), (3, "a" * 300000 + "1", "")], "doc_id long, text string, n_card string")
    got = {r.doc_id: r for r in p.pseudonymize(docs, "k").collect()}
    assert got[1].text is None and got[None].n_ip == got[2].n_ip == 1 and got[2].text.endswith(got[None].text) and got[3].n_card == 0
    assert p.pseudonymize(docs.limit(0), "k").count() == 0
