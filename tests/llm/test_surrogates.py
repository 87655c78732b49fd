"""Surrogates for personal data; every name, number and address here is made up."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from imagelake.llm import surrogates
from imagelake.llm.surrogates import replace_personal_data

ITEMS = {
    "ana.b_7@mail7.example.com": r"[a-z]{3}\.[a-z]_\d@[a-z]{4}\d\.[a-z]{7}\.com",
    "+1 (499) 555-6503": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "97.51.173.7": r"\d\d\.\d\d\.[12]\d\d\.\d",
    "9807915762804490": r"\d{16}",
    "4111 1111-1111 1111": r"\d{4} \d{4}-\d{4} \d{4}",
    "b44e15e09fd311c3cf3163b66d5a9875b883d8ce": r"[0-9a-f]{40}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d",
    "078-05-1120": r"\d{3}-\d\d-\d{4}",
}


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in replace_personal_data(docs, key).collect()}


def test_every_kind_keeps_its_format(spark):
    rows = replaced(spark, [f"before {item}, after" for item in ITEMS])
    for row, (item, form) in zip((rows[i] for i in range(len(ITEMS))), ITEMS.items()):
        assert re.fullmatch(f"before {form}, after", row.text), (item, row.text)
        assert item not in row.text and row.n_replaced == 1


def test_names_keep_gender_and_script(spark):
    men, women, _, cyrillic_women = (line.split() for line in surrogates.GIVEN_NAMES)
    rows = replaced(spark, ["Mary Smith met Mr. Smith and John Baker.", "Then Mary Smith left.", "Пришла Анна Иванова."])
    a, met, b = re.fullmatch(r"(\w+ \w+) (met Mr\.) (\w+ and \w+ \w+)\.", rows[0].text).groups()
    smith, _, john, baker = b.split()
    assert a.split()[0] in women and john in men
    assert a.split()[1] == smith != baker
    assert rows[1].text == f"Then {a} left."
    given, surname = rows[2].text[7:-1].split()
    assert given in cyrillic_women and given != "Анна" and re.fullmatch("[А-Яа-я]+", surname) and surname != "Иванова"


def test_key_decides(spark):
    text = ["mail ana@mail7.example.com twice ana@mail7.example.com"]
    one, two = (replaced(spark, text, key)[0].text for key in ("k", "l"))
    assert one != two and one == replaced(spark, text)[0].text
    assert one.split()[1] == one.split()[3]


def test_crowded_items_stay_different(spark):
    """Ninety two-digit addresses in a space of a hundred: many draw again."""
    items = [f"{a}.{b}.1.1" for a in range(1, 10) for b in range(10)]
    rows = replaced(spark, [f"x {i} y {i}" for i in items])
    safe = [rows[i].text.split() for i in range(len(items))]
    assert all(x[1] == x[3] for x in safe)
    assert len({x[1] for x in safe}) == len(items)
    assert not {x[1] for x in safe} & set(items)


@pytest.mark.parametrize("text", ["Version 2.0 of 1999, page 12-13.", "a@b", "CC BY-NC 4.0", "3.14159", "the may of 2020", ""])
def test_other_text_stays(spark, text):
    row = replaced(spark, [text])[0]
    assert (row.text, row.n_replaced) == (text, 0)


def test_odd_rows_and_no_python(odd_docs, no_docs):
    rows, docs = odd_docs
    found = replace_personal_data(docs.withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id"))), "k")
    assert sorted((r.text or "-") for r in found.collect()) == sorted((t or "-" if t is None else t) or "-" for _, t in rows)
    assert "Python" not in found._jdf.queryExecution().toString()
    assert replace_personal_data(no_docs, "k").collect() == []


def test_later_mentions_of_a_name(spark):
    text = "Mr John Smith came. Smith said no. John left with the smith, John's hat and Mary."
    row = replaced(spark, [text, "Smith and John are words here."])
    given, surname = re.match(r"Mr (\w+) (\w+) came", row[0].text).groups()
    assert row[0].text == text.replace("Smith", surname).replace("John", given)
    assert row[1].text == "Smith and John are words here."


def test_scripts_check_digits_and_long_addresses(spark):
    rows = replaced(spark, ["a иван@почта.рф b", "κύριος Mr Παππάς", "card 4111 1111 1111 1111.", "at 2001:db8:0:12::a1f, 12:30:45", "fe80::1 and a::b"])
    assert re.fullmatch(r"a [а-я]{4}@[а-я]{5}\.рф b", rows[0].text) and "иван" not in rows[0].text
    assert re.fullmatch(r"κύριος Mr [Α-ω]+", rows[1].text) and "Παππάς" not in rows[1].text
    digits = [int(d) for d in re.sub(r"\D", "", rows[2].text)]
    assert len(digits) == 16 and sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"at \d{4}:[a-f]{2}\d:\d:\d\d::[a-f]\d[a-f], 12:30:45", rows[3].text) and "2001" not in rows[3].text
    assert re.fullmatch(r"[a-f]{2}\d\d::\d and a::b", rows[4].text)


def test_very_long_domain(spark):
    """No stack is deep enough for a pattern without a bound."""
    for text in ("x@" + "a." * 20_000, "x@" + "a." * 20_000 + "com", "1." * 30_000, "A1:" * 30_000):
        assert len(replaced(spark, [text])[0].text) >= len(text) - 2


def test_more_items_than_short_surrogates(spark):
    """All addresses of one letter at one domain letter, and all versions like 1.2.3.4 under
    6000: more than half of all surrogates of the same form are items themselves."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    items = [f"{a}@{b}.com" for a in letters for b in letters[:20]] + [".".join(f"{n:04d}") for n in range(6000)]
    row = replaced(spark, [" ".join(items)])[0]
    safe = row.text.split(" ")
    assert row.n_replaced == len(items) == len(set(safe)) and not set(safe) & set(items)
