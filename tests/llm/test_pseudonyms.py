import re

import pytest

from sitesift.llm.pseudonyms import FORMATS, Feistel, Pseudonymizer, luhn_valid, pseudonymize

KEY = b"a key made up for this test"
# All values below are made up for this test.
VALUES = [
    "jane.doe7@mail.example.com", "+1 (017) 555-7713", "1999-12-31", "31.12.1999", "123-45-6789", "152.143.123.131",
    "4111 1111 1111 1111", "4785380592391139",
    "03/15/1984", "15/03/1984", "1.2.1984", "11.2.1984", "01.2.1984", "3/5/1984", "25/3/1984", "1984/03/15", "15-03-1984",
    "(212) 555-0187", "212-555-0187", "212.555.0187", "1-212-555-0187", "030 12345678", "(020) 7946 0958",
    "March 15, 1984", "5 May 1984", "3rd June 1984", "+49 (0)170 1234567", "+12125550187", "+1 212 555 0187", "+358 40 1234567",
    "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "DE88370400440532013000",
]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutation_is_one_to_one_and_can_be_undone(size):
    f = Feistel(KEY)
    mapped = [f.permute(i, size, "kind") for i in range(size)]
    assert sorted(mapped) == list(range(size))
    assert [f.permute(m, size, "kind", undo=True) for m in mapped] == list(range(size))


@pytest.mark.parametrize("value", VALUES)
def test_pseudonyms_keep_their_format_and_link_documents(value):
    names = Pseudonymizer(KEY)
    text, count = names.replace(f"Ask {value}, or {value}.")
    new = re.fullmatch(r"Ask (.+), or (.+)\.", text)
    assert count == 2 and new[1] == new[2] != value
    assert any(re.fullmatch(pattern, new[1], re.ASCII) for pattern, _ in FORMATS.values())
    assert Pseudonymizer(KEY, undo=True).replace(text)[0] == f"Ask {value}, or {value}."
    assert Pseudonymizer(b"another").replace(text)[0] != text


def test_checks_hold_before_and_after():
    names = Pseudonymizer(KEY)
    assert luhn_valid(re.sub(" ", "", names.replace("4111 1111 1111 1111")[0]))
    one, other = names.replace("1999-12-31")[0], names.replace("31.12.1999")[0]
    assert one.split("-") == other.split(".")[::-1]
    for text in ["1999-02-30", "999.1.1.1", "000-12-3456", "version 1.2.3", "page 42 of 1000", ""]:
        assert names.replace(text) == (text, 0)


def test_other_columns_and_rows_stay(spark):
    rows = [(1, "call 4785380592391139", "a", 5), (1, "call 4785380592391139", "a", 5), (None, None, None, None), (2, "", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, replaced int")
    got = pseudonymize(docs, KEY)
    assert got.columns == docs.columns
    found = sorted(got.collect(), key=str)
    assert sorted((str(r.doc_id), str(r.row), r.replaced) for r in found) == [("1", "a", 1), ("1", "a", 1), ("2", "b", 0), ("None", "None", 0)]
    assert sorted(map(str, pseudonymize(got, KEY, undo=True).select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    assert pseudonymize(docs.limit(0), KEY).count() == 0


def test_new_ibans_have_right_check_digits():
    def remainder(iban):
        plain = iban.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97

    names = Pseudonymizer(KEY)
    for iban in ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO9386011117947"]:
        new = names.replace(iban)[0]
        assert remainder(iban) == remainder(new) == 1 and new[:2] == iban[:2] and new != iban
    assert remainder(names.replace("DE88370400440532013000")[0]) != 1


def test_dates_of_every_form_come_back():
    names, back = Pseudonymizer(KEY), Pseudonymizer(KEY, undo=True)
    for form in ["{d}.{m}.{y}", "{m}/{d}/{y}", "{d}/{m}/{y}", "{d:02}/{m:02}/{y}", "{d:02}.{m}.{y}", "{y}-{m}-{d}", "{d}-{m:02}-{y}"]:
        texts = [form.format(d=d, m=m, y=1984) for d in range(1, 29) for m in range(1, 13)]
        new = [names.replace(t)[0] for t in texts]
        assert len(set(new)) == len(texts) and [back.replace(t)[0] for t in new] == texts
        assert sum(a == b for a, b in zip(texts, new, strict=True)) < 3


def test_other_numbers_stay():
    for text in ["100-200-3000", "see /2024/03/15/ for more", "13/32/1984", "31.2.1984", "version 2.10.3", "ratio 1/2/3", "0 12 345"]:
        assert Pseudonymizer(KEY).replace(text) == (text, 0)


@pytest.mark.parametrize("written", [
    ["+491701234567", "+49 170 1234567", "+49 (0)170 1234567", "+49-170-123-4567"],
    ["+1 212 555 0187", "+12125550187", "(212) 555-0187", "212-555-0187", "1-212-555-0187", "tel 2125550187", "Phone: 2125550187"],
    ["+358401234567", "+358 40 1234567"],
])
def test_numbers_written_differently_stay_linked(written):
    new = {re.sub(r"\D", "", Pseudonymizer(KEY).replace(text)[0].replace("(0)", ""))[-9:] for text in written}
    assert len(new) == 1 and new.isdisjoint(re.sub(r"\D", "", text)[-9:] for text in written)


def test_dates_written_differently_stay_linked():
    names = Pseudonymizer(KEY)
    months = "January February March April May June July August September October November December".split()
    for year, month, day in [(2020, 1, 5), (2020, 12, 25), (1984, 10, 11), (1999, 2, 28), (2001, 3, 10)]:
        y, m, d = map(int, names.replace(f"{year}-{month:02}-{day:02}")[0].split("-"))
        assert (y, m, d) != (year, month, day)
        assert names.replace(f"{month:02}/{day:02}/{year}")[0] == f"{m:02}/{d:02}/{y}"
        assert names.replace(f"{month}/{day}/{year}")[0] == f"{m}/{d}/{y}"
        assert names.replace(f"{day}.{month}.{year}")[0] == f"{d}.{m}.{y}"
        assert names.replace(f"{months[month - 1]} {day}, {year}")[0] == f"{months[m - 1]} {d}, {y}"
        if day > 12:
            assert names.replace(f"{day}/{month}/{year}")[0] == f"{d}/{m}/{y}"


def test_plain_digits_and_month_names_in_other_use_stay():
    for text in ["order 2125550187", "March 1984", "May 40, 1984", "In June 12 people", "recall 2125550187"]:
        assert Pseudonymizer(KEY).replace(text) == (text, 0)
