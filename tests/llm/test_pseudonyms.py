"""Pseudonyms keep formats valid, are one-to-one and link equal values.  All personal data here is made up."""

import re

import pytest

from revtide.llm.pseudonyms import Feistel, Pseudonyms, iban_check, luhn_digit, pseudonymize

NAMES = Pseudonyms("test")


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000, 4096])
def test_feistel_is_a_permutation(size):
    assert sorted(Feistel("k")(v, size, "x") for v in range(size)) == list(range(size))


@pytest.mark.parametrize(
    "value, shape",
    [
        ("2021-02-28", r"(19|20)\d\d-\d\d-\d\d"),
        ("28.02.2021", r"\d\d\.\d\d\.(19|20)\d\d"),
        ("+1 (017) 555-7713", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
        ("4111 1111 1111 1111", r"\d{4} \d{4} \d{4} \d{4}"),
        ("97.51.17.173", r"\d+\.\d+\.\d+\.\d+"),
        ("24be64439e3e49cf46b2d7c90f3602a3d0b907ff", r"[0-9a-f]{40}"),
        ("jo.Smith34@mail7.example.com", r"[a-z]{2}\.[A-Z][a-z]{4}\d\d@mail7\.example\.com"),
        ("GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d"),
    ],
)
def test_values_keep_their_format(value, shape):
    new, count = NAMES.replace(f"see {value}, ok")
    assert count == 1 and new != f"see {value}, ok"
    assert re.fullmatch(f"see {shape}, ok", new), new
    assert NAMES.replace(f"{value}")[0] == new[4:-4]


@pytest.mark.parametrize("rest", ["T00:00:00Z", "T0000", "t23:59:59.123+01:00", "Z", " 00:00"])
def test_date_of_a_timestamp_links_to_the_same_date(rest):
    date = NAMES.replace("1980-02-01")[0]
    assert date != "1980-02-01"
    assert NAMES.replace(f'{{"born": "1980-02-01{rest}"}}') == (f'{{"born": "{date}{rest}"}}', 1)


def test_check_digits_stay_valid():
    card = re.sub(r"\D", "", NAMES.replace("4111 1111 1111 1111")[0])
    assert luhn_digit(card[:-1]) == int(card[-1])
    bank = NAMES.replace("GB82 WEST 1234 5698 7654 32")[0].replace(" ", "")
    assert iban_check(bank[:2], bank[4:]) == int(bank[2:4])


@pytest.mark.parametrize("text", ["", "in 2021 we had 1234 items", "31.02.2021", "300.1.2.3", "version 1.2.3", "a@b", "1980-02-01Test"])
def test_other_text_stays(text):
    assert NAMES.replace(text) == (text, 0)


def test_table_with_odd_rows(spark):
    rows = [(1, "call 555-123-4567", "x"), (2, "call 555-123-4567", None), (2, None, None), (None, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced string")
    got = [tuple(r) for r in pseudonymize(docs, "test").collect()]
    assert len(got) == 4 and got[0][1] == got[1][1] != rows[0][1]
    assert got[2] == (2, None, 0) and got[3] == (None, "", 0)
    assert pseudonymize(docs.limit(0), "test").count() == 0
    with pytest.raises(ValueError):
        pseudonymize(docs, "")


@pytest.mark.parametrize("length", [80, 64, 200_000])
def test_no_part_of_a_long_mail_name_stays(length):
    name = ("jane.doe-" * (length // 9 + 1))[:length]  # made up
    new, count = NAMES.replace(f"to {name}@mail.test now")
    assert count == 1 and new.endswith("@mail.test now") and len(new) == length + 17
    kept = sum(a == b for a, b in zip(new[3:], name) if a.isalpha())
    assert kept < length / 5 + 8


def test_secrets_in_upper_case():
    secret = "0123456789ABCDEF" * 2  # made up
    new, count = NAMES.replace(f"key={secret}")
    assert count == 1 and secret not in new and re.fullmatch("key=[0-9A-F]{32}", new)
