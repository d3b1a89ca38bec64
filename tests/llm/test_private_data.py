import ipaddress
import re

import pytest

from tests.llm.corpus import ODD, frame, rows
from tillhouse.llm.private_data import (
    PATTERN, may_hold_private_data, move, replace_in_documents, replace_private_data, surrogate, surrogate_key)

KEY = b"test key"
# All made up for these tests: no real person, number or credential.
ENTITIES = {
    "email": ["jane.roe@mail.example.com", "x_1@host-2.example.org"],
    "phone": ["+1 (643) 555-5742", "(643) 555-5743", "643-555-5744", "+44 20 7946 0958"],
    "ip": ["10.20.30.40", "255.0.0.1", "8.8.4.4"],
    "card": ["4032835936481012", "4032 8359 3648 1012", "4032-8359-3648-1013"],
    "ssn": ["123-45-6789"],
    "iban": ["GB29 NWBK 6016 1331 9268 19"],
    "secret": ["73d74656391396c3efc1d06034ff6a7b8c9d0e1f", "ghp_abcdefghijklmnopqrstuvwx"],
    "name": ["Mrs. Holloway", "Herr Groß", "Anna Müller", "Mr Иванов"],
}


@pytest.mark.parametrize("kind,value", [(k, v) for k, values in ENTITIES.items() for v in values])
def test_each_kind_keeps_its_shape_and_loses_its_value(kind, value):
    text, kinds = replace_private_data(f"before {value} after", KEY)
    assert kinds == [kind] and value not in text
    fake = text.removeprefix("before ").removesuffix(" after")
    assert PATTERN.fullmatch(fake).lastgroup == kind
    if kind != "ip":
        assert re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "0", fake))[-1] == re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "0", value))[-1] or kind == "secret"
    if kind not in ("ip", "secret", "name", "email"):
        assert re.sub(r"\w", "x", fake) == re.sub(r"\w", "x", value)
    assert may_hold_private_data(value)


def test_surrogates_are_valid_where_the_originals_are():
    def luhn(number):
        digits = [int(c) for c in number if c.isdigit()][::-1]
        return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10

    cards = [f"403283 59364{n:04d}" for n in range(2000)]
    fakes = [surrogate("card", c, KEY) for c in cards]
    assert [luhn(f) for f in fakes] == [luhn(c) for c in cards] and len(set(fakes)) == 2000
    assert all(f.startswith("403283 ") and f != c for f, c in zip(fakes, cards))
    for text in ["10.0.0.0", "172.31.255.255", "192.168.1.1", "127.0.0.1", "8.8.8.8", "1.0.0.0", "223.255.255.255", "224.0.0.1",
                 "0.0.0.0", "255.255.255.255", "203.0.113.7"]:
        old, new = (ipaddress.ip_address(t) for t in (text, surrogate("ip", text, KEY)))
        assert old != new
        for kind in ("is_private", "is_global", "is_loopback", "is_multicast", "is_reserved", "is_link_local"):
            assert getattr(old, kind) == getattr(new, kind) or text in ("0.0.0.0", "255.255.255.255")
    assert surrogate("email", "jo@mail.real-shop.com", KEY).endswith("-com.example")


def test_a_missing_key_is_drawn_anew(spark):
    assert surrogate_key(spark) != surrogate_key(spark)
    spark.conf.set("spark.tillhouse.surrogateKey", "set for this test")
    assert surrogate_key(spark) == "set for this test"
    spark.conf.unset("spark.tillhouse.surrogateKey")


def test_moves_are_one_to_one_without_fixed_points():
    for size in (2, 3, 10, 28, 1000):
        moved = [move(i, size, KEY, "t") for i in range(size)]
        assert sorted(moved) == list(range(size))
        assert all(a != b for a, b in enumerate(moved))


def test_entities_stay_apart_and_repeat():
    numbers = [f"643-555-{n:04d}" for n in range(3000)]
    text, kinds = replace_private_data(" ".join(numbers + numbers[:1]), KEY)
    fakes = text.split()
    assert len(set(fakes)) == 3000 and fakes[-1] == fakes[0] and len(kinds) == 3001
    women = replace_private_data("Anna Berg, Maria Berg", KEY)[0]
    assert women.split()[1].rstrip(",") == women.split()[3]


def test_lone_parts_of_a_name_follow_the_full_name():
    # Made-up people.
    text, kinds = replace_private_data("Jones? Mary Jones called. Jones's car, Mary left. Mr. Smith-Hall: Hall", KEY)
    words = re.findall(r"\w+", text)
    assert not {"Mary", "Jones", "Smith", "Hall"} & set(words)
    first, last = words[1:3]
    assert text.startswith(f"{last}? {first} {last} called. {last}'s car, {first} left. Mr. ") and words[-1] == words[-2]
    assert kinds == ["name"] * 6


@pytest.mark.parametrize("text", [
    "version 1.2.3.4.5 of 1999-2000 costs 12,000,000.50", "Apache License, Version 2.0.", "a @ b and x@y", "Mr and Mrs",
    "abc" * 2000 + "@", "1" * 5000, "The year 2024"])
def test_clean_texts_stay(text):
    assert replace_private_data(text, KEY) == (text, [])


def test_documents(spark):
    got = replace_in_documents(frame(spark, rows(*ODD, "mail a@b.example")), "key", ["doc_id"]).orderBy("doc_id").collect()
    assert [r.clean_text for r in got[:-1]] == ODD
    assert got[-1].replaced == ["email"] and "a@b" not in got[-1].clean_text
    assert replace_in_documents(frame(spark, []), "key", ["doc_id"]).count() == 0
