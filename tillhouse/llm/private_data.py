"""Replace personal data in texts by keyed surrogates of the same kind and shape.

A surrogate keeps the length, punctuation, letter case, script and, for names,
the gender of what it replaces.  It is valid where the original is: card numbers keep
their issuer and pass their check digit, network addresses stay private or public, and
mail goes to the domain ``example``, which is reserved and belongs to nobody.  Each character class is moved by a keyed
permutation or a keyed alphabet shift, so the mapping is one-to-one for
every shape: the same entity always gets the same surrogate and two entities
never share one, over all documents and runs with the same key, without a table
of what has been seen.  Where a document gives a name in full, its parts get the
same surrogates wherever they stand alone.  Each document's surrogates are checked for collisions.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable
from functools import lru_cache
from ipaddress import ip_address, ip_network

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.texts import map_texts

# Given names by gender, each list one alphabet of exchangeable values.
FEMALE = ("Alice", "Anna", "Carla", "Carmen", "Chloe", "Clara", "Elena", "Emily", "Emma", "Eva", "Helen", "Ingrid",
          "Julia", "Karin", "Laura", "Linda", "Lucia", "Maria", "Marie", "Mary", "Nina", "Olivia", "Paula", "Petra",
          "Sarah", "Sofia", "Sophie", "Susan")
MALE = ("Andrew", "Antonio", "Carlos", "Charles", "Daniel", "David", "Erik", "Felix", "Hans", "Henry", "Hugo", "James",
        "Jean", "John", "Jorge", "Jürgen", "Karl", "Louis", "Lukas", "Mark", "Martin", "Michael", "Pablo", "Paul",
        "Peter", "Pierre", "Robert", "Thomas")
# Forms of address that introduce a name, by gender.
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr")
# Letters that exchange among themselves, so that names stay readable.
ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöüãõ", "çñßšžćčłř",
             "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщъь", "αεηιουω", "βγδζθκλμνξπρσςτφχψ")
PLACE = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}

_TITLES = "|".join((*FEMALE_TITLES, *MALE_TITLES))
_GIVEN = "|".join((*FEMALE, *MALE))
_NAME = r"[^\W\d_a-z][^\W\d_]+(?:-[^\W\d_]+)?"
# One alternative for each kind; earlier kinds win.  Runs are possessive: no text makes the search slow.
PATTERN = re.compile(rf"""
    (?P<email>(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)
  | (?P<secret>(?<![A-Za-z0-9])(?:(?:sk|pk|ghp|gho|xox[abp])[-_][A-Za-z0-9_-]{{16,}}+|AKIA[A-Z0-9]{{16}}
        |(?=[A-Fa-f]*+[0-9])(?=[0-9]*+[A-Fa-f])[A-Fa-f0-9]{{32,}}+)(?![A-Za-z0-9]))
  | (?P<iban>(?<![A-Za-z0-9])[A-Z]{{2}}[0-9]{{2}}(?:[ ]?[A-Z0-9]{{4}}){{3,7}}(?:[ ]?[A-Z0-9]{{1,3}})?(?![A-Za-z0-9]))
  | (?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){{3}}
        (?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![\w]|\.[0-9]))
  | (?P<card>(?<![\w+-])[0-9](?:[ -]?[0-9]){{12,18}}(?![\w-]))
  | (?P<ssn>(?<![\w-])[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}(?![\w-]))
  | (?P<phone>(?<![\w+])(?:\+[0-9]{{1,3}}[ .-]?(?:\([0-9]{{1,5}}\)[ .-]?)?[0-9]{{2,5}}(?:[ .-]?[0-9]{{2,5}}){{1,4}}
        |\([0-9]{{3}}\)[ .-]?[0-9]{{3}}[ .-][0-9]{{4}}|[0-9]{{3}}[.-][0-9]{{3}}[.-][0-9]{{4}})(?![\w]))
  | (?P<name>(?<!\w)(?:(?:{_TITLES})\b\.?[ ](?:{_NAME})(?:[ ]{_NAME})?|(?:{_GIVEN})[ ]{_NAME})(?!\w))
""", re.VERBOSE)
# What a text must have for any kind to occur in it: most texts are done after this look.
DIGIT_OR_AT = re.compile("[0-9@]")
SECRET_STARTS = ("AKIA", *(f"{start}{mark}" for start in ("sk", "pk", "ghp", "gho", "xoxa", "xoxb", "xoxp") for mark in "-_"))
CAPITALISED_PAIR = re.compile(r"([A-ZÀ-Þ]\w*+)\.? (?=[^\W\d_a-z])")
LONE_WORD = re.compile(r"(?<!\w)[^\W\d_]++(?!\w)")
NAME_STARTS = frozenset((*FEMALE, *MALE, *FEMALE_TITLES, *MALE_TITLES))


def _random(key: bytes, *parts: object, bits: int = 64) -> int:
    """A keyed hash of the parts, of up to 512 bits."""
    text = "\0".join(map(str, parts)).encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(text, key=key).digest(), "big") & (1 << bits) - 1


def move(value: int, size: int, key: bytes, label: str) -> int:
    """Another number below ``size``, one-to-one and never the number itself.

    The key puts all numbers in a secret order, and each moves one place on in
    that order.  (With a single number there is nothing to move to.)
    """
    place = _shuffle(value, size, key, label, range(6))
    return _shuffle((place + 1) % size, size, key, label, range(5, -1, -1))


def _shuffle(value: int, size: int, key: bytes, label: str, turns: range) -> int:
    """A Feistel network, repeated while the result is not below ``size``; reversed turns undo it."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = (1 << half) - 1
    while True:
        left, right = value >> half, value & low
        if turns.step < 0:
            left, right = right, left
        for turn in turns:
            left, right = right, left ^ _random(key, label, turn, right, bits=half)
        if turns.step < 0:
            left, right = right, left
        value = left << half | right
        if value < size:
            return value


def reshape(text: str, key: bytes, kind: str, digits: str = "0123456789") -> str:
    """Permute all digits of a text together, and each letter within its alphabet.

    Everything else stays in place.  The letter shift depends on the digits'
    shape, the position and the letters before, so it can be undone step by step.
    """
    found = [c for c in text if c in digits]
    if found:
        base = len(digits)
        value = 0
        for c in found:
            value = value * base + digits.index(c)
        value = move(value, base ** len(found), key, kind)
        fresh = []
        for _ in found:
            value, digit = divmod(value, base)
            fresh.append(digits[digit])
        source = iter(reversed(fresh))
        text = "".join(next(source) if c in digits else c for c in text)
    out, before = [], ""
    for c in text:
        alphabet, place = ("", 0) if c in digits else _place(c)
        if len(alphabet) < 2:
            out.append(c)
            continue
        moved = alphabet[(place + 1 + _random(key, kind, before) % (len(alphabet) - 1)) % len(alphabet)]
        out.append(moved.upper() if c.isupper() and len(moved.upper()) == 1 else moved)
        before += c.lower()
    return "".join(out)


@lru_cache(maxsize=10_000)
def _place(c: str) -> tuple[str, int]:
    """The letters that ``c`` may become, and its place among them.

    Scripts without an alphabet above exchange letters within 32 code points.
    """
    if c.lower() in PLACE:
        return PLACE[c.lower()]
    start = ord(c) & ~31
    near = "".join(x for x in map(chr, range(start, start + 32)) if x.isalpha() and x.isupper() == c.isupper())
    return (near, near.index(c)) if c in near else ("", 0)


# First address and prefix length of each kind of special network; the space between them is public.
NETWORKS = {"private": ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"), "shared": ("100.64.0.0/10",),
            "own host": ("127.0.0.0/8",), "own link": ("169.254.0.0/16",), "this network": ("0.0.0.0/8",),
            "examples": ("192.0.2.0/24", "198.51.100.0/24", "203.0.113.0/24"),
            "multicast": ("224.0.0.0/4",), "reserved": ("240.0.0.0/4",)}


def _address_ranges() -> list[tuple[str, int, int]]:
    """Kind, first and last address of every stretch, in order."""
    special = sorted((int(n.network_address), int(n.broadcast_address), kind)
                     for kind, texts in NETWORKS.items() for n in map(ip_network, texts))
    ranges, at = [], 0
    for first, last, kind in special:
        if first > at:
            ranges.append(("public", at, first - 1))
        ranges.append((kind, first, last))
        at = last + 1
    return ranges


ADDRESS_RANGES = _address_ranges()


def _fake_ip(text: str, key: bytes) -> str:
    """Another address of the same kind."""
    value = int(ip_address(text))
    kind = next(k for k, first, last in ADDRESS_RANGES if first <= value <= last)
    same = [(first, last) for k, first, last in ADDRESS_RANGES if k == kind]
    place = sum(min(last, value - 1) - first + 1 for first, last in same if first < value)
    place = move(place, sum(last - first + 1 for first, last in same), key, kind)
    for first, last in same:
        if place <= last - first:
            return str(ip_address(first + place))
        place -= last - first + 1
    raise AssertionError("no such address")


def check_digit(digits: str) -> int:
    """The digit that completes a card number."""
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _fake_card(text: str, key: bytes) -> str:
    """Another number of the same issuer; its check digit is off by as much as that of the original."""
    digits = re.sub(r"\D", "", text)
    issuer, account = digits[:6], digits[6:-1]
    moved = issuer + str(move(int(account), 10 ** len(account), key, "card" + issuer)).zfill(len(account))
    off = int(digits[-1]) - check_digit(digits[:-1])
    fresh = iter(f"{moved}{(check_digit(moved) + off) % 10}")
    return "".join(next(fresh) if c.isdigit() else c for c in text)


def _fake_name(text: str, key: bytes) -> str:
    words = text.split(" ")
    out = []
    for word in words:
        names = next((g for g in (FEMALE, MALE) if word in g), None)
        if word.rstrip(".") in FEMALE_TITLES + MALE_TITLES:
            out.append(word)
        elif names:
            out.append(names[move(names.index(word), len(names), key, names[0])])
        else:
            out.append(reshape(word, key, "name"))
    return " ".join(out)


def _fake_email(text: str, key: bytes) -> str:
    local, _, domain = text.rpartition("@")
    host, _, top = domain.rpartition(".")
    return f"{reshape(local, key, 'local')}@{reshape(host, key, 'host')}-{top}.example"


def _fake_phone(text: str, key: bytes) -> str:
    country = re.match(r"\+[0-9]{1,3}(?=[ .(-])", text)
    kept = country[0] if country else ""
    return kept + reshape(text[len(kept):], key, "phone" + kept)


def _fake_secret(text: str, key: bytes) -> str:
    if re.fullmatch("[0-9a-f]+", text):
        return reshape(text, key, "hex", "0123456789abcdef")
    if re.fullmatch("[0-9A-F]+", text):
        return reshape(text, key, "HEX", "0123456789ABCDEF")
    prefix = re.match(r"AKIA|[a-z]+[-_]|", text)[0]
    return prefix + reshape(text[len(prefix):], key, "secret")


MAKERS: dict[str, Callable[[str, bytes], str]] = {
    "email": _fake_email, "secret": _fake_secret, "ip": _fake_ip, "phone": _fake_phone, "name": _fake_name,
    "iban": lambda text, key: text[:2] + reshape(text[2:], key, "iban"),
    "card": _fake_card,
    "ssn": lambda text, key: reshape(text, key, "ssn"),
}


@lru_cache(maxsize=20_000)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity."""
    return MAKERS[kind](text, key)


def may_hold_private_data(text: str) -> bool:
    return (DIGIT_OR_AT.search(text) is not None or any(start in text for start in SECRET_STARTS)
            or any(word in NAME_STARTS for word in CAPITALISED_PAIR.findall(text)))


def replace_private_data(text: str | None, key: bytes) -> tuple[str | None, list[str]]:
    """The text with surrogates, and the kinds replaced in order of appearance.

    Should a surrogate equal its original or that of another entity in the text
    (values of different kinds can meet), it is drawn again under a changed key.
    """
    if not text or not may_hold_private_data(text):
        return text, []
    kinds: list[str] = []
    chosen: dict[tuple[str, str], str] = {}
    taken: set[str] = set()
    name_parts: dict[str, str] = {}
    found = list(PATTERN.finditer(text))
    for match in found:
        entity = (match.lastgroup, match[0])
        if entity not in chosen:
            fakes = (surrogate(*entity, key + b"\1" * again) for again in range(8))
            chosen[entity] = next((f for f in fakes if f != match[0] and f not in taken), f"[{entity[0]}]")
            taken.add(chosen[entity])
            if entity[0] == "name":
                parts, fresh = (re.split("[ -]", name) for name in (match[0], chosen[entity]))
                for part, new in zip(parts, fresh if len(fresh) == len(parts) else ["[name]"] * len(parts)):
                    if part.rstrip(".") not in FEMALE_TITLES + MALE_TITLES:
                        name_parts.setdefault(part, new)

    def swap_part(match: re.Match) -> str:
        if match[0] in name_parts:
            kinds.append("name")
        return name_parts.get(match[0], match[0])

    out, at = [], 0
    for match in found:
        between = text[at:match.start()]
        out.append(LONE_WORD.sub(swap_part, between) if name_parts else between)
        kinds.append(match.lastgroup)
        out.append(chosen[match.lastgroup, match[0]])
        at = match.end()
    out.append(LONE_WORD.sub(swap_part, text[at:]) if name_parts else text[at:])
    return "".join(out), kinds


def replace_in_documents(docs: DataFrame, key: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns, ``clean_text`` and ``replaced`` (the kinds found) of every whole text.

    A null text stays null, an empty one empty.  Equal texts give equal results.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def compute(texts: list[str | None]) -> list[list]:
        return [list(values) for values in zip(*(replace_private_data(t, secret) for t in texts))]

    return map_texts(docs, keep, text_col, "clean_text string, replaced array<string>", compute)


def surrogate_key(spark: SparkSession) -> str:
    """The key of the session's setting ``spark.tillhouse.surrogateKey``, else a new random one.

    Whoever has the key can undo the surrogates.  Without the setting nobody has it,
    and each call gives other surrogates.
    """
    return spark.conf.get("spark.tillhouse.surrogateKey", None) or secrets.token_hex(32)


def run_replace_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = replace_in_documents(docs, surrogate_key(spark), ["doc_id"])
    return found.select("doc_id", F.col("clean_text").alias("text"), F.size("replaced").alias("n_replaced"),
                        F.array_sort(F.array_distinct("replaced")).alias("kinds"))
