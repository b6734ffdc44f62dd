"""Personal data replaced by surrogates of the same type and format.

An entity gets the same surrogate wherever it occurs, however it is spaced or cased, so texts
that name the same person or account still do. The surrogate is derived from the entity and a
secret key: without the key it can't be undone.

* Phone, social security and card numbers, and IPv4 addresses, keep their format. Their digits go
  through a keyed permutation of all numbers of that length, so two numbers never share a
  surrogate. Only numbers with a valid check digit count as cards, and their surrogates have one.
* E-mail addresses become syllables at a reserved domain, and long hexadecimal secrets other
  digits of the same length and case.
* Names are found after a title or words such as "my name is". Each part of the name is then
  replaced in the whole text, with or without the title, by one of its gender and script.

Before anything is replaced, the surrogates of all entities in the corpus are compared. If two
entities share one, or one is its own surrogate, every surrogate is drawn anew, with longer
names. Null texts stay null; texts without entities are unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b, shake_256
from itertools import count, takewhile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.storage import stored

#: Titles and the gender they tell, if they do.
TITLES = {
    "Mr": "m", "Mister": "m", "Sir": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Sr": "m", "Господин": "m",
    "Mrs": "f", "Ms": "f", "Miss": "f", "Madam": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f", "Sra": "f", "Госпожа": "f",
    "Dr": "", "Doctor": "", "Prof": "", "Professor": "", "Доктор": "",
}
#: Words that introduce a name.
INTRODUCTIONS = ("my name is", "My name is", "ich heiße", "Ich heiße", "me llamo", "Me llamo", "je m'appelle", "Je m'appelle", "меня зовут", "Меня зовут")
#: Letters that given names of women, and surnames that have a gender, often end in.
FEMALE_ENDINGS = "aαая"
#: Consonants, vowels and last letters of male and female names by script.
SCRIPTS = {
    "latin": ("bdfgklmnprstvz", "aeiou", {"m": "nrsl", "f": "a"}),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"m": "нрсл", "f": "а"}),
    "greek": ("βγδζκλμνπρστ", "αειοω", {"m": "ς", "f": "α"}),
}

PHONE = (
    r"(?P<phone>\+(?=(?:[ .()-]*\d){8,15}(?!\d))\d{1,3}(?:[ .-]?(?:\(\d{1,5}\)|\d{2,5})){1,5}(?!\d)"
    r"|(?<!\d)(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d))"
)
PHONES = re.compile(PHONE)
NUMBERS = re.compile(
    r"(?P<secret>(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z]))"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<social>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<card>(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d))"
    rf"|{PHONE}"
)
EMAIL = re.compile(r"(?P<email>(?<![\w.+%-])[\w.+%-]++@[\w-]+(?:\.[\w-]+)+)")
WORD = r"[^\W\d_]+(?:-[^\W\d_]+)*"
NAME = re.compile(rf"\b(?:(?P<title>{'|'.join(TITLES)})\b\.?|(?:{'|'.join(INTRODUCTIONS)})) (?P<name>{WORD}(?: {WORD}){{0,2}})")
WORDS = re.compile(WORD)
#: The country code at the start of an international number.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
DIGIT = re.compile(r"\d")


def _number(*parts: object) -> int:
    return int.from_bytes(blake2b(repr(parts).encode("utf-8", "surrogatepass"), digest_size=16).digest())


def permuted(value: int, low: int, high: int, *secret: object) -> int:
    """Another number below ``low * high``; no two values give the same one."""
    top, rest = divmod(value, low)
    for turn in range(4):
        top = (top + _number(*secret, 2 * turn, rest)) % high
        rest = (rest + _number(*secret, 2 * turn + 1, top)) % low
    return top * low + rest


def syllables(number: int, length: int, script: str = "latin") -> str:
    consonants, vowels, _ = SCRIPTS[script]
    sound = []
    for _ in range(length):
        number, consonant = divmod(number, len(consonants))
        number, vowel = divmod(number, len(vowels))
        sound.append(consonants[consonant] + vowels[vowel])
    return "".join(sound)


def script_of(name: str) -> str:
    return "cyrillic" if "Ѐ" <= name[0] <= "ӿ" else "greek" if "Ͱ" <= name[0] <= "Ͽ" else "latin"


def identity(kind: str, found: str) -> str:
    """What all spellings of an entity have in common."""
    return re.sub(r"\D", "", found) if kind in ("card", "phone", "social") else found.casefold()


def check_digit(digits: str) -> str:
    """The digit that makes a card number of these digits valid, by the Luhn rule."""
    total = sum(sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate(kind: str, found: str, key: str, draw: int = 0) -> str:
    """Replacement for ``found``; ``kind`` is a group of the patterns, or ``name`` and a gender."""
    secret, same = (key, draw, kind), identity(kind, found)
    if kind == "ip":
        octets = [int(part) for part in found.split(".")]
        changed = permuted(int.from_bytes(bytes(octets)), 1 << 16, 1 << 16, *secret)
        return ".".join(map(str, changed.to_bytes(4)))
    if kind in ("card", "phone", "social"):
        kept = len(COUNTRY.match(same)[0]) if found.startswith("+") else 0
        digits = same[kept:-1] if kind == "card" else same[kept:]
        changed = permuted(int(digits), 10 ** (len(digits) // 2), 10 ** (len(digits) - len(digits) // 2), *secret, len(digits))
        changed = same[:kept] + str(changed).zfill(len(digits))
        new = iter(changed + check_digit(changed) if kind == "card" else changed)
        return DIGIT.sub(lambda _: next(new), found)
    if kind == "secret":
        new = shake_256(repr((*secret, same)).encode()).hexdigest((len(found) + 1) // 2)[: len(found)]
    elif kind == "email":
        new = f"{syllables(_number(*secret, same), 9 + draw)}@example.org"
    else:
        script, number = script_of(found), _number(*secret, same)
        endings = SCRIPTS[script][2][kind[-1]]
        new = (syllables(number, 6 + draw, script) + endings[number % len(endings)]).capitalize()
    return new.upper() if found.isupper() and len(found) > 1 else new


def is_card(found: str) -> bool:
    digits = identity("card", found)
    return check_digit(digits[:-1]) == digits[-1]


def replace_entities(text: str, change: Callable[[str, str], str]) -> str:
    """``text`` with every entity replaced by ``change(kind, entity)``."""

    def numbered(match: re.Match) -> str:
        if match.lastgroup == "card" and not is_card(match[0]):
            # Two phone numbers in a row can look like a card.
            return PHONES.sub(lambda phone: change("phone", phone[0]), match[0])
        return change(match.lastgroup, match[0])

    if "@" in text:
        text = EMAIL.sub(lambda m: change("email", m[0]), text)
    if DIGIT.search(text):
        text = NUMBERS.sub(numbered, text)
    names: dict[str, str] = {}
    for match in NAME.finditer(text):
        parts = list(takewhile(lambda part: part[0].isupper(), match["name"].split(" ")))
        for place, part in enumerate(parts, 1):
            told = TITLES.get(match["title"], "") if place < len(parts) else ""
            names.setdefault(part, f"name {told or ('f' if part[-1].casefold() in FEMALE_ENDINGS else 'm')}")
    for title in names.keys() & TITLES.keys():
        del names[title]
    return WORDS.sub(lambda m: change(names[m[0]], m[0]) if m[0] in names else m[0], text) if names else text


def corpus_entities(documents: DataFrame, text: str = "text") -> DataFrame:
    """Distinct ``kind`` and ``entity``, one spelling for each, of all texts."""

    @F.pandas_udf("array<struct<kind string, same string, entity string>>")
    def entities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list[list[dict]] = []
            for content in batch:
                here: dict[tuple[str, str], str] = {}
                replace_entities(content or "", lambda kind, one, here=here: here.setdefault((kind, identity(kind, one)), one) and one)
                found.append([{"kind": kind, "same": same, "entity": one} for (kind, same), one in here.items()])
            yield pd.Series(found)

    found = documents.select(F.explode(entities(F.col(text))).alias("found")).select("found.*")
    return found.groupBy("kind", "same").agg(F.min("entity").alias("entity"))


def surrogate_column(key: str, draw: int) -> Callable[..., Column]:
    """Column function of kind and entity: the surrogate, reduced to what identifies it."""

    @F.pandas_udf("string")
    def drawn(kinds: pd.Series, found: pd.Series) -> pd.Series:
        new = [identity(kind, surrogate(kind, one, key, draw)) for kind, one in zip(kinds, found, strict=True)]
        return pd.Series(new, dtype=object)

    return drawn


def clear_draw(entities: DataFrame, key: str) -> int:
    """The first draw in which no two entities of a kind share a surrogate and none is its own."""
    for draw in count():
        new = entities.select("kind", "same", surrogate_column(key, draw)("kind", "entity").alias("new"))
        clashes = new.groupBy("kind", "new").agg(F.count("*").alias("n"), F.max(F.col("new") == F.col("same")).alias("own"))
        if clashes.where("n > 1 OR own").isEmpty():
            return draw


def replace_personal_data(documents: DataFrame, key: str, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """``documents`` with the entities in ``text`` replaced, and ``length``, if there is such a column, brought up to date."""
    draw = clear_draw(stored(corpus_entities(documents, text), "entities"), key)

    @F.pandas_udf("string")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda content: replace_entities(content, lambda kind, one: surrogate(kind, one, key, draw)), na_action="ignore")

    changed = documents.withColumn(text, replaced(F.col(text)))
    return changed.withColumn(length, F.length(text).cast(documents.schema[length].dataType)) if length in documents.columns else changed
