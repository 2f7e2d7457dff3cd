"""Replace personal data by surrogates of the same kind, form, script and gender.

A surrogate is a keyed permutation of what it replaces: digits become digits,
letters become letters of the same case and script, vowels vowels, and listed
given names other names of the same gender. A permutation never maps two
entities to one surrogate and always maps one entity to the same, in any
document, task or run with the same key. So distinctness and coreference need no
table of entities. A surrogate that would collide with something it must not be
(the entity itself, a listed name, a card number of other validity) is permuted
again, which keeps the mapping one-to-one.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Letters that trade places with each other, by script and case.
LETTERS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àâäáãåæèéêëìíîïòóôöõøùúûü", "ÀÂÄÁÃÅÆÈÉÊËÌÍÎÏÒÓÔÖÕØÙÚÛÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ")
DIGITS = "0123456789"
HEX = "0123456789abcdef"

#: Common given names by gender, with the titles that tell it.
FEMALE = "Anna Maria Emma Laura Julia Sarah Lisa Sophie Marie Claire Elena Lucia Carmen Alice Nina Eva".split()
MALE = "Paul Peter Thomas Martin Daniel David Simon Lucas Marco Pedro Carlos Pierre Hans Karl James John".split()
TITLES = r"Mrs|Mr|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora|Señor|Sra|Sr"

#: Small words within names. They stay as they are.
PARTICLES = "von van der den de del della di da du la le el al bin ibn zu zur ten ter dos".split()

_SMALL = rf"(?:(?:{'|'.join(PARTICLES)})[  ])*"
_LATER = rf"(?:[  ]{_SMALL}[^\W\d_a-zß-öø-ÿа-яёα-ωά-ώ][\w'’-]*)"
NAME = (rf"\b(?:{TITLES})\b\.?[  ](?:(?:{TITLES})\b\.?[  ])*(?P<name>{_SMALL}[^\W\d_][\w'’-]*{_LATER}*)"
        rf"|\b(?P<given>(?:{'|'.join(FEMALE + MALE)}){_LATER}+)")
EMAIL = r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)"
SECRET = r"(?<!\w)(?:[0-9a-f]{32,}|(?=\w*\d)(?=\w*[A-Z])\w{24,})(?!\w)"
ACCOUNT = r"(?<![\w.])(?:[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|\d(?:[ -]?\d){12,18})(?!\w)"
PHONE = r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{2,4}(?:[ .-]\d{2,4}){1,3}(?!\w)|(?<!\w)\+\d{1,3}[ .-]?\d{2,4}[ .-]?\d{4,9}(?!\w)"
PHONE += r"|(?<![\w.])(?:\(\d{2,5}\)[ .-]?\d{4,9}|0\d{2,4}[ /-]\d{5,8}|\d{10,11})(?![\w]|\.\d)"
#: Kinds in order of precedence, with what a text must hold to have one.
KINDS = tuple((kind, re.compile(pattern), re.compile(hint)) for kind, pattern, hint in (
    ("email", EMAIL, "@"), ("address", ADDRESS, r"\d\.\d"), ("secret", SECRET, r"\w{24}"),
    ("account", ACCOUNT, r"\d[\d -]{3}"), ("phone", PHONE, r"\d[ .)/-]|\+\d|\d{10}"), ("name", NAME, "|".join([TITLES, *FEMALE, *MALE]))))


def permute(values: list[int], sizes: list[int], key: bytes, rounds: int = 8, back: bool = False) -> list[int]:
    """A keyed permutation of number lists whose i-th number is below ``sizes[i]``.

    Halves take turns in being shifted by a hash of the other, which ``back`` undoes.
    """
    values = list(values)
    for turn in reversed(range(rounds)) if back else range(rounds):
        still, moved = range(turn % 2, len(values), 2), range((turn + 1) % 2, len(values), 2)
        seen = b",".join(b"%d" % values[i] for i in still)
        stream = hashlib.shake_256(b"%s|%d|%s|%s" % (key, turn, repr(sizes).encode(), seen)).digest(4 * len(values))
        for i in moved:
            shift = int.from_bytes(stream[4 * i:4 * i + 4], "big")
            values[i] = (values[i] - shift if back else values[i] + shift) % sizes[i]
    return values


def replaced(values: list[int], sizes: list[int], key: bytes) -> list[int]:
    """The next list in a keyed order of all lists, so never the same one."""
    values = permute(values, sizes, key, back=True)
    for i, size in enumerate(sizes):
        values[i] = (values[i] + 1) % size
        if values[i]:
            break
    return permute(values, sizes, key)


@functools.cache
def _alike(letter: str) -> str:
    """Letters of the same kind near one that ``LETTERS`` lacks, which are of its script."""
    first = ord(letter) & ~0x7F
    return "".join(c for c in map(chr, range(first, first + 0x80)) if unicodedata.category(c) == unicodedata.category(letter)
                   and not any(c in a for a in LETTERS))


def _permuted(text: str, key: bytes, alphabets: tuple[str, ...], fixed: Callable[[int], bool] = lambda i: False) -> str:
    places = [(i, a) for i, c in enumerate(text) if not fixed(i) for a in alphabets if c in a]
    if LETTERS[0] in alphabets and not text.isascii():
        known = {i for i, _ in places}
        places = sorted(places + [(i, _alike(c)) for i, c in enumerate(text) if i not in known and not fixed(i) and c.isalpha()])
    if not places:
        return text
    new = replaced([a.index(text[i]) for i, a in places], [len(a) for _, a in places], key)
    out = list(text)
    for (i, a), v in zip(places, new):
        out[i] = a[v]
    return "".join(out)


def _walk(entity: str, step: Callable[[str], str], allowed: Callable[[str], bool]) -> str:
    """Permute until the result is allowed. It ends, at the latest, at the entity itself."""
    out = step(entity)
    while out != entity and not allowed(out):
        out = step(out)
    return out


def _checks_out(number: str) -> bool:
    """The check digit of card numbers."""
    digits = [int(c) for c in number if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _given_name(name: str, key: bytes) -> str:
    for names in (FEMALE, MALE):
        if name in names:
            order = sorted(names, key=lambda n: hashlib.sha256(key + n.encode()).digest())
            return order[(order.index(name) + 1) % len(order)]
    return _walk(name, lambda n: _permuted(n, key + b"name", LETTERS), lambda n: n not in FEMALE and n not in MALE)


def surrogate(kind: str, entity: str, secret: bytes) -> str:
    """The replacement of one entity."""
    key = secret + kind.encode()
    if kind == "email":  # the top-level domain stays; one host has one surrogate
        local, host = entity.rsplit("@", 1)
        domain, dot, top = host.rpartition(".")
        return (_permuted(local, key + b"local", (*LETTERS, DIGITS)) + "@"
                + _permuted(domain, key + b"host", (*LETTERS, DIGITS)) + dot + top)
    if kind == "address":
        return ".".join(map(str, replaced([int(x) for x in entity.split(".")], [256] * 4, key)))
    if kind == "secret":
        return _permuted(entity, key, (HEX,) if re.fullmatch("[0-9a-f]+", entity) else (*LETTERS, DIGITS))
    if kind == "account":
        valid = _checks_out(entity)
        return _walk(entity, lambda x: _permuted(x, key, (*LETTERS, DIGITS), lambda i: x[i].isalpha() and i < 2),
                     lambda x: _checks_out(x) == valid)
    if kind == "phone":  # the country code stays
        code = len(re.match(r"\+\d{1,3}(?=\D)|", entity).group())
        return _permuted(entity, key, (DIGITS,), lambda i: i < code)
    return re.sub(r"[^  ]+", lambda m: m.group() if m.group() in PARTICLES else _given_name(m.group(), key), entity)


def entities(text: str) -> Iterator[tuple[int, int, str]]:
    """Where personal data stands: (start, end, kind), in order and apart."""
    taken: list[tuple[int, int, str]] = []
    for kind, pattern, hint in KINDS:
        if hint.search(text):
            for m in pattern.finditer(text):
                start, end = m.span(m.lastgroup if kind == "name" else 0)
                if all(end <= a or b <= start for a, b, _ in taken):
                    taken.append((start, end, kind))
    # People are mentioned again by a part of their name.
    people = {w for a, b, kind in taken if kind == "name" for w in re.split("[  ]", text[a:b]) if len(w) > 1 and not w[0].islower()}
    if people:
        covered = sorted(taken)
        starts = [a for a, _, _ in covered]
        for m in re.finditer(r"[^\W\d_][\w’-]*", text):
            if m.group() in people or m.group().removesuffix("’s") in people:
                at = bisect.bisect_right(starts, m.start()) - 1
                end = m.start() + len(m.group().removesuffix("’s"))
                if (at < 0 or covered[at][1] <= m.start()) and (at + 1 == len(starts) or end <= starts[at + 1]):
                    taken.append((m.start(), end, "name"))
    return iter(sorted(taken))


def replace_entities(text: str, secret: bytes) -> tuple[str, list[str]]:
    """The text with surrogates, and the kinds of what was replaced."""
    out, at, kinds = [], 0, []
    for start, end, kind in entities(text):
        out += [text[at:start], surrogate(kind, text[start:end], secret)]
        at = end
        kinds.append(kind)
    return "".join([*out, text[at:]]), kinds


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """doc_id, the text with surrogates, and the kinds replaced, in order.

    Emails, network addresses, secrets, account and card numbers, phone numbers, names after
    a title or with a listed given name, and later mentions of these are replaced; all else stays as it is. Null texts stay null, with no kinds.
    Rows repeated in full get the same surrogates. An empty table gives an empty result.
    """
    key = secret.encode()

    @F.pandas_udf("text string, kinds array<string>")
    def changed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, []) if t is None else replace_entities(t, key) for t in texts], columns=["text", "kinds"])
    return docs.select("doc_id", changed("text").alias("new")).select("doc_id", "new.text", "new.kinds")
