"""Replace personal data and secrets in texts by surrogates that look alike.

Every entity is replaced by another of its type and format: digits by digits, letters
by letters of the same script and case, vowels by vowels in names; given names by names
of the same gender. The replacement is a keyed permutation of all values of a format,
so within a text two different values never get one surrogate, and a value mostly gets the
same surrogate in every text, without a table of all entities. Only where a surrogate
happens to equal another entity of its text is it permuted again, so that it differs there.

A person is found by a title or by a common given name before a capitalised word. From
then on every word of the name is replaced wherever it stands in that text, so later
mentions by surname or given name alone still refer to the same person. Names with
neither a title nor a listed given name are not found, nor are forms whose ending
changes with the grammatical case.

A capitalised word after a name may be an ordinary one ("Anna Geld", "Charles River").
Ordinary words follow an article more often than a name, which is counted over all texts;
a word too rare to tell is judged by its own text. Ordinary words are left alone, but for
a surname right after a title. A number is a phone number if it starts with a plus sign, a
bracket or a zero, is grouped as in North America, or follows a word such as "phone".

Without the key the originals can't be recomputed. It comes from the caller or from the
session's ``moneyvote.surrogates.key``; without either, every call draws its own, and
reruns differ. Null texts stay null, empty texts empty. Long texts are searched whole. Repeated rows get the same surrogates.
"""

from __future__ import annotations

import re
import secrets
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

KEY_CONF = "moneyvote.surrogates.key"
TELLING = 10_000  # a word's use is known if it follows a name or an article in one of so many texts

# The gender that a title tells, if any.
TITLES = {"Mr": "m", "Herr": "m", "Herrn": "m", "Monsieur": "m", "monsieur": "m", "M.": "m", "Señor": "m", "señor": "m",
          "Sr": "m", "Don": "m", "don": "m", "Sir": "m", "господин": "m", "Господин": "m",
          "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "madame": "f", "Mme": "f", "Mlle": "f",
          "Señora": "f", "señora": "f", "Sra": "f", "Srta": "f", "Doña": "f", "doña": "f", "Dra": "f",
          "госпожа": "f", "Госпожа": "f",
          "Dr": "", "Doctor": "", "doctor": "", "Doktor": "", "Docteur": "", "docteur": "", "доктор": "",
          "Prof": "", "Professor": "", "professor": "", "Professeur": "", "professeur": "", "Profesor": "", "profesor": "",
          "профессор": ""}
# Names that are as often a place, a month or another word are left out.
GIVEN_NAMES = {
    ("m", "latin"): tuple("""
        Aaron Adam Adrian Alan Albert Alejandro Alex Alexander Alexandre Alfred Álvaro Andreas Andrew Anthony Antoine
        Antonio Arthur Benjamin Bernard Bernd Brian Carlos Charles Christoph Christophe Christopher Daniel David Dennis
        Diego Dieter Dominik Donald Edward Emmanuel Enrique Eric Fabian Felix Fernando Florian François Francisco Frank
        Franz Frédéric Friedrich Gary George Georg Gérard Gerhard Guillaume Günter Hans Heinrich Helmut Henri Henry
        Horst Hugo Ignacio Jacques James Jan Javier Jean Jeffrey Jens Joachim John Jonas Jonathan Jorge José Joseph
        Joshua Juan Julien Jürgen Karl Kenneth Kevin Klaus Larry Laurent Louis Lucas Luis Lukas Manfred Manuel Marcel
        Mark Markus Martin Matthew Matthias Maximilian Michael Michel Miguel Nicholas Nicolas Olivier Oscar Otto Pablo
        Pascal Patrick Paul Pedro Peter Philip Philipp Philippe Pierre Rafael Ralf Raymond Richard Robert Roger Roland
        Ronald Ryan Samuel Sebastian Sergio Simon Stefan Stéphane Stephen Steven Sven Thierry Thomas Timothy Tobias
        Uwe Vincent Walter Werner William Wolfgang Yves
        Abdullah Ahmed Ali Amit Anil Arjun Dmitri Emre Hassan Hiroshi Hussein Ibrahim Ivan Karim Kenji Khalid Kwame Mehmet
        Mohammed Muhammad Mustafa Omar Rahul Raj Ravi Sanjay Sergei Suresh Takashi Tariq Vijay Vladimir Wei Yusuf""".split()),
    ("f", "latin"): tuple("""
        Alice Amanda Amélie Amy Ana Andrea Angela Anita Anja Anna Anne Annette Barbara Beatriz Birgit Brigitte Camille
        Carmen Carol Carolina Caroline Catherine Cécile Céline Chantal Christina Christine Claire Claudia Cristina
        Cynthia Deborah Denise Diana Donna Dorothy Élise Elisabeth Elizabeth Elena Emily Emma Esther Eva Françoise
        Gabriele Greta Hannah Heidi Heike Helen Helga Hélène Ingrid Isabel Isabelle Jacqueline Jana Janet Jennifer
        Jessica Joan Johanna Juliette Julia Julie Karen Karin Katharina Katherine Kathleen Katja Kimberly Laura Laure
        Lena Leonie Linda Lisa Lucia Lucía Manon Margaret Margarita María Maria Marie Marion Martina Martine Mary
        Megan Melissa Michelle Monika Monique Nancy Nathalie Nicole Nina Olivia Pamela Patricia Paula Petra Pilar
        Rachel Rebecca Renate Rosa Ruth Sabine Samantha Sandra Sara Sarah Silvia Sofía Sonja Sophie Stefanie Stephanie
        Susan Susanne Sylvie Teresa Theresa Ursula Ute Valérie Véronique Virginie
        Aisha Akiko Amina Anjali Deepa Fatima Irina Kavita Lakshmi Layla Leila Natasha Ngozi Olga Pooja Priya Sunita Svetlana
        Yuki Zainab""".split()),
    ("m", "cyrillic"): tuple("""Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Евгений Иван Игорь Михаил
        Николай Олег Павел Пётр Сергей Юрий""".split()),
    ("f", "cyrillic"): tuple("""Александра Анастасия Анна Валентина Вера Екатерина Елена Ирина Людмила Мария Наталья
        Нина Ольга Светлана Татьяна Юлия""".split()),
}
GENDERS = {name: gender for (gender, _), names in GIVEN_NAMES.items() for name in names}
# Letters that stand in for each other: by script, case, and in names by sound.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
NAME_ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúäöüàèêëîïôûâ", "çñß",
                  "аеиоуыэюяё", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
                  "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ")
HEX = ("0123456789abcdef",)


@lru_cache(4096)
def _alphabet(c: str, alphabets: tuple[str, ...]) -> str:
    """The given alphabet that holds a character, or else the letters of its case near it in its script."""
    for alphabet in alphabets:
        if c in alphabet:
            return alphabet
    if c.isascii() or not c.isalpha():
        return ""
    start, kind = ord(c) & ~127, category(c)
    return "".join(x for x in map(chr, range(start, start + 128)) if category(x) == kind and not any(x in a for a in alphabets))



def _tree(words: Iterable[str]) -> str:
    """A pattern for many plain words that looks at each letter once; the longest word wins."""
    ends: dict[str, set[str]] = {}
    for word in words:
        ends.setdefault(word[:1], set()).add(word[1:])
    last = ends.pop("", None)
    branches = [re.escape(first) + _tree(rest) for first, rest in sorted(ends.items())]
    return "(?:%s)" % "|".join([*branches, *([""] if last else [])]) if branches else ""


_UPPER = "[%s]" % "".join(c for c in map(chr, range(0x41, 0x530)) if c.isupper())
_NAME = rf"(?:[DO]['’])?{_UPPER}[^\W\d_]+"
_PARTICLE = r"(?:von|van|vom|zu|zum|zur|de|del|della|di|da|dos|du)[ ](?:(?:der|den|dem|la|las|los|le|el)[ ])?|d['’]"
# What may stand between two words of one name: initials and particles.
_LINK = rf"(?:[ ](?:{_UPPER}\.[ ]?)*(?:{_PARTICLE})?|-)"
_SAINTS = "".join(f"(?<!{x}[ ])" for x in ("San", "Santa", "Saint", r"St\.", "St", "Sankt"))  # places, as a rule

_ENTITY = re.compile(r"""
    (?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
  | (?P<secret>\b(?:token|password|passwd|secret|api_?key)\b\s*[=:]\s*["']?(?P<secret_value>[^\s"']{6,}))
  | (?P<access_key>\bA[KS]IA[A-Z0-9]{16}\b)
  | (?P<ip>(?<![\d.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\.?\d))
  | (?P<card>(?<![\d-])[3-6]\d{3}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}(?![\d-]))
  | (?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
  | (?P<iban>\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){3,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
  | (?=[+(\d])(?<![\w+])(?P<phone>(?:
        \+(?:[17](?:GAP\d){10} | 3[34](?:GAP\(0\))?(?:GAP\d){9} | \d{1,3}(?:GAP\d){7,12})
      | 0\d(?P<pair>[ .-])\d\d(?:(?P=pair)\d\d){3} | (?:\(0\d{1,4}\)[ ]?|0\d{1,4}[ /-])\d{5,8}
      | (?:\+\d{1,3}[ .-]?)?\((?!(?:19|20)\d\d\))\d{2,4}\)[ .-]?\d{3,4}[ .-]\d{3,4}
      | (?:\+\d{1,3}[ .-]?|0\d{1,3}[ .-]\d{3,4}[ .-](?=\d{3,4}(?!\w)))\d{3,4}(?:[ .-]\d{3,4}){0,2}
      | [2-9]\d\d(?P<dash>[ .-])[2-9]\d\d(?P=dash)\d{4})(?!\w))
  | (?P<called>\b(?i:phone|telephone|tel|fax|mobile|téléphone|tél|teléfono|telefon|телефон|тел)\b[.:]{0,2}[ ]*(?P<called_value>\d[\d ./-]{5,16}\d)(?!\w))
""".replace("GAP", r"(?:[   ](?!\d+\.\d+\.\d+\.\d)|[.()/‐-–-]){0,3}"), re.X)  # an IP address is no part
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|")
# Every entity but people holds a digit or an at sign, or follows the name of a secret.
_HINT = re.compile(r"[\d@]|token|passw|secret|key")
_PERSON = re.compile(
    rf"\b(?P<titles>(?:{_tree(TITLES)}\.? +)+)(?:{_UPPER}\. ?)*(?:{_PARTICLE})?(?P<names>{_NAME}(?:{_LINK}{_NAME}){{0,2}})"
    rf"|(?={_UPPER})\b{_SAINTS}(?P<person>{_tree([*GENDERS, *map(str.upper, GENDERS)])}\b(?:{_LINK}{_NAME}){{1,3}})")
_TITLE = re.compile(_tree(TITLES))
_TITLED = re.compile(rf"\b{_tree(TITLES)}\.? +$")
_ARTICLE = (r"(?i:the|an?|this|that|every|das|der|die|de[nms]|eine?[nmrs]?|keine?[nmrs]?|l[ae]s?|une?|des|du|cette|ces?|el|los|"
            r"un[ao]s?|est[ae]s?)")
_ORDINARY = re.compile(rf"\b(?<!von )(?<!van )(?<!zu )(?<!de ){_ARTICLE} ({_NAME})\b")  # but "von der Heide" is a name
_WORD = re.compile(rf"\b{_NAME}\b")
_BETWEEN = re.compile(_LINK)


class Disguise:
    """Keyed permutations of the values of each type and format."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode(), digest_size=32).digest()

    def _number(self, *parts: object) -> int:
        return int.from_bytes(blake2b(repr(parts).encode(), key=self.key, digest_size=16).digest())

    def _permute(self, digits: list[int], base: int, tweak: str) -> list[int]:
        """A permutation of all digit strings of this length (alternating Feistel rounds)."""
        if len(digits) == 1:
            return [(digits[0] + 1 + self._number(tweak, base) % (base - 1)) % base]  # never the digit itself
        half = len(digits) // 2
        left, right = digits[:half], digits[half:]
        for turn in range(8):
            mixed = 0
            for d in left:
                mixed = mixed * base + d
            mixed = (mixed + self._number(tweak, base, turn, right)) % base ** len(left)
            fresh = []
            for _ in left:
                mixed, d = divmod(mixed, base)
                fresh.append(d)
            left, right = right, fresh[::-1]
        return left + right

    def letters(self, value: str, tweak: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
        """Permute the characters of each alphabet among themselves, and so letters of other scripts; others stay."""
        out = list(value)
        own = [_alphabet(c, alphabets) for c in value]
        found = list(dict.fromkeys(a for a in own if len(a) > 1))
        form = "".join(a[0] if a in found else c for c, a in zip(value, own))
        for alphabet in found:
            at = [i for i, a in enumerate(own) if a == alphabet]
            digits = self._permute([alphabet.index(value[i]) for i in at], len(alphabet), f"{tweak}{alphabet[0]}{form}")
            for i, d in zip(at, digits):
                out[i] = alphabet[d]
        return "".join(out)

    def within(self, value: str, change: Callable[[str], str], kind: Callable[[str], object]) -> str:
        """Permute until the surrogate is of the original's kind; this stays a permutation."""
        found = change(value)
        while kind(found) != kind(value):
            found = change(found)
        return found


def _luhn(digits: str) -> int:
    """Sum that is 0 modulo 10 for a valid card number."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _email(d: Disguise, value: str) -> str:
    name, _, domain = value.rpartition("@")
    labels = domain.split(".")
    # Reserved example domains identify nobody; elsewhere the last label stays.
    keep = 2 if len(labels) > 1 and labels[-2] == "example" else 1
    host = ".".join(labels[:-keep])
    return d.letters(name, "email") + "@" + ".".join(filter(None, [d.letters(host, "host") if host else "", *labels[-keep:]]))


def _ip(d: Disguise, value: str) -> str:
    def change(x: str) -> str:
        octets = d._permute([int(p) for p in x.split(".")], 256, "ip")
        return ".".join(map(str, octets))

    return d.within(value, change, lambda x: x.split(".")[0] in ("0", "10", "127") or int(x.split(".")[0]) > 223)


def _card(d: Disguise, value: str) -> str:
    return value[0] + d.within(value[1:], lambda x: d.letters(x, "card" + value[0]),
                               lambda x: _luhn(re.sub(r"\D", "", value[0] + x)))


def _phone(d: Disguise, value: str) -> str:
    """The country code stays, and so does a leading 0 or 1, which tells the kind of number."""
    code = _COUNTRY.match(value)[0]
    return code + d.within(value[len(code):], lambda x: d.letters(x, "phone" + code),
                           lambda x: "01".find(re.sub(r"\D", "", x)[0]))


def _given_name(d: Disguise, name: str, gender: str) -> str:
    """A known given name becomes another of the gender; others keep their end, which often tells it."""
    script = "cyrillic" if re.search("[а-яё]", name) else "latin"
    known = GIVEN_NAMES.get((gender or GENDERS.get(name, ""), script), ())
    if name in known:
        return known[d._permute([known.index(name)], len(known), "given" + gender + script)[0]]
    return d.letters(name[:-1], "given", NAME_ALPHABETS) + name[-1]


def _surname(d: Disguise, name: str) -> str:
    """Another name of the same script, length and sound."""
    return d.letters(name, "surname", NAME_ALPHABETS)


def _secret(d: Disguise, value: str) -> str:
    return d.letters(value, "secret", HEX if re.fullmatch("[0-9a-f]+", value) else ALPHABETS)


REPLACE: dict[str, Callable[[Disguise, str], str]] = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "called_value": _phone, "secret_value": _secret,
    "access_key": lambda d, x: x[:4] + d.letters(x[4:], "access"),
    "ssn": lambda d, x: d.letters(x, "ssn"),
    "iban": lambda d, x: x[:2] + d.letters(x[2:], "iban"),
}


def _distinct(value: str, taken: set[str], *changes: Callable[[str], str]) -> str:
    """The first surrogate that is not taken, which it then is; a later change helps where one has no more values."""
    new = value
    for change in changes:
        new = value
        for _ in range(100):  # far more steps than entities can collide
            new = change(new)
            if new not in taken:
                taken.add(new)
                return new
    while new in taken:  # all values of a short format are used up
        new += new[-1:]
    taken.add(new)
    return new


def _named(text: str) -> Iterator[tuple[list[str], str, bool]]:
    """Words and gender of every name in a text, and whether a title stands before it."""
    for m in _PERSON.finditer(text):
        genders = (TITLES[t] for t in _TITLE.findall(m["titles"] or ""))
        words = [w.capitalize() if w.isupper() else w for w in _WORD.findall(m["names"] or m["person"])]
        yield words, next(filter(None, genders), ""), bool(m["titles"])


def _ordinary_words(text: str, names: list[tuple[list[str], str, bool]], known: dict[str, bool]) -> set[str]:
    """The words of the names that are ordinary words in all texts or, where that isn't known, in this one."""
    words = {w for name, _, _ in names for w in name if w not in GENDERS}
    unknown = words - known.keys()
    here = set(_ORDINARY.findall(text)) if unknown else set()
    return {w for w in words if known.get(w, w in here)}


def _people(names: list[tuple[list[str], str, bool]], ordinary: set[str], disguise: Disguise) -> dict[str, str]:
    """A surrogate for each word of the names of one text."""
    roles: dict[str, str | None] = {}
    for words, gender, titled in names:
        if not titled:
            words = words[: next((k for k, w in enumerate(words) if w in ordinary), len(words))]
            if len(words) < 2:
                continue  # a given name before an ordinary word names nobody
        *given, last = words
        for k, word in enumerate(given):
            if k == 0 or word in GENDERS:
                roles.setdefault(word, gender or GENDERS.get(word, ""))
            else:
                roles.setdefault(word, None)
        roles.setdefault(last, None)
    taken, people = set(roles), {}
    for word, gender in roles.items():
        changes = [lambda x: _given_name(disguise, x, gender)] if gender is not None else []
        people[word] = _distinct(word, taken, *changes, lambda x: _surname(disguise, x))
    return people | {word.upper(): new.upper() for word, new in people.items()}


def replace_entities(text: str, disguise: Disguise, known: dict[str, bool] | None = None) -> tuple[str, int]:
    """The text with surrogates and the number of entities replaced, each mention of a person counting as one.

    ``known`` tells of words whether they are ordinary ones, see :func:`ordinary_words`.
    """
    found = []
    for m in _ENTITY.finditer(text) if _HINT.search(text) else ():
        kind = next(k for k in ("email", "secret", "access_key", "ip", "card", "ssn", "iban", "phone", "called") if m[k])
        group = f"{kind}_value" if kind in ("secret", "called") else kind
        found.append((m.start(group), m.end(group), group))
    names = list(_named(text))
    if not found and not names:
        return text, 0
    ordinary = _ordinary_words(text, names, known or {})
    people = _people(names, ordinary, disguise)
    count = len(found)

    def renamed(part: str) -> str:
        nonlocal count
        out, done = [], 0
        for word in _WORD.finditer(part) if people else ():
            stem = word[0] if word[0] in people else word[0].removesuffix("s")  # Miller's, Müllers
            if stem in people:
                after_name = done and _BETWEEN.fullmatch(part, done, word.start())
                if stem in ordinary and not after_name and not _TITLED.search(part, max(0, word.start() - 30), word.start()):
                    continue
                count += not done or not _BETWEEN.fullmatch(part, done, word.start())
                out += [part[done:word.start()], people[stem], word[0][len(stem):]]
                done = word.end()
        return "".join(out) + part[done:]

    taken = {text[a:b] for a, b, _ in found}
    chosen: dict[str, str] = {}
    out, done = [], 0
    for a, b, group in found:
        value = text[a:b]
        if value not in chosen:
            chosen[value] = _distinct(value, taken, lambda x: REPLACE[group](disguise, x))
        out += [renamed(text[done:a]), chosen[value]]
        done = b
    return "".join(out) + renamed(text[done:]), count


def _word_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a task a word follows a name, and in how many an article."""
    named, ordinary = Counter(), Counter()
    for batch in batches:
        for text in batch["text"].drop_null().to_pylist():
            named.update({w for words, _, _ in _named(text) for w in words if w not in GENDERS})
            ordinary.update(set(_ORDINARY.findall(text)))
    words = [*(named | ordinary)]
    yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64())
                                                                    for c in (named, ordinary))], ["word", "named", "ordinary"])


def ordinary_words(docs: DataFrame) -> dict[str, bool]:
    """Whether each word that follows names is an ordinary one, as far as the texts tell.

    Only words used in one of ``TELLING`` texts are kept, so their number depends on how
    many different words a text holds, not on how many texts there are.
    """
    uses = docs.select(F.col("text").cast("string")).mapInArrow(_word_uses, "word string, named long, ordinary long")
    uses = uses.groupBy("word").agg(F.sum("named").alias("named"), F.sum("ordinary").alias("ordinary")).where("named > 0")
    enough = docs.count() / TELLING
    return {r.word: r.ordinary >= r.named for r in uses.where(F.col("named") + F.col("ordinary") >= enough).collect()}


def with_surrogates(docs: DataFrame, key: str | None = None) -> DataFrame:
    """All columns of ``docs`` with ``text`` replaced, and ``n_replaced`` (any such column gives way).

    ``key`` makes the surrogates; whoever holds it can link them to known originals.
    """
    docs = docs.drop("n_replaced")
    key = key or docs.sparkSession.conf.get(KEY_CONF, None) or secrets.token_hex(32)
    known = ordinary_words(docs)

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disguise = Disguise(key)
        at = docs_columns.index("text")
        for batch in batches:
            pairs = [(None, 0) if t is None else replace_entities(t, disguise, known) for t in batch.column(at).to_pylist()]
            columns = batch.columns
            columns[at] = pa.array([p[0] for p in pairs], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([p[1] for p in pairs], pa.int64())],
                                             names=[*docs_columns, "n_replaced"])

    docs_columns = docs.columns
    schema = StructType([*docs.schema.fields, StructField("n_replaced", LongType())])
    return docs.mapInArrow(replaced, schema)
