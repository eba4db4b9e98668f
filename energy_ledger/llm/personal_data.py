"""Personal data in texts: patterns propose spans, check digits confirm them, context weighs them.

E-mail addresses, IP addresses, payment cards and international phone numbers
are found by fixed patterns. Bank accounts count once their mod-97 check
digits are right. National phone and identity numbers look like any other
number, so they count only with a word nearby that says what they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_ledger.llm.text import whole_texts

#: Kinds found by fixed patterns, in the order that breaks ties between spans.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that need check digits or context.
MORE_KINDS = ("iban", "local_phone", "national_id")

#: Score of a span by its pattern alone; confirmed check digits and context add to it.
PATTERN_SCORE = {"email": 0.8, "ip": 0.5, "card": 0.4, "phone": 0.6, "iban": 0.4, "local_phone": 0.3, "national_id": 0.3}
CHECKED, NEARBY, ENOUGH = 0.4, 0.2, 0.5
#: Characters before and after a span in which a context word counts.
WINDOW = 40
#: Context words in English, German, French and Spanish.
PHONE_WORDS = (
    "phone tel telephone call mobile fax "
    "telefon telefonnummer rufnummer handy handynummer mobil mobilnummer mobiltelefon anruf anrufen telefax "
    "téléphone téléphonez tél portable appel appeler appelez télécopie "
    "teléfono telefono teléfonos móvil movil celular llamar llame llama llamada"
)
CONTEXT = {
    "email": "mail email e-mail contact write kontakt schreiben courriel contacter écrire écrivez correo contacto escribir escriba",
    "ip": "ip address host server client adresse rechner serveur hôte dirección servidor cliente",
    "card": "card visa mastercard credit debit payment karte kreditkarte zahlung carte crédit paiement tarjeta crédito débito pago",
    "phone": PHONE_WORDS,
    "iban": "iban account bank transfer konto kontonummer bankverbindung überweisung compte banque virement cuenta banco transferencia",
    "local_phone": PHONE_WORDS,
    "national_id": "ssn social security identity id-number sozialversicherung sozialversicherungsnummer ausweis ausweisnummer "
    "personalausweis sécurité sociale identité seguridad identidad dni",
}
CONTEXT = {kind: re.compile(rf"\b(?:{'|'.join(words.split())})\b", re.I) for kind, words in CONTEXT.items()}

# Possessive quantifiers and look-behinds keep every scan linear in the text.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Only looks ahead, so an account is also found after something that begins like one.
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+))")
IBAN_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
#: Characters of a bank account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_LENGTHS = {country: length for length, countries in IBAN_LENGTHS.items() for country in countries.split()}
# The second line has the pairs of digits that French and Spanish numbers are written in.
LOCAL_PHONE = re.compile(
    r"(?<![+0-9A-Za-z])(?:\(?0?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}"
    r"|0[1-9](?:[ .-][0-9]{2}){4}|[6-9][0-9]{2}(?:[ .-][0-9]{2}){3}|[89][0-9][ .-][0-9]{3}(?:[ .-][0-9]{2}){2})(?![0-9A-Za-z])"
)
NATIONAL_ID = re.compile(r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])")
LIKELY = re.compile(r"[0-9@]")


class Span(NamedTuple):
    """A find: code points ``start`` to before ``end``, and how sure it is."""

    kind: str
    start: int
    end: int
    score: float


def luhn(number: str) -> bool:
    """Whether a number's last digit checks the others."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the check digits of a bank account number are right."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def find_spans(text: str) -> list[Span]:
    """All spans by start, then kind. Of the base kinds, a match that fails its check is not tried again shorter."""
    if not LIKELY.search(text):
        return []
    found = [("email", a, b, False) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(x) < 4 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split("."))):
            found.append(("ip", *m.span(), False))
    digits = lambda m: sum(map(str.isdigit, m[0]))
    found += [("card", *m.span(), True) for m in CARD.finditer(text) if 12 <= digits(m) <= 19 and luhn(m[0])]
    found += [("phone", *m.span(), False) for m in PHONE.finditer(text) if 9 <= digits(m) <= 15]
    found += [("iban", a, b, True) for a, b in _accounts(text)]
    taken = [(a, b) for _, a, b, _ in found]
    for kind, pattern in (("local_phone", LOCAL_PHONE), ("national_id", NATIONAL_ID)):
        for m in pattern.finditer(text):
            if CONTEXT[kind].search(text, max(0, m.start() - WINDOW), m.end() + WINDOW):
                # The first four pairs of a number with dots look like an IP address; the whole number still counts.
                inside = lambda a, b: m.start() <= a and b <= m.end() and b - a < m.end() - m.start()
                if not any(a < m.end() and m.start() < b and not inside(a, b) for a, b in taken):
                    found.append((kind, *m.span(), False))
    spans = [Span(kind, a, b, _score(text, kind, a, b, checked)) for kind, a, b, checked in found]
    order = BASE_KINDS + MORE_KINDS
    spans.sort(key=lambda s: (s.start, order.index(s.kind)))
    return [s for s in spans if s.kind in BASE_KINDS or s.score >= ENOUGH]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Each domain looks back for its local part, down to the last address.
    free = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def _accounts(text: str) -> list[tuple[int, int]]:
    # What follows an account can look like more of it, so the country tells where it ends. For
    # other countries the longest with right check digits counts, in the room that these leave.
    starts, found = [(m.start(), m.end(1), IBAN_LENGTHS.get(m[1][:2])) for m in IBAN.finditer(text)], []
    for listed in (True, False):
        taken, free = iter([*found, (len(text), len(text))]), 0
        begin, after = next(taken)
        for start, end, length in starts:
            while after <= start:
                begin, after = next(taken)
            if bool(length) != listed or start < free or start >= begin:
                continue
            for last in range(min(end, begin), start + 14, -1):
                if not IBAN_END.match(text, last):
                    continue
                size = last - start - text.count(" ", start, last)
                if size >= 15 and size == (length or size) and mod_97(text[start:last]):
                    found.append((start, last))
                    free = last
                    break
    return found


def _score(text: str, kind: str, start: int, end: int, checked: bool) -> float:
    near = CONTEXT[kind].search(text, max(0, start - WINDOW), end + WINDOW)
    return round(min(1.0, PATTERN_SCORE[kind] + CHECKED * checked + NEARBY * bool(near)), 2)


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and its ``spans`` (kind, start, end, score, text) for every document.

    A missing text counts as empty and has no spans. Repeated rows are all
    returned; other columns are not read.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int, score: double, text: string>>"
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("text", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [s._asdict() | {"text": text[s.start : s.end]} for s in find_spans(text)]
                for text in (x.as_py() for x in whole_texts(batch["text"]))
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)
