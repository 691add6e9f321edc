"""Personal data found by anchor expansion.

One automaton finds the anchors in a text: at-signs, URL schemes, plus signs,
digits and words that announce an identifier.  A small parser for each kind then
expands from the anchor to the item's boundaries and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "account", "login")
#: Words before an account or document number.
CUES = ("iban", "account", "acct", "passport", "ssn", "konto", "cuenta", "compte")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = frozenset("0123456789")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"(?:[\x20]?(?:no|nr|number|id)\b\.?)?[\x20:#]{0,3}([A-Z]{0,4}[0-9][A-Z0-9]*(?:[\x20-][A-Z0-9]*[0-9][A-Z0-9]*)*)", re.ASCII)
LOGIN = re.compile(r"://[^\s/@:]+(?::[^\s/@]*)?@[^\s/]+")

Span = tuple[str, int, int]


def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ("@", "+", "://", *DIGITS):
        found.add_word(sign, sign)
    for cue in CUES:
        for form in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(form, "cue")
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    odd, even = map(int, digits[::-2]), (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(odd) + sum(even)) % 10 == 0


def iban(number: str) -> bool:
    turned = number[4:] + number[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """All items as (kind, start, end) in characters, by kind and then start.

    A kind's items don't overlap.  Text that has the form of an item but fails
    its validation is passed over whole.
    """
    found: list[Span] = []
    past = dict.fromkeys(KINDS, 0)  # where each kind's next item may start

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        past[kind] = end
        if valid:
            found.append((kind, start, end))

    for last, sign in automaton.iter(text):
        if sign in DIGITS:
            if last >= past["card"]:
                if m := CARD.match(text, last):
                    digits = m[0].replace(" ", "").replace("-", "")
                    take("card", last, m.end(), 16 <= len(digits) <= 19 and luhn(digits))
                else:
                    past["card"] = last + 1
            if text.startswith(".", last + 1) and last >= past["ip"]:
                start = last
                while start > past["ip"] and text[start - 1] in DIGITS:
                    start -= 1
                if m := ADDRESS.match(text, start):
                    take("ip", start, m.end(), all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")))
        elif sign == "@":
            start = last
            while start > past["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                take("email", start, m.end(), True)
        elif sign == "+":
            if last >= past["phone"] and (m := PHONE.match(text, last)):
                take("phone", last, m.end(), 8 <= sum(c in DIGITS for c in m[0]) <= 15)
        elif sign == "://":
            if last >= past["login"] and (m := LOGIN.match(text, last - 2)):
                start = last - 2
                while start > past["login"] and text[start - 1].isascii() and text[start - 1].isalnum():
                    start -= 1
                take("login", start, m.end(), True)
        elif last >= past["account"] and (m := NUMBER.match(text, last + 1)):
            number = m[1].replace(" ", "").replace("-", "")
            checked = iban(number) if re.match("[A-Z]{2}[0-9]{2}", number) and len(number) >= 15 else True
            take("account", m.start(1), m.end(1), checked and 6 <= sum(c in DIGITS for c in number) and len(number) <= 34)
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``personal``, an array of (``kind``, ``start``, ``end``).

    Positions count characters, the end is exclusive.  Null and empty texts
    have an empty array.  An existing column ``personal`` is replaced.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = anchors()
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans(x or "", automaton)] for x in texts], dtype=object)

    return docs.withColumn("personal", found(text_col))


def span_list(spans_col: Column) -> Column:
    return F.array_join(F.transform(spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and network addresses, card, phone and account numbers."""
    base = KINDS[:4]
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    of = lambda *kinds: F.filter("personal", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(span_list(of(*base)), 256).alias("base_sha256"), span_list(F.col("personal")).alias("spans"))
