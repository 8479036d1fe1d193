"""Labelled sentences from which the tagger of personal data learns.

Everything in them is made up: numbers, addresses and cards are drawn at random.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"

WORDS = "the of und la con menu order table evening guest next les para nicht house from und then also fresh served".split()
CUES = {
    "email": ["write to", "e-mail", "mail:", "correo", "contact"],
    "ip": ["from address", "host", "server", "ip", "login from"],
    "card": ["card", "paid with", "visa", "Karte", "carte"],
    "phone": ["call", "phone", "tel.", "Telefon", "mobile:"],
}


def _digits(draw: random.Random, pattern: str) -> str:
    """``pattern`` with a random digit for every #."""
    return "".join(draw.choice("0123456789") if c == "#" else c for c in pattern)


def _card(draw: random.Random) -> str:
    """A number with a right check digit, bare or in groups."""
    digits = draw.choice("3456") + _digits(draw, "#" * 14)
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(digits))
    digits += str(-total % 10)
    between = draw.choice(["", "", " ", "-", "."])
    return between.join(digits[i : i + 4] for i in range(0, 16, 4))


def _phone(draw: random.Random) -> str:
    return _digits(draw, draw.choice(["+# (###) ###-####", "(###) ###-####", "###-###-####", "###.###.####", "+## ## ########", "00## ## #######", "0## ######## ", "+##########", "### ### ####"]).strip())


def _address(draw: random.Random) -> str:
    name = draw.choice(["jane", "jörg", "lucia", "omar"]) + draw.choice([".", "_", "-", ""]) + draw.choice(["kim", "müller", "7", "19", "diaz"])
    return name + draw.choice(["@", "@", "@", "(at)", "[at]"]) + draw.choice(["example.com", "mail5.example.org", "exämple.de", "post.example.net"])


def _host(draw: random.Random) -> str:
    if draw.random() < 0.3:
        return ":".join(f"{draw.randrange(4096, 65536):x}" for _ in range(8))
    return ".".join(str(draw.randrange(256)) for _ in range(4)) + draw.choice(["", "", ":8080", "/24"])


FOUND: dict[str, Callable[[random.Random], str]] = {"email": _address, "ip": _host, "card": _card, "phone": _phone}

HARMLESS = [
    "20##-0#-1#", "1#.0#.20##", "0#/1#/20##", "1#:3#", "1#:3#:##", "$#,###.00", "#.##", "##%", "#.#.#", "v#.#.##", "20##", "19##-19##", "##-##", "#/#",
    "#", "##", "###", "####", "#####", "######", "#######", "##########", "###,###", "#,###,###", "No. ####", "#######-##", "978-#-##-######-#", "##.####, ##.####",
    "COVID-19", "#th", "#x", "A#", "B##", "#kg", "@team", "@table#", "a@b", "### ###", "## ## ##", "# # # #", "###.###", "################", "##################",
    "http://example.com/####/##", "item####", "#########-####", "#.", "#.#.", "##.", "$##.##", "(#)", "(##)", "[##]", "#e##", "+#", "+##%", "-##", "#-#-#-#",
]


def _harmless(draw: random.Random) -> str:
    if draw.random() < 0.15:  # a key or digest, not personal data
        return "".join(draw.choices("0123456789abcdef", k=draw.choice([20, 32, 40])))
    text = _digits(draw, draw.choice(HARMLESS))
    return draw.choice(["{}", "{}", "{}.", "{},", '"{}"', "({})"]).format(text)


def labelled_examples(spark: SparkSession, rows: int = 1500, seed: int = 7) -> DataFrame:
    """(text, spans) with ``rows`` made-up sentences; the same ones for the same ``seed``."""
    draw = random.Random(seed)
    made = []
    for _ in range(rows):
        text, spans = "", []
        for _ in range(draw.randrange(1, 4)):
            text += " ".join(draw.choices(WORDS, k=draw.randrange(0, 4))) + " "
            kind = draw.choice(list(FOUND))
            if draw.random() < 0.55:
                text += draw.choice(["", "", draw.choice(CUES[kind]) + " "]) + draw.choice(["", "", "", "(", '"'])
                value = FOUND[kind](draw)
                spans.append((kind, len(text), len(text) + len(value)))
                text += value + draw.choice(["", "", "", ".", ",", "!!", "###", ")"])
            else:
                text += _harmless(draw)
            text += draw.choice([" ", " ", "\n"])
        made.append((text + draw.choice(WORDS), spans))
    return spark.createDataFrame(made, SCHEMA)
