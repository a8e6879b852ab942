"""Synthetic training data for bootstrapping a PII tagger until real labels are available.

Sentences are generated by filling the templates below with random values and adding filler words.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long>>"

# Each entry has a PII kind, the cue words that may precede a value, and the value templates. A
# placeholder such as {d4} expands to that many random characters from the letter's alphabet;
# {word} is a random word and {common} a stop word, each capitalised if its placeholder is. Entries
# of kind None are hard negatives that only resemble PII.
_PHRASE_TEMPLATES = (
    (
        "email",
        ("", "", "", "mail", "Contact:", "write to"),
        (
            "{word}@{word}.example",
            "{word}.{word}@{word}.example.org",
            "{word}.{d2}@{word}{d1}.example.com",
            "{Word}_{Word}{d2}@{word}-{word}.example",
        ),
    ),
    (
        "ip",
        ("", "", "", "host", "from", "IP:"),
        (
            "{byte}.{byte}.{byte}.{byte}",
            "{byte}.{byte}.{byte}.{byte}",
            "{byte}.{byte}.{d1}.{d1}",
            "2001:db8:{x4}:{x4}:{x4}:{x4}:{x4}:{x4}",
        ),
    ),
    (
        "card",
        ("", "", "", "card", "Visa:", "card number"),
        (
            "{d16}",
            "{d16}",
            "{d15}",
            "{d4} {d4} {d4} {d4}",
            "{d4}-{d4}-{d4}-{d4}",
            "{d4} {d6} {d5}",
        ),
    ),
    (
        "phone",
        ("", "", "", "call", "Tel.", "phone:"),
        (
            "+{d1} ({d3}) {d3}-{d4}",
            "+{d2} {d3} {d7}",
            "+{d2} {d2} {d4} {d4}",
            "+{d11}",
            "+{d1}-{d3}-{d3}-{d4}",
            "({d3}) {d3}-{d4}",
            "{d3}-{d3}-{d4}",
            "{d3}.{d3}.{d4}",
        ),
    ),
    (
        "phone",
        ("call", "Tel.", "phone:", "Fax", "Telefon"),
        ("{d10}", "{d3}-{d4}", "{d4} {d7}"),
    ),
    ("ssn", ("", "SSN", "SSN:", "social security number"), ("{d3}-{d2}-{d4}",)),
    (
        "secret",
        ("token =", "token:", "api_key =", "secret =", "password:", "key", "Bearer"),
        ("{x32}", "{x40}", "{x64}", "{b20}", "{b32}", "{b40}"),
    ),
    (
        "name",
        ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Frau", "Mme", "Sra.", "Name:"),
        ("{Word}", "{Word} {Word}", "{Word} {Word}"),
    ),
    (
        None,
        ("", "", "in", "page", "version", "No.", "about", "Copyright"),
        (
            "{d1}",
            "{d2}",
            "{d3}",
            "{d4}",
            "{d5}",
            "{d1}.{d1}",
            "{d1}.{d2}.{d1}",
            "v{d1}.{d1}",
        ),
    ),
    (
        None,
        ("", "", "on", "from", "total", "order", "ISBN"),
        (
            "{d4}-{d2}-{d2}",
            "{d2}.{d2}.{d4}",
            "{d2}/{d2}/{d4}",
            "{d2}:{d2}:{d2}",
            "{d4}-{d4}",
            "{d3}-{d3}",
            "({d4})",
            "{d4} {d4}",
            "{d2} {d3} {d2}",
            "{d1},{d3},{d3}.{d2}",
            "{d2}.{d3}.{d3}",
            "+{d2}",
            "{d6}",
            "{d8}",
            "{d10}",
            "{d13}",
        ),
    ),
    (
        None,
        ("", "commit", "sha256", "see", "id ="),
        (
            "{x8}",
            "{x40}",
            "{x64}",
            "@{word}",
            "{word}{d2}",
            "https://{word}.example/{word}/{d3}",
        ),
    ),
    (
        None,
        (
            "",
            "",
            "token",
            "key",
            "secret =",
            "password:",
            "name",
            "is",
            "call",
            "card",
            "the",
        ),
        (
            "{word}",
            "{Word}",
            "{Word} {Word}",
            "{Word} {Word} {Word}",
            "{word}-{word}",
            "|",
            "-",
        ),
    ),
    (
        None,
        (
            "{Common}.",
            "{Common}.",
            "{u1}{l1}.",
            "{u1}{l2}.",
            "{u1}{l3}.",
            "{u1}{l3}",
            "{word} is",
        ),
        ("{Word}", "{Word} {Word}", "{Word}. {Word}"),
    ),
)

_ALPHABETS = {
    "d": string.digits,
    "x": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "b": string.ascii_letters + string.digits,
}
# Stop words, which the tagger must not learn as PII cues just because a template contains them.
_COMMON_WORDS = (
    "a",
    "and",
    "at",
    "by",
    "from",
    "in",
    "is",
    "it",
    "my",
    "of",
    "on",
    "the",
    "to",
)
_SURROUNDING_PUNCTUATION = (
    ("", ""),
    ("", ""),
    ("", ""),
    ("", "."),
    ("", ","),
    ('"', '"'),
    ("<", ">"),
    ("", "!"),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Return synthetic sentences as ``text``, labelled with their PII ``spans``."""
    rng = random.Random(seed)
    texts, spans = zip(*(_generate_sentence(rng) for _ in range(count)))
    return spark.createDataFrame(pa.table({"text": texts, "spans": spans}), SCHEMA)


def _generate_sentence(rng: random.Random) -> tuple[str, list[dict]]:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.randint(1, 2)):
        kind, cues, templates = rng.choice(_PHRASE_TEMPLATES)
        cue, value = (
            re.sub(
                r"\{(\w+)\}",
                lambda match: _fill_placeholder(match[1], rng),
                rng.choice(options),
            )
            for options in (cues, templates)
        )
        prefix, suffix = rng.choice(_SURROUNDING_PUNCTUATION)
        text += f"{cue} ".lstrip() + prefix
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += f"{value}{suffix} {_generate_filler(rng)}"
    use_uppercase = rng.random() < 0.1 and all(span["kind"] != "name" for span in spans)
    return text.upper() if use_uppercase else text, spans


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder == "byte":
        return str(rng.randrange(256))
    if placeholder.istitle():
        return _fill_placeholder(placeholder.lower(), rng).capitalize()
    if placeholder == "word":
        return _fill_placeholder(f"l{1 + int(rng.lognormvariate(1.5, 0.7))}", rng)
    if placeholder == "common":
        return rng.choice(_COMMON_WORDS)
    return "".join(rng.choices(_ALPHABETS[placeholder[0]], k=int(placeholder[1:])))


def _generate_filler(rng: random.Random) -> str:
    text = ""
    for _ in range(rng.randint(0, 6)):
        word = _fill_placeholder("common" if rng.random() < 0.4 else "word", rng)
        if text.endswith(". ") or rng.random() < 0.15:
            word = word.capitalize()
        (suffix,) = rng.choices(
            ("", ".", ",", rng.choice(string.punctuation)), (10, 3, 1, 1)
        )
        text += f"{word}{suffix} "
    return text
