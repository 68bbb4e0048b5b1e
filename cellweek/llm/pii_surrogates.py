"""Generate labelled examples from an unannotated corpus by injecting surrogates (synthetic PII).

All names, numbers and passwords are randomly generated, not taken from real people. Each appears once with
identifying context and may recur without it, which teaches the model to propagate labels between mentions.
"""

from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellweek.llm.batches import iter_texts
from cellweek.llm.pii_patterns import Span

EXAMPLE_COLUMNS = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
PASSAGE_WORDS = 150

# Placeholders used in value formats; each is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": digits,
    "A": ascii_uppercase,
    "c": "bcdfghjklmnprstvwz",
    "v": "aeiou",
    "h": "0123456789abcdef",
    "*": ascii_letters + digits,
    "x": "ابتجدرزسعفقكلمنهوي",
}
_VALUE_FORMATS = {
    "name": [
        "Avcv Avccvc",
        "Avcvc Avcvcv",
        "Avcc Avcv-Avcvc",
        "Avcvc Avcv Avccv",
        "Avccvc",
        "Avcv",
        "cvcvc cvccvc",
        "xxxx xxxxx",
    ],
    "number": [
        "###-###-####",
        "(###) ###-####",
        "###.###.####",
        "###-####",
        "#### ### ####",
        "###-##-####",
        "#########",
        "############",
        "################",
        "A########",
        "AA####################",
    ],
    "handle": [
        "cvcv.cvccvc",
        "cvcvc_cvcv",
        "cvccv##",
        "cvcvc.##",
        "AvcvAvcc#",
        "cvcvc_####",
        "ccvccvc",
    ],
    "secret": [
        "h" * 32,
        "h" * 40,
        "*" * 11 + "#",
        "*" * 24,
        "cc_" + "*" * 20,
        "cvcvc####",
        "Avcvcv##",
        "cvccvcvcc",
    ],
}

# Context templates for each PII kind in English, German, French and Spanish.
_CONTEXT_TEMPLATES = {
    "name": [
        "my name is {}",
        "I am {}",
        "Name: {}",
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "Dear {},",
        "Regards, {}",
        "contact {}",
        "signed by {}",
        "patient {}",
        "Herr {}",
        "Frau {}",
        "mein Name ist {}",
        "Monsieur {}",
        "Madame {}",
        "je m'appelle {}",
        "Señor {}",
        "Señora {}",
        "me llamo {}",
    ],
    "number": [
        "call {}",
        "call me at {}",
        "phone {}",
        "phone: {}",
        "Tel. {}",
        "mobile: {}",
        "fax {}",
        "SSN {}",
        "SSN: {}",
        "passport {}",
        "account number {}",
        "card number {}",
        "number is {}",
        "IBAN {}",
        "Telefon: {}",
        "Kontonummer {}",
        "téléphone : {}",
        "teléfono: {}",
    ],
    "handle": [
        "username: {}",
        "username {}",
        "user {}",
        "login: {}",
        "@{}",
        "Benutzer {}",
        "usuario: {}",
    ],
    "secret": [
        "password: {}",
        "password is {}",
        "password={}",
        'password = "{}"',
        'token = "{}"',
        "token: {}",
        "api_key={}",
        'api_key = "{}"',
        "secret: {}",
        "Bearer {}",
        "Passwort: {}",
        "mot de passe : {}",
        "contraseña: {}",
    ],
}

# Hard negatives: formats and contexts for non-sensitive values that resemble PII.
_NEGATIVE_VALUE_FORMATS = [
    "#.#",
    "#.##.#",
    "####-##-##",
    "##/##/####",
    "##:##",
    "####",
    "##",
    "AAA",
    "AA AA-AA",
    "AAAAAA",
]
_NEGATIVE_CONTEXT_TEMPLATES = [
    "{}",
    "{}",
    "{}",
    "the {}",
    "in {}",
    "version {}",
    "order {}",
    "commit {}",
    "see: {}",
    'x = "{}"',
    "it is {}",
    "das ist {}",
    "at {}",
]


def _generate_value(formats: list[str], rng: Random) -> str:
    return "".join(
        rng.choice(_ALPHABETS.get(char, char)) for char in rng.choice(formats)
    )


def _random_variant(value: str, rng: Random) -> str:
    """Return a variant for a repeat mention: the value unchanged, uppercased, lowercased, or its last word."""
    return rng.choice([value, value, value.upper(), value.lower(), value.split()[-1]])


def _generate_mentions(rng: Random) -> Iterator[tuple[str, str, str | None]]:
    """Yield the (template, value, kind) mentions to inject into one example; kind is None for negatives."""
    for kind in rng.sample(list(_CONTEXT_TEMPLATES), rng.randrange(3)):
        value = _generate_value(_VALUE_FORMATS[kind], rng)
        yield rng.choice(_CONTEXT_TEMPLATES[kind]), value, kind
        for _ in range(rng.choice([0, 1, 1, 2, 3, 6])):
            yield "{}", _random_variant(value, rng), kind
    for _ in range(rng.randrange(4)):
        value = _generate_value(
            rng.choice([_NEGATIVE_VALUE_FORMATS, *_VALUE_FORMATS.values()]), rng
        )
        for _ in range(rng.choice([1, 1, 2, 3, 4, 7])):
            yield rng.choice(_NEGATIVE_CONTEXT_TEMPLATES), _random_variant(
                value, rng
            ), None


def _sentence_starts(words: list[str]) -> list[int]:
    return [0, *(i for i, word in enumerate(words, 1) if word.endswith("."))]


def inject_surrogates(text: str, rng: Random) -> tuple[str, list[Span]]:
    """Inject surrogates into a random passage of the text; return the passage and their spans.

    Lines containing a digit or ``@`` are dropped: they may hold real PII, which must not be labelled ordinary.
    """
    safe_lines = [
        line
        for line in text.split("\n")
        if not any(char in line for char in digits + "@")
    ]
    words = "\n".join(safe_lines).split(" ")
    passage_start = rng.choice(_sentence_starts(words[:-PASSAGE_WORDS]))
    parts = [
        ("{}", word, None)
        for word in words[passage_start : passage_start + PASSAGE_WORDS]
    ]
    for template, value, kind in _generate_mentions(rng):
        sentence_start = rng.choice(_sentence_starts([word for _, word, _ in parts]))
        position = sentence_start if rng.random() < 0.4 else rng.randint(0, len(parts))
        parts.insert(
            position,
            (template + rng.choice(["", "", "", ",", ".", ".\n", "\n"]), value, kind),
        )

    passage, spans = "", []
    for template, value, kind in parts:
        if kind:
            start = len(passage) + template.index("{}")
            spans.append(Span(kind, start, start + len(value)))
        passage += template.format(value) + ("" if template.endswith("\n") else " ")
    return passage.rstrip(" "), spans


def generate_surrogate_examples(
    texts: DataFrame, n_per_text: int, seed: int = 0
) -> DataFrame:
    """Deterministically generate ``n_per_text`` labelled examples (text, spans) from each row's ``text``."""
    schema = to_arrow_schema(StructType.fromDDL(EXAMPLE_COLUMNS))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = (
                (text, Random(f"{seed} {text}")) for text in iter_texts(batch["text"])
            )
            examples = [
                inject_surrogates(text, rng)
                for text, rng in sources
                for _ in range(n_per_text)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(examples, pa.struct(schema))
            )

    return texts.select("text").mapInArrow(generate_batches, EXAMPLE_COLUMNS)
