"""A small synthetic training set for the personal-data tagger, for use when no annotated texts are available.

Every name, number and address is generated from random letters and digits. Filler words are random too, so the
tagger learns word shapes and a few cue words rather than a vocabulary.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from gatelag.llm.spans import SPANS_TYPE, Span
from gatelag.sources.tables import create_small_dataframe

# Template placeholders: # is a digit, ~ a lowercase word, ^ a capitalised word and % a hexadecimal string.
# Alternatives are separated by semicolons. Each kind maps to its preceding cues (possibly empty) and value templates.
_PERSONAL_DATA_TEMPLATES = {
    "email": (
        ";;email;write to;contact:",
        "~@~.com;~.~@~.org;~.##@~#.~.com;~ [at] ~ [dot] com",
    ),
    "ip": (";;from;host;IP", "1##.#.##.1##;##.1##.1##.##;1#.#.#.#;1##.##.#.##"),
    "card": (
        ";;card;paid with",
        "4###############;4### #### #### ####;5###-####-####-####;3### ###### #####;3##############",
    ),
    "phone": (
        ";;call;phone:;Tel.",
        "+# (###) ###-####;(###) ###-####;###-###-####;###.###.####;+## ## #### ####",
    ),
    "ssn": (";SSN;SSN:;social security number", "###-##-####"),
    "name": (
        "Mr.;Mrs.;Ms.;Dr.;Prof.;Herr;Frau;Madame;Monsieur;Señor;Señora;my name is;Name:",
        "^;^ ^;^ ^",
    ),
    "address": (
        ";at;lives at;address:",
        "## ^ Street;### ^ Avenue;# ^ Road;#### ^ ^ Lane",
    ),
    "birth_date": (
        "born;born on;DOB:;date of birth",
        "19##-0#-1#;0#/1#/19##;1#.0#.19##",
    ),
}
# Hard negatives that resemble personal data: capitalised words, numbers, dates and code fragments.
_NEGATIVE_TEMPLATES = (
    "^;^ ^;^ ^ ^ ^ ^ ^ ^ ^;^. ^;^, ^;^. ^. ^;~: ^;^ ^, ^ #.#.;the name of ^;is ^;Is. ^;Is ^ ^;on ^ ^;at ^;At ^ ^ ^;"
    "#;##;###;19##;#### ####;######;## ^;# ^ ^;#.#;#.#.#;version #.;$##.##;#,###,###;+##;(###);"
    "##:##;20##-0#-1#;on 0#/1#/20##;on 1#.0#.20##;19##-20##;##-##;(19##);"
    '(~);~.com;https://~.org/~;@~;~-~;~=%;~ = "%";%;| ~ | ^ |;~*** ^&&&;-;ID#X##;NOTE;AB-CD #.#.'
)
_TRAILING_PUNCTUATION = ";;;;,;.;."


def generate_synthetic_examples(
    spark: SparkSession, rows: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``(text, spans)`` rows: short lines with one personal-data span among fillers and hard negatives."""
    rng = random.Random(seed)
    kind_per_cue = [
        kind
        for kind, (cues, _) in _PERSONAL_DATA_TEMPLATES.items()
        for _ in cues.split(";")
    ]
    examples = [
        _generate_example(rng, kind_per_cue[i % len(kind_per_cue)]) for i in range(rows)
    ]
    return create_small_dataframe(spark, examples, f"text string, spans {SPANS_TYPE}")


def _generate_example(rng: random.Random, kind: str) -> tuple[str, list[Span]]:
    cues, templates = _PERSONAL_DATA_TEMPLATES[kind]
    prefix = "".join(
        f"{part} "
        for part in [*_generate_fillers(rng), _render_random_template(rng, cues)]
        if part
    )
    value = _render_random_template(rng, templates)
    # The end of a name would be ambiguous if a capitalised word could directly follow it.
    suffix = " ".join(
        [
            _render_random_template(
                rng, " ~;,;." if kind == "name" else _TRAILING_PUNCTUATION
            ),
            *_generate_fillers(rng),
        ]
    )
    return prefix + value + suffix, [(kind, len(prefix), len(prefix) + len(value))]


def _generate_fillers(rng: random.Random) -> list[str]:
    choices = [rng.choice([_NEGATIVE_TEMPLATES, "~"]) for _ in range(rng.randint(0, 5))]
    return [
        _render_random_template(rng, templates)
        + _render_random_template(rng, _TRAILING_PUNCTUATION)
        for templates in choices
    ]


def _render_random_template(rng: random.Random, templates: str) -> str:
    """Pick a random template and fill in its placeholders."""

    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "#":
            return rng.choice(string.digits)
        if match[0] == "%":
            return rng.randbytes(rng.randint(4, 20)).hex()
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return word.capitalize() if match[0] == "^" else word

    return re.sub("[#%~^]", fill_placeholder, rng.choice(templates.split(";")))
