"""Synthetic training data for the PII span model, for users without their own annotations.

All addresses, numbers and keys are randomly generated rather than taken from real personal data.
"""

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit, split

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

# Character set for each format placeholder. ``W`` is handled separately and expands to a word.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
    "~": "0123456789ABCDEF",
}

# Each template has a PII kind (None for a hard negative), value formats and preceding context
# phrases. An empty phrase means that the format alone determines the label.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        "W [at] W [dot] com|W(at)W.org|W.W[at]W.net|Wé.##@W.com|W@Wü.de",
        "|mail|contact",
    ),
    (None, "W@2x.png|W@3x.jpg|W@#.##.#|W-W@#.#.#", "|install|see"),
    (
        "ip",
        "2001:db8:%%%%:%%::%%%|fe80::%%%%:%%%%:%%%|2001:%%:%%%%:%:%%:%%%%:%%%:%%",
        "|client",
    ),
    (None, "##:##:##|#:##:##|#:#:#", "|at|ratio|login"),
    (
        "card",
        "4###############|5### #### #### ####|3###-######-#####",
        "card|Visa:|carte|tarjeta",
    ),
    (
        "card",
        "###############L|#### #### #### ###L|####.####.####.###L|##############L",
        "|card",
    ),
    (
        None,
        "################|#############|#### #### ####|####-####-####-####",
        "|order|tracking",
    ),
    (None, "###############L|978##########", "order|serial|ISBN|Rechnung"),
    (
        "phone",
        "(###) ###-####|###-###-####|0# ## ## ## ##|0### ### ####|+## ### ### ###",
        "|call",
    ),
    (
        "phone",
        "##########|###-####|### ### ###|###.###.####",
        "phone:|Tel.|call|Handy|teléfono",
    ),
    (
        None,
        "##########|########|######|#########|###-####|### ### ###",
        "|total|order|ref|pedido",
    ),
    (
        None,
        "20##-0#-1#|1#.0#.20##|0#/1#/19##|19##-20##|### ### ### people|####.## USD",
        "|on|call",
    ),
    ("national_id", "###-##-####", "|SSN"),
    ("national_id", "#########|### ## ####", "SSN|social security number|tax id:"),
    (None, "###-##-####|###-###-####", "part|SKU|invoice"),
    (
        "iban",
        "DE## #### #### #### #### ##|GB##^^^^##############|NL## ^^^^ #### #### ##",
        "|IBAN",
    ),
    (None, "^^##^^##^^##|^^##########|^^##^^^^####", "|serial|tracking"),
    (
        "secret",
        f"{'%' * 40}|{'%' * 32}|{'~' * 40}|{'*' * 24}",
        'token = "|api_key=|SECRET:|Bearer',
    ),
    ("secret", f"{'*' * 40}|key_{'*' * 32}", "|password:"),
    (
        None,
        f"{'%' * 40}|{'%' * 32}|{'%' * 64}|{'~' * 32}",
        "|commit|sha256:|checksum =",
    ),
    (
        None,
        f"W-W-W-W-20##|W_W_W_W_v#|%%%%%%%%-%%%%-%%%%-%%%%-{'%' * 12}|WWWW##",
        "|see|id =",
    ),
)


def generate_synthetic_annotations(
    spark: SparkSession, examples_per_template: int = 150, seed: int = 0
) -> DataFrame:
    """Generate annotated sentences that each contain one PII value or one hard negative."""
    rng = random.Random(seed)
    examples = [
        _generate_example(rng, *template)
        for template in _EXAMPLE_TEMPLATES
        for _ in range(examples_per_template)
    ]
    lines = explode(split(lit("\n".join(map(json.dumps, examples))), "\n"))
    json_df = spark.range(1, numPartitions=1).select(lines.alias("line"))
    return json_df.select(inline(array(from_json("line", ANNOTATED_SCHEMA))))


def _generate_example(
    rng: random.Random, kind: str | None, formats: str, phrases: str
) -> dict:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))

    def fill_placeholder(placeholder: re.Match) -> str:
        return (
            generate_word()
            if placeholder[0] == "W"
            else rng.choice(_PLACEHOLDER_ALPHABETS[placeholder[0]])
        )

    value_format = rng.choice(formats.split("|"))
    value = re.sub("[W#%^*~]", fill_placeholder, value_format.removesuffix("L"))
    if value_format.endswith("L"):
        value += _luhn_check_digit(value)
    phrase = rng.choice(phrases.split("|"))
    separator = (
        ""
        if phrase.endswith(('"', "=")) or not phrase
        else rng.choice([" ", " ", " is "])
    )
    prefix = (
        rng.choice(
            ["", f"{generate_word()} ", f"{generate_word()} {generate_word()}, "]
        )
        + phrase
        + separator
    )
    suffix = '"' * phrase.endswith('"') + rng.choice(
        ["", ".", f" {generate_word()}", f", {generate_word()}"]
    )
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return {"text": prefix + value + suffix, "spans": [span] if kind else []}


def _luhn_check_digit(number: str) -> str:
    """Compute the Luhn check digit appended to values whose format ends in ``L``."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return str(
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )
