"""Synthetic labelled sentences for training the PII tagger when no labelled data is available.

The tagger uses only token shapes, so every value is generated by filling a template with random characters.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template placeholders: # is a digit, {n} a number up to 255, {w} a word, {W} a capitalised word, {U} an
# uppercase word, {x} a hexadecimal digest, {p} punctuation, and {a|b} one of the listed alternatives.
PII_FORMATS = {
    "email": (
        "{w}{.|_|-|+}{w}@{w}.{com|org|de|fr}",
        "{w}.##@{w}#.{w}.{com|net|es}",
        "{W}.{W}@{w}.{com|edu|de}",
        "{w}#@{w}-{w}.{org|co.uk}",
        "{w}.#@{n}.{n}.{w}.{com|net}",
        "{w} [at] {w} [dot] {com|org|net}",
        "{w}.{w}(at){w}(dot){com|org|edu}",
        "{w}{[at]|(at)| (at) | [at] }{w}.{com|org|de}",
    ),
    "ip": ("{n}.{n}.{n}.{n}",),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## # ## ## ## ##",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
    "national_id": ("###-##-####",),
    "person": ("{W} {W}", "{W}", "{W} {W}-{W}"),
}
CONTEXT_PREFIXES = {
    "phone": "{|||Tel: |Phone |call |Fax: }",
    "person": "{Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra}{.|} ",
}
NON_PII_FORMATS = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "##########",
        "#.#",
        "#.#.",
        "#.##",
        "##%",
        "$#,###.##",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "####-####",
        "###-###",
        "(####)",
        "(###)",
        "[##]",
    ),
    *(
        "#### ####",
        "# ### ###",
        "#.###.###",
        "+##",
        "+#.#",
        "# + # = ##",
        "{U}-{U} #.#.",
        "###.###.###.###.###",
    ),
    *(
        "version #.#.#",
        "{Version|version|build} #.##.#.#",
        "ISBN ###-#-##-######-#",
        "#.#.##",
    ),
    *(
        "{order|invoice|tracking|serial} {################|###-###-####|##########}",
        '{w} = "{x}"',
        "{x}",
    ),
    *(
        "{w}.{com|org}",
        "www.{w}.{com|de}",
        "https://{w}.{w}.{com|org}/{w}/##",
        "{w}.{w}({w})",
        "{w}_{w}",
        "@{w}",
    ),
    *(
        "{w}-{w}",
        "{W} {W}",
        "{W}. {W}. {W}",
        "{W}-{W}",
        "{U} {U}",
        "{w}##",
        "{U}#{U}##",
        "{w} | {w}",
        "{w}!!",
    ),
    *(
        "at {w}",
        "At {w}.",
        "{w} at {W}",
        "at.",
        "at,",
        "{w} dot {w}",
        "[{w}]",
        "({w})",
        "{w} - {w}",
        "net {w}",
    ),
    *("{w}{p} {w}.{p} {W}.{p} {W}{p}", "{W}.{p}", "{w}.{w} {W}.{w} {W}.{w}", "{w}.{W}"),
    *("{Mr|Dr|ms|sr} {w}", "call {w}"),
)

_LABELLED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": "string", "start": "int64", "end": "int64"})
        ),
    }
)


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        match match[1]:
            case "w":
                return word
            case "W":
                return word.capitalize()
            case "U":
                return word.upper()
            case "n":
                return str(rng.randrange(rng.choice([10, 100, 256, 256])))
            case "x":
                return f"{rng.getrandbits(96):x}"
            case "p":
                return rng.choice(string.punctuation) * rng.randint(1, 3)
            case None:
                return rng.choice(string.digits)
            case choices:
                return rng.choice(choices.split("|"))

    return re.sub(r"\{(.*?)\}|#", expand_placeholder, template)


def _generate_sentence(rng: random.Random) -> dict:
    text = _fill_template(rng.choice(["", "{W} ", "{W} {w} "]), rng)
    spans = []
    for _ in range(3):
        prefix, suffix = rng.choice(
            [("", "")] * 5 + [("", "."), ("", ","), ("", "!"), ("(", ")"), ('"', '"')]
        )
        text += prefix
        if rng.random() < 0.4:
            kind = rng.choice(list(PII_FORMATS))
            text += _fill_template(CONTEXT_PREFIXES.get(kind, ""), rng)
            value = _fill_template(rng.choice(PII_FORMATS[kind]), rng)
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        else:
            value = _fill_template(rng.choice(NON_PII_FORMATS), rng)
        text += (
            value
            + suffix
            + _fill_template(
                rng.choice(
                    ["\n", " {w} ", " {w} {w} {w} ", " {w}. {W} ", " {w}, {w} "]
                ),
                rng,
            )
        )
    return {"text": text, "spans": spans}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` that mix synthetic PII with hard negatives."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [_generate_sentence(rng) for _ in range(count)], _LABELLED_SCHEMA
        )
    )
