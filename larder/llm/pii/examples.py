"""Synthetic sentences with PII annotations, for training when no real labeled data is available."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.pii.candidates import PII_KEYWORDS, NON_PII_KEYWORDS

# Character set for each template placeholder.
_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "&": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "*": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
}

# Templates that are PII unless the context indicates otherwise.
_DISTINCTIVE_PII_TEMPLATES = {
    "email": (
        "~~~~.~~~~~ [at] ~~~~~~ [dot] com",
        "~~~~~(at)~~~~~~~.org",
        "~~~## {AT} ~~~~.~~",
    ),
    "ip": (
        "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
        "2a0#:%%%%:%%::%%%%",
        "fe80::%%%%:%%%:%%%%",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0### #######",
    ),
    "id": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB## ^^^^ #### #### #### ##",
        "ES" + "#" * 22,
    ),
    "secret": (
        "AKIA" + "&" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 32,
        "AIza" + "*" * 35,
    ),
}

# Templates that are PII only when preceded by a PII keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("#### #### #### ####", "####-####-####-####", "4############", "#" * 16),
    "phone": ("##########", "###-####", "### ### ###", "#### ######"),
    "id": ("#########", "^########", "########^", "^^#######", "## ### ### ###"),
    "birthdate": ("1#/0#/19##", "19##-0#-1#", "2#.0#.19##", "#/1#/##"),
    "secret": (
        "%" * 16,
        "%" * 24,
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "*" * 20,
        "^~~~~~~##",
        "~~~~####",
    ),
}

# Templates that are never PII.
_NON_PII_TEMPLATES = (
    *(
        "#.##.####",
        "##.#.3##.####",
        "978-#-##-######-#",
        "# ### ###",
        "##.###.###",
        "19##-20##",
    ),
    *(
        "1#:3#:0#",
        "0.#######",
        "## ## ### #",
        "~~~~~~_v#",
        "~~~~~-20##",
        "^" * 17,
        "###",
        "##",
    ),
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
)
_TABLE_ROW_TEMPLATES = (
    "# " * 19,
    "## " * 11,
    "### " * 7,
    "#### " * 6,
    "#.## " * 6,
    "## # #### " * 3,
    "#" * 30,
)

_NEUTRAL_KEYWORDS = (
    "",
    "see",
    "as noted",
    "and then",
    "value",
    "siehe",
    "voir",
    "es decir",
)
_SEPARATORS = (" ", " ", ": ", " is ", "=", ' = "', " number ", ":\n")
_SUFFIXES = ("", ".", " and so on", ", thanks", '" was given', "\nNext line")
_UNITS = (" kg", " units", " USD", "%", " bytes")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 1
) -> DataFrame:
    """Generate `count` rows of (text, spans), each containing one PII value or hard negative.

    The output is deterministic for the same arguments.
    """
    ambiguous_templates = [
        template
        for templates in _AMBIGUOUS_TEMPLATES.values()
        for template in templates
    ]
    scenarios = [
        *(
            _build_scenario(kind, (*PII_KEYWORDS[kind], *_NEUTRAL_KEYWORDS), templates)
            for kind, templates in _DISTINCTIVE_PII_TEMPLATES.items()
        ),
        *(
            _build_scenario(kind, PII_KEYWORDS[kind], templates)
            for kind, templates in _AMBIGUOUS_TEMPLATES.items()
        ),
        *(
            _build_scenario(None, _NEUTRAL_KEYWORDS, templates)
            for templates in _AMBIGUOUS_TEMPLATES.values()
        ),
        _build_scenario(
            None,
            NON_PII_KEYWORDS,
            (
                *ambiguous_templates,
                *_DISTINCTIVE_PII_TEMPLATES["phone"],
                *_DISTINCTIVE_PII_TEMPLATES["id"],
            ),
        ),
        _build_scenario(None, NON_PII_KEYWORDS, _NON_PII_TEMPLATES),
        _build_scenario(
            None, _NEUTRAL_KEYWORDS, (*_NON_PII_TEMPLATES, *_TABLE_ROW_TEMPLATES)
        ),
        _build_scenario(
            None, _NEUTRAL_KEYWORDS, (*ambiguous_templates, *_NON_PII_TEMPLATES), _UNITS
        ),
    ]

    def sample_element(options: Column, salt: Column) -> Column:
        return options[F.pmod(F.xxhash64("id", F.lit(seed), salt), F.size(options))]

    alphabets = F.map_from_arrays(
        F.lit(list(_ALPHABETS)), F.lit(list(_ALPHABETS.values()))
    )
    value_chars = F.transform(
        F.split(sample_element(F.col("scene.shapes"), F.lit("shape")), ""),
        lambda char, index: sample_element(
            F.split(F.coalesce(alphabets[char], char), ""), index
        ),
    )
    prefix = F.concat(
        sample_element(F.col("scene.cues"), F.lit("cue")),
        sample_element(_string_array(_SEPARATORS), F.lit("link")),
    )
    start = F.length("lead")
    span = F.struct(
        "scene.kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return (
        spark.range(count)
        .withColumn("scene", sample_element(F.array(*scenarios), F.lit("scene")))
        .withColumns({"lead": prefix, "value": F.array_join(value_chars, "")})
        .select(
            F.concat(
                "lead", "value", sample_element(F.col("scene.endings"), F.lit("ending"))
            ).alias("text"),
            F.filter(F.array(span), lambda span: span["kind"].isNotNull()).alias(
                "spans"
            ),
        )
    )


def _build_scenario(
    kind: str | None, keywords: tuple, templates: tuple, suffixes: tuple = _SUFFIXES
) -> Column:
    choices = {"cues": keywords, "shapes": templates, "endings": suffixes}
    fields = [_string_array(values).alias(name) for name, values in choices.items()]
    return F.struct(F.lit(kind).cast("string").alias("kind"), *fields)


def _string_array(values: tuple[str, ...]) -> Column:
    return F.split(F.lit("\t".join(values)), "\t")
