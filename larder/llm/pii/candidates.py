"""Extract candidate PII spans from text, along with their format and context features."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.expressions import let, prefix_scan


class CandidateGenerator(NamedTuple):
    """A `pattern` whose leftmost matches are candidates. If `strict`, valid matches are certain."""

    kind: str
    pattern: str
    strict: bool = False


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
_LOCAL_PART_PATTERN = r"(?:\G|(?<![\p{Alnum}._%+-]))[\p{Alnum}._%+-]++"
_HOST_PATTERN = r"[\p{Alnum}-]++"
_OBFUSCATED_AT_PATTERN = r"[\[({](?:at|AT)[\])}]"
_OBFUSCATED_DOT_PATTERN = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?)"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"{_LOCAL_PART_PATTERN}@{_HOST_PATTERN}(?:\.{_HOST_PATTERN})++",
        strict=True,
    ),
    CandidateGenerator("ip", r"(?<!\d)\d++\.\d++\.\d++\.\d++", strict=True),
    CandidateGenerator("card", r"\d(?:[ -]?\d)++", strict=True),
    CandidateGenerator("phone", r"\+\d[ ().\d-]+\d", strict=True),
    CandidateGenerator(
        "email",
        rf"{_LOCAL_PART_PATTERN} ?{_OBFUSCATED_AT_PATTERN} ?{_HOST_PATTERN}(?:{_OBFUSCATED_DOT_PATTERN}{_HOST_PATTERN})++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?=[\w:]{0,38}\d)\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}"
    ),
    CandidateGenerator("phone", r"(?<!\w)\(?\d(?:[ ()./-]{0,2}\d){6,14}"),
    CandidateGenerator("id", r"(?<!\w)\p{Upper}{0,2}\d(?:[ -]?\d){5,12}\p{Upper}?"),
    CandidateGenerator(
        "iban", r"(?<!\w)\p{Upper}{2}\d\d(?: ?[\p{Upper}\d]{4}){2,7}(?: ?\d{1,3})?"
    ),
    CandidateGenerator("birthdate", r"(?<!\d)\d{1,4}[./-]\d{1,2}[./-]\d{2,4}"),
    CandidateGenerator(
        "secret", r"(?<![\w-])(?=[\w-]*?(?:\d|\p{Upper}{16}))[\w-]{8,}+"
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

# Every generator match contains one of these, so texts without any need only this one search.
_PREFILTER_PATTERN = rf"[\d@]|{_OBFUSCATED_AT_PATTERN}|\p{{Upper}}{{16}}"

# Context keywords that indicate each kind of PII, and those that indicate non-PII identifiers.
PII_KEYWORDS = {
    "email": ("mail", "email", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "id": (
        "ssn",
        "social security",
        "passport",
        "tax id",
        "ausweis",
        "passeport",
        "dni",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "birthdate": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "passwort",
        "contraseña",
    ),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "serial",
        "tracking",
        "isbn",
        "sku",
        "model",
        "part",
        "page",
        "total",
    ),
    *("version", "build", "commit", "checksum", "released", "published", "updated"),
)

_CONTEXT_CHARS = 32
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"

# Access key prefixes of widely used services.
_KEY_PREFIX_PATTERN = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|xox[bpa]-|sk[-_])"
_UNIT_PATTERN = r"^ ?(?:[%$€£]|(?:kg|km|ms|bytes|units|usd|eur)\b)"


def find_pii_candidates(text: Column) -> Column:
    """Return all PII candidates in `text` as structs (kind, start, end, certain, features).

    `kind` indexes `KINDS`, offsets are in code points, and `features` is an array of small counts.
    """
    patterns = F.lit([generator.pattern for generator in GENERATORS])

    def locate_matches(values: Column, gaps: Column, generator_idx: Column) -> Column:
        def extract_context(slice_fn, *parts: Column) -> Column:
            return F.lower(slice_fn(F.concat_ws("", *parts), F.lit(_CONTEXT_CHARS)))

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            let(
                offset_deltas,
                lambda deltas: prefix_scan(deltas, lambda left, right: left + right),
            ),
            lambda end, i: F.struct(
                generator_idx.alias("source"),
                values[i].alias("value"),
                end.alias("end"),
                extract_context(F.right, F.get(values, i - 1), gaps[i]).alias("before"),
                extract_context(F.left, gaps[i + 1], F.get(values, i + 1)).alias(
                    "after"
                ),
            ),
        )

    def build_matches(values: Column, generator_idx: Column) -> Column:
        located = let(
            F.split(text, patterns[generator_idx]),
            lambda gaps: locate_matches(values, gaps, generator_idx),
        )
        return F.when(F.size(values) > 0, located).otherwise(F.array())

    matches = [
        F.regexp_extract_all(text, F.lit(generator.pattern), 0)
        for generator in GENERATORS
    ]
    candidates = F.transform(
        F.flatten(F.transform(F.array(*matches), build_matches)), _build_candidate
    )
    return F.when(text.rlike(_PREFILTER_PATTERN), candidates).otherwise(F.array())


def _build_candidate(match: Column) -> Column:
    kind = F.lit([KINDS.index(generator.kind) for generator in GENERATORS])[
        match["source"]
    ]
    return F.struct(
        kind.alias("kind"),
        (match["end"] - F.length(match["value"])).alias("start"),
        match["end"].alias("end"),
        _is_certain(match["source"], match["value"]).alias("certain"),
        _features(match, kind).alias("features"),
    )


def _is_certain(generator_idx: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, r"\D+", "")
    checks = {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        "card": F.length(digits).between(14, 19) & _passes_luhn(digits),
        "phone": F.length(digits).between(10, 15),
    }
    strict_kinds = [
        (i, generator.kind)
        for i, generator in enumerate(GENERATORS)
        if generator.strict
    ]
    return F.coalesce(
        *(F.when(generator_idx == i, checks[kind]) for i, kind in strict_kinds),
        F.lit(False),
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    weighted = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    total = F.aggregate(
        weighted, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
    )
    return total % 10 == 0


def _features(match: Column, kind: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})")

    keyword_checks = [
        F.when(kind == i, is_preceded_by(PII_KEYWORDS[name]))
        for i, name in enumerate(KINDS)
    ]
    format_features = [
        match["source"],
        F.length(value),
        *map(
            count_matches,
            (r"\d", r"\p{Upper}", r"\p{Lower}", r"\d+", " ", "-", r"\.", ":", r"\("),
        ),
        F.length(F.regexp_extract(value, r"\d+", 0)),
        F.length(F.regexp_extract(F.reverse(value), r"\d+", 0)),
        value.startswith("0"),
        value.rlike(_KEY_PREFIX_PATTERN),
    ]
    context_features = [
        F.coalesce(*keyword_checks),
        is_preceded_by(NON_PII_KEYWORDS),
        before.rlike(r"""[:=]\s*["']?\z"""),
        before.rlike(r"\w[./:-]?\z|\d \z"),
        after.rlike(r"^(?:[./:-]?\w| \d)"),
        after.rlike(_UNIT_PATTERN),
    ]
    return F.array(
        *(feature.cast("int") for feature in (*format_features, *context_features))
    )
