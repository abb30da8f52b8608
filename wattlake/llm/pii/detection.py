"""Detect PII mentions in text and resolve each one to a canonical entity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.pii.scripts import (
    FAMILY,
    FEMALE,
    FEMALE_FAMILY,
    FEMALE_FAMILY_ENDING,
    MALE,
    TITLES,
    given_names,
)

# Entity kinds that are compared with separators removed.
NUMERIC_ENTITY_KINDS = ["card", "iban", "phone", "ssn"]


@dataclass(frozen=True)
class EntityPattern:
    """Regexes for one format of an entity ``kind``: a ``context`` prefix to preserve and the ``value`` to replace."""

    kind: str
    context: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_CAPITALISED = r"\p{Lu}\p{L}{1,30}+(?:[-']\p{Lu}\p{L}{1,30}+)?"
_KNOWN_GIVEN_NAMES = "|".join(
    f"{name.title()}|{name.upper()}" for name in given_names(FEMALE) + given_names(MALE)
)

# Order matters: if several patterns match at the same position, the first takes precedence.
PATTERNS = [
    EntityPattern(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,}+",
    ),
    EntityPattern(
        "secret",
        r"""(?i:api[_-]?key|secret|token|password)["']? ?[=:] ?["']?""",
        r"(?=[\w/+-]*\d)[\w/+-]{8,}+",
    ),
    EntityPattern("secret", r"AKIA|gh[pousr]_|sk-", r"[A-Za-z\d]{16,}+"),
    EntityPattern("secret", "", r"(?=\d*+[A-Fa-f])(?=[A-Fa-f]*+\d)\p{XDigit}{32,}+"),
    EntityPattern(
        "iban", "", r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
    ),
    EntityPattern("ip", "", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern(
        "card", "", r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    EntityPattern(
        "phone", r"(?:\+\d{1,3}[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern("phone", r"\+(?:\d{1,3}[ .-]|[17]|\d\d)", r"\d(?:[ .-]?\d){6,11}"),
    EntityPattern(
        "name",
        rf"(?:(?:{'|'.join(TITLES.values())}) ){{1,3}}",
        rf"{_CAPITALISED}(?: {_CAPITALISED})?",
    ),
    EntityPattern(
        "name",
        "",
        rf"(?=\p{{Lu}})(?:{_KNOWN_GIVEN_NAMES})(?: (?:{_KNOWN_GIVEN_NAMES}))?(?: {_CAPITALISED})?",
    ),
]


def build_mention_regex(family_names: Column | None = None) -> Column:
    """Build a regex column matching any PII mention, plus standalone occurrences of the ``family_names`` entries."""
    base_regex = "|".join(
        f"(?:{pattern.context})(?:{pattern.value})" for pattern in PATTERNS
    )
    alternatives = (
        F.lit(base_regex)
        if family_names is None
        else F.concat_ws("|", F.lit(base_regex), family_names)
    )
    return F.concat(
        F.lit(r"(?<![\p{L}\p{N}])(?:"), alternatives, F.lit(r")(?![\p{L}\p{N}])")
    )


def with_mentions(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``mentions``, in order, and the ``family_names`` extracted from them.

    If a text refers to a person by full name or with a title, every occurrence of that family name in it is a mention.
    """

    def extract_family_name(mention: Column) -> Column:
        return F.regexp_extract(mention, rf"^[\p{{L}}.' -]* ({_CAPITALISED})$", 1)

    family_names = F.array_remove(
        F.array_distinct(F.transform("plain", extract_family_name)), ""
    )
    second_pass = F.regexp_extract_all(
        "text", build_mention_regex(F.col("family_names")), 0
    )
    return (
        texts.withColumn(
            "plain", F.regexp_extract_all("text", build_mention_regex(), 0)
        )
        .withColumn("family_names", family_names)
        .withColumn(
            "mentions",
            F.when(F.size("family_names") > 0, second_pass).otherwise(F.col("plain")),
        )
        .drop("text", "plain")
    )


def with_entities(mentions: DataFrame) -> DataFrame:
    """Extract the ``context`` of each ``mention`` and explode its value into one row per ``part``.

    Names have one part per word; other values are a single part. Each part has its original ``surface`` form, plus the
    ``kind`` and normalised ``entity`` that identify it across mentions. ``role`` classifies each word of a name.
    """
    mention = F.col("mention")
    kind = F.col("kind")
    surface = F.col("surface")

    def parse_mention(pattern: EntityPattern) -> Column:
        regex = f"^({pattern.context})(?:{pattern.value})$"
        return F.when(
            mention.rlike(regex),
            F.array(F.lit(pattern.kind), F.regexp_extract(mention, regex, 1)),
        )

    value = F.substr(mention, F.length("context") + 1)
    parts = F.when(kind == "name", F.split(value, " ")).otherwise(F.array(value))
    entity = (
        F.when(kind.isin(NUMERIC_ENTITY_KINDS), F.regexp_replace(surface, r"\W", ""))
        .when(kind.isin("name", "email"), F.lower(surface))
        .otherwise(surface)
    )
    return (
        mentions.withColumn(
            "parsed", F.coalesce(*map(parse_mention, PATTERNS), F.lit(["name", ""]))
        )
        .withColumns({"kind": F.col("parsed")[0], "context": F.col("parsed")[1]})
        .withColumn("parts", parts)
        .select("*", F.posexplode_outer("parts").alias("part", "surface"))
        .withColumn("entity", entity)
        .withColumn("role", F.when(kind == "name", _infer_name_role()))
        .drop("mention", "parsed", "parts")
    )


def _infer_name_role() -> Column:
    entity = F.col("entity")
    context = F.col("context")
    is_not_last = F.col("part") + 1 < F.size("parts")
    by_name = [
        F.when(entity.isin(given_names(gender)), gender) for gender in (FEMALE, MALE)
    ]
    by_title = [
        F.when(is_not_last & context.rlike(f"(?:{TITLES[gender]}) "), gender)
        for gender in (FEMALE, MALE)
    ]
    return F.coalesce(
        *by_name,
        *by_title,
        F.when(entity.rlike(FEMALE_FAMILY_ENDING), FEMALE_FAMILY).otherwise(FAMILY),
    )
