"""Column expressions that generate type-preserving surrogates and format them to match the original mention."""

from __future__ import annotations

import hashlib
import operator
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.llm.pii.detection import NUMERIC_ENTITY_KINDS
from wattlake.llm.pii.scripts import SCRIPTS

_LETTER_CLASSES = [
    letters
    for script in SCRIPTS.values()
    for letters in (script.vowels, script.consonants)
]
_CLASSES = [string.digits, *_LETTER_CLASSES, *map(str.upper, _LETTER_CLASSES)]
_HEX_CLASSES = [string.digits, "abcdef", "ABCDEF"]
_ATTEMPTS_WITH_REAL_NAMES = 2
_SHA256_BLOCK_BYTES = 64


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA256 (RFC 2104) of a string column."""
    block = (
        hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_BYTES else key
    ).ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def generate_surrogate(
    kind: Column, entity: Column, role: Column, seed: Column, attempt: int
) -> Column:
    """Generate a canonical-form surrogate from ``seed``. Names and e-mail addresses get longer on later attempts."""
    is_hex = entity.rlike(r"^\p{XDigit}+$")
    return (
        F.when(kind == "name", _generate_name(entity, role, seed, attempt))
        .when(kind == "email", _generate_email(entity, seed, attempt))
        .when(
            kind == "ip",
            F.concat_ws(
                ".", *(1 + _random_index(seed, F.lit(octet), 223) for octet in range(4))
            ),
        )
        .when(kind == "card", _generate_card_number(entity, seed))
        .when(kind == "iban", _generate_iban(entity, seed))
        .when(is_hex, _scramble(entity, seed, _HEX_CLASSES))
        .otherwise(_scramble(entity, seed, _CLASSES))
    )


def format_surrogate(kind: Column, surface: Column, surrogate: Column) -> Column:
    """Apply the separators and casing of a mention's ``surface`` form to the surrogate."""

    def substitute_char(char: Column, index: Column) -> Column:
        position = F.regexp_count(F.left(surface, index + 1), F.lit(r"\w"))
        return F.when(
            char.rlike(r"\w"), F.substr(surrogate, position, F.lit(1))
        ).otherwise(char)

    return (
        F.when(
            kind.isin(NUMERIC_ENTITY_KINDS),
            F.array_join(F.transform(F.split(surface, ""), substitute_char), ""),
        )
        .when(
            kind.isin("name", "email") & (surface == F.upper(surface)),
            F.upper(surrogate),
        )
        .when(
            kind.isin("name", "email") & surface.rlike(r"^\p{Lu}"), F.initcap(surrogate)
        )
        .otherwise(surrogate)
    )


def _random_index(seed: Column, position: Column, n_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(n_choices)).cast("int")


def _scramble(value: Column, seed: Column, char_classes: list[str]) -> Column:
    """Replace each character with a random one from the same class, leaving unclassified characters unchanged."""

    def scramble_char(char: Column, index: Column) -> Column:
        char_class = F.get(
            F.filter(F.lit(char_classes), lambda chars: chars.contains(char)), 0
        )
        return F.coalesce(
            F.substr(
                char_class,
                1 + _random_index(seed, index, F.length(char_class)),
                F.lit(1),
            ),
            char,
        )

    return F.array_join(F.transform(F.split(value, ""), scramble_char), "")


def _generate_name(entity: Column, role: Column, seed: Column, attempt: int) -> Column:
    """Pick a common name with the same script and role, falling back to random syllables on later attempts."""
    script = F.coalesce(
        *(F.when(entity.rlike(rf"\p{{Is{name}}}$"), name) for name in SCRIPTS),
        F.lit("Latin"),
    )
    styles = [
        (name, spec, kind) for name, spec in SCRIPTS.items() for kind in spec.names
    ]
    style_pos = F.array_position(
        F.lit([f"{name} {kind}" for name, _, kind in styles]),
        F.concat_ws(" ", script, role),
    )

    def get_by_style(values: list[str]) -> Column:
        return F.get(F.lit(values), style_pos.cast("int") - 1)

    if attempt < _ATTEMPTS_WITH_REAL_NAMES:
        names = F.split(
            get_by_style([spec.names[kind] for _, spec, kind in styles]), " "
        )
        return names[_random_index(seed, F.lit(0), F.size(names))]
    stem = get_by_style(
        [(spec.consonants[0] + spec.vowels[0]) * attempt for _, spec, _ in styles]
    )
    return F.concat(
        _scramble(stem, seed, _LETTER_CLASSES),
        get_by_style([spec.endings[kind] for _, spec, kind in styles]),
    )


def _generate_email(entity: Column, seed: Column, attempt: int) -> Column:
    """Generate an address with the same format and top-level domain. Unclassified letters become vowels."""
    tld = F.substring_index(entity, ".", -1)
    prefix = F.left(entity, F.length(entity) - F.length(tld))
    for name, script in SCRIPTS.items():
        prefix = F.regexp_replace(
            prefix,
            rf"[\p{{Is{name}}}&&[^{script.vowels}{script.consonants}]]",
            script.vowels[0],
        )
    prefix = F.regexp_replace(prefix, rf"[\p{{L}}\p{{N}}&&[^{''.join(_CLASSES)}]]", "a")
    padded = F.replace(prefix, F.lit("@"), F.lit("0" * (attempt // 4) + "@"))
    return F.concat(_scramble(padded, seed, _CLASSES), tld)


def _generate_card_number(entity: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number with the same length and first digit, which identifies the card network."""
    middle_digits = _scramble(
        F.substr(entity, F.lit(2), F.length(entity) - 2), seed, [string.digits]
    )
    payload = F.concat(F.left(entity, F.lit(1)), middle_digits)

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), luhn_term), F.lit(0), operator.add
    )
    return F.concat(payload, F.pmod(-checksum, F.lit(10)))


def _generate_iban(entity: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and format, and valid check digits."""
    country = F.left(entity, F.lit(2))
    account = _scramble(
        F.substr(entity, F.lit(5)), seed, [string.digits, string.ascii_uppercase]
    )
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""),
        F.lit(0),
        lambda acc, char: F.concat(acc, F.conv(char, 36, 10)).cast("int") % 97,
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)
