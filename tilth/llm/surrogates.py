"""Generate realistic surrogates for personal data deterministically from a secret key."""

import hmac
import ipaddress
import string
from random import Random

import regex

from tilth.llm.entities import iban_remainder, luhn_remainder
from tilth.llm.names import Script, detect_script

ATTEMPTS_PER_LENGTH = 4


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate in canonical form. Later attempts yield new values, longer where the format allows."""
    rng = _create_keyed_rng(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    match kind.split("_"):
        case ["given", gender]:
            script = detect_script(value[0])
            gender = (
                gender if gender in script.given else rng.choice(list(script.given))
            )
            synthetic_name = _generate_stem(rng, script, extra_length) + rng.choice(
                script.given_endings[gender]
            )
            return synthetic_name if extra_length else rng.choice(script.given[gender])
        case ["family"]:
            script = detect_script(value[0])
            suffix = next(
                (suffix for suffix in script.family_endings if value.endswith(suffix)),
                "",
            )
            return (
                regex.sub(
                    r"\w+",
                    lambda _: _generate_stem(rng, script, 2 + extra_length),
                    value,
                )
                + suffix
            )
        case ["email"]:
            # Seed the domain separately so addresses with the same domain share a surrogate domain.
            local_part, domain = value.rsplit("@", 1)
            domain_name, suffix = domain.rsplit(".", 1)
            domain_name = _randomise_characters(
                _create_keyed_rng(key, "domain", domain, 0), domain_name
            )
            return f"{_randomise_characters(rng, local_part + '0' * extra_length)}@{domain_name}.{suffix}"
        case ["card"]:
            payload = value[:2] + _randomise_characters(rng, value[2:-1])
            return payload + str(-luhn_remainder(payload + "0") % 10)
        case ["iban"]:
            account = _randomise_characters(rng, value[4:])
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02d}{account}"
        case ["ssn"]:
            return f"{rng.randint(1, 665):03d}-{rng.randint(1, 99):02d}-{rng.randint(1, 9999):04d}"
        case ["ipv4"]:
            ranges = [
                (
                    (1, 223)
                    if extra_length
                    else ((1, 9), (10, 99), (100, 223))[len(octet) - 1]
                )
                for octet in value.split(".")
            ]
            return ".".join(str(rng.randint(*bounds)) for bounds in ranges)
        case ["ipv6"]:
            return str(
                ipaddress.IPv6Address(
                    int(ipaddress.IPv6Address(value)) >> 112 << 112
                    | rng.getrandbits(112)
                )
            )
        case ["secret"] if not value.strip(string.hexdigits):
            return "".join(
                rng.choices(
                    string.digits + ("ABCDEF" if value.isupper() else "abcdef"),
                    k=len(value),
                )
            )
        case ["secret"]:
            return _randomise_characters(rng, value + "0" * extra_length)
        case _:
            return _randomise_characters(rng, value)


def format_surrogate(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the original mention's separators and dialling prefix, or its letter case."""
    if kind in ("card", "iban", "phone"):
        remaining = list(surrogate)
        return "".join(
            remaining.pop() if remaining and char.isalnum() else char
            for char in reversed(original)
        )[::-1]
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if kind.startswith(("given", "family")):
        return surrogate.title()
    return "".join(
        char.upper() if original[i : i + 1].isupper() else char
        for i, char in enumerate(surrogate)
    )


def _create_keyed_rng(key: bytes, kind: str, value: str, attempt: int) -> Random:
    return Random(hmac.digest(key, f"{kind}\n{attempt}\n{value}".encode(), "sha256"))


def _generate_stem(rng: Random, script: Script, n_syllables: int) -> str:
    return "".join(
        map(
            rng.choice,
            [script.consonants, script.vowels] * n_syllables + [script.consonants],
        )
    )


def _randomise_characters(rng: Random, text: str) -> str:
    """Randomise digits and letters, preserving each letter's script and case. Leave other characters unchanged."""
    chars = []
    for i, char in enumerate(text):
        if char.isdigit():
            char = rng.choice(string.digits)
        elif char.isalpha():
            script = detect_script(char)
            letter = rng.choice(script.vowels if i % 2 else script.consonants)
            char = letter.upper() if char.isupper() else letter
        chars.append(char)
    return "".join(chars)
