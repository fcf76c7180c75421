"""PII detection: identifiers are matched by regex and checksum, and people by title or given name."""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from tilth.llm.arrays import map_texts
from tilth.llm.names import GENDER_OF_NAME, GENDER_OF_TITLE


class Mention(NamedTuple):
    """An entity mention with its character span [``start``, ``end``), ``kind`` and normalised ``value``."""

    start: int
    end: int
    kind: str
    value: str


@dataclass(frozen=True)
class Identifier:
    """A detector for one identifier type. ``hint`` is a cheap prefilter regex applied before ``pattern``.

    ``value`` returns the normalised form of a match, or None if the match fails validation.
    """

    kind: str
    hint: str
    pattern: str
    value: Callable[[str], str | None]

    def find(self, text: str) -> Iterator[Mention]:
        """Yield the valid mentions of this identifier type in ``text``."""
        for match in regex.finditer(self.pattern, text):
            if value := self.value(match[0]):
                yield Mention(*match.span(), self.kind, value)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum remainder, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _normalise_card(text: str) -> str | None:
    digits = regex.sub(r"[ -]", "", text)
    return (
        digits
        if regex.match(r"4|5[1-5]|2[2-7]|3[04-8]|6[0245]", digits)
        and not luhn_remainder(digits)
        else None
    )


def _normalise_iban(text: str) -> str | None:
    iban = text.replace(" ", "")
    return iban if iban_remainder(iban) == 1 else None


def _normalise_phone(text: str) -> str | None:
    """Return the last nine digits, so numbers match with or without a country code or trunk prefix."""
    digits = regex.sub(r"[^0-9]", "", text)
    return digits[-9:] if 8 <= len(digits) <= 15 else None


def _normalise_ip_address(text: str) -> str | None:
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    return (
        None
        if str(address) in ("0.0.0.0", "127.0.0.1", "255.255.255.255")
        else str(address)
    )


SECRET_NAME = "(?i:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)"
SECRET_PREFIX = "(?:AKIA|gh[pousr]_|sk-|xox[abp]-)"
IDENTIFIERS = (
    Identifier(
        "email",
        "@",
        r"(?<![\w.+%-])[.+%-]*+\K[\w.+%-]++@(?:[\w-]++\.)+\p{L}{2,}",
        str.lower,
    ),
    Identifier(
        "secret",
        rf"""{SECRET_NAME}["']? *[=:]|{SECRET_PREFIX}\w{{16}}|[0-9a-fA-F]{{32}}""",
        rf"""{SECRET_NAME}["']? *[=:] *(?:["']\K[^\s"']{{8,}}+(?=["'])|\K(?=[\w+/-]*?[0-9])[\w+/-]{{12,}})"""
        rf"""|\b{SECRET_PREFIX}\K\w{{16,}}|["']\K[0-9a-fA-F]{{32,}}+(?=["'])""",
        str,
    ),
    Identifier(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _normalise_iban,
    ),
    Identifier(
        "card",
        r"\d{4}[ -]?\d{4}",
        r"(?<![\w+]|[0-9][.,-])(?:[0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))\b",
        _normalise_card,
    ),
    Identifier(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        str,
    ),
    Identifier(
        "phone",
        r"\+\d|\d{3}[ .-]\d{4}",
        r"(?<![\w+])(?:(?:\+[0-9]{1,3} ?)?\([0-9]{3}\)[^\w\n]{0,4}[0-9]{3}[ .-][0-9]{4}"
        r"|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"
        r"|\+1[ .-]?[0-9]{3}[ .-]?[0-9]{3}[ .-]?[0-9]{4}|\+[0-9](?:[ .-]?\(?[0-9]\)?){7,12})\b",
        _normalise_phone,
    ),
    Identifier(
        "ipv4",
        r"\d\.\d+\.\d+\.\d",
        r"(?<!\w|[0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])",
        _normalise_ip_address,
    ),
    Identifier(
        "ipv6",
        r"(?i)[\da-f]{4}:[\da-f]*:",
        r"(?i)(?<![\w:])[0-9a-f]{4}(?::[0-9a-f]{0,4}){2,7}(?<!:)(?![\w:])",
        _normalise_ip_address,
    ),
)
NAME = r"\p{Lu}(?:\p{Ll}+|['’](?=\p{Lu}))(?:-?\p{Lu}\p{Ll}+)?\b"
TITLE_PATTERN = "|".join(GENDER_OF_TITLE)
GIVEN_NAME_PATTERN = "|".join(map(str.title, GENDER_OF_NAME))
PERSON_HINT = rf"(?:(?:{TITLE_PATTERN})\.?|{GIVEN_NAME_PATTERN}) \p{{Lu}}"
PERSON_PATTERN = (
    rf"\b(?:(?<title>{TITLE_PATTERN})\.? ){{1,3}}+(?<part>{NAME})(?: (?<part>{NAME}))?"
    rf"|\b(?:(?<part>{GIVEN_NAME_PATTERN}) ){{1,2}}(?<part>{NAME})"
)


def mentions(text: Column | str) -> Column:
    """Return each text's ``Mention``s in order (empty for null). Overlaps resolve to the earliest, then the longest."""
    return map_texts(
        text,
        lambda: find_mentions,
        "array<struct<start: long, end: long, kind: string, value: string>>",
    )


def find_mentions(texts: pa.Array) -> pa.Array:
    """Compute ``mentions`` for an Arrow array. Prefilters run in Arrow, so only candidate texts are scanned in Python."""
    detectors = [
        *((identifier.hint, identifier.find) for identifier in IDENTIFIERS),
        (PERSON_HINT, _find_person_mentions),
    ]
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(
            texts, "|".join(f"(?:{hint})" for hint, _ in detectors)
        )
    )
    candidates = texts.take(candidate_indices)
    row_indices = candidate_indices.to_pylist()
    mentions_by_row = [[] for _ in range(len(texts))]
    for hint, find in detectors:
        for i in pc.indices_nonzero(
            pc.match_substring_regex(candidates, hint)
        ).to_pylist():
            mentions_by_row[row_indices[i]] += find(candidates[i].as_py())
    for row in row_indices:
        mentions_by_row[row] = _remove_overlaps(mentions_by_row[row])
    fields = {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "value": pa.string(),
    }
    return pa.array(mentions_by_row, pa.list_(pa.struct(fields)))


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Find names that start with a title or known given name, and yield every occurrence of their parts."""
    kind_by_name = {}
    for match in regex.finditer(PERSON_PATTERN, text):
        title_gender = next(
            (GENDER_OF_TITLE[title] for title in match.captures("title")), "unknown"
        )
        *given_names, family_name = match.captures("part")
        for name in given_names or [family_name] * (
            family_name.lower() in GENDER_OF_NAME
        ):
            kind_by_name.setdefault(
                name, f"given_{GENDER_OF_NAME.get(name.lower(), title_gender)}"
            )
        kind_by_name.setdefault(family_name, "family")
    kind_by_name |= {name.upper(): kind for name, kind in kind_by_name.items()}
    for word in (
        regex.finditer(rf"\b(?:{NAME}|\p{{Lu}}{{2,}}\b)", text) if kind_by_name else ()
    ):
        if word[0] in kind_by_name:
            yield Mention(*word.span(), kind_by_name[word[0]], word[0].lower())


def _remove_overlaps(candidates: list[Mention]) -> list[Mention]:
    non_overlapping = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not non_overlapping or mention.start >= non_overlapping[-1].end:
            non_overlapping.append(mention)
    return non_overlapping
