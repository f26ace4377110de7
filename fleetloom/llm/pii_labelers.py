"""PII candidate span extraction and the weak labelers that vote on each candidate."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

YES, NO, ABSTAIN = 1, -1, 0

# Gazetteers: common given names and surnames, and capitalised words that are not personal names.
GIVEN_NAMES = """
    Ahmed Alice Andrea Andrew Anna Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David
    Elizabeth Emily Emma Fatima François Hans Isabel James Jane Javier Jean Jennifer Jessica John
    José Joseph Juan Julia Karen Klaus Laura Linda Lucía Luis Maria María Marie Mary Michael
    Mohammed Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Stefan Susan
    Thomas Ursula William
""".split()
SURNAMES = """
    Anderson Becker Bernard Brown Chen Davis Doe Dubois Fernández Fischer Garcia García González
    Johnson Jones Khan Kim Kumar Lee López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel
    Rodríguez Rossi Schmidt Schneider Silva Singh Smith Taylor Wang Weber Williams Wilson
""".split()
NAME_STOPWORDS = frozenset("""
    An And As At By For From In Is It Of On That The This To With Das Der Die Und El La Las Le Les
    Los Airport Avenue Bank Church City College Company County Foundation General Hospital Hotel
    Inc Institute License Ltd Museum National New Park Public Road School Street United University
    Version
    """.split())

# Context words indicating that the following number or code is not PII.
_NON_PII_CUE_PATTERN = re.compile(
    r"(?i)\b(?:version|release|build|commit|checksum|sha\d*|md5|isbn|sku|serial|model|order|invoice"
    r"|ticket|tracking|part)\b(?: (?:number|no|id|is))*\W*$"
)
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)(\w+)(?: \1)+|\W*(\w)(?:\W|\2)*|.*(?:x{6}|changeme|placeholder).*"
)
_TITLES = r"Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra|Dear"
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(GIVEN_NAMES)})"
_CAPITALISED_WORD_PATTERN = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_DIGIT_PATTERN = re.compile("[0-9]")
_CONTEXT_CHARS = 40


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in _DIGIT_PATTERN.findall(value)]


def _passes_luhn(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_valid_octets(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_mod_97(value: str) -> bool:
    iban = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection settings for one kind of PII.

    Group 1 of ``pattern`` captures candidate spans in texts that match the ``needs`` prefilter.
    Labelers use its distinctive format (``form``), ``checksum``, known values (``listed``) and
    preceding context words (``cues``). A kind with a ``rule`` bypasses voting: a match is reported
    if and only if it passes the rule.
    """

    name: str
    pattern: str
    cues: str
    needs: str = "[0-9]"
    rule: Callable[[str], bool] | None = None
    form: str | None = None
    checksum: Callable[[str], bool] | None = None
    listed: str | None = None


_EMAIL_CUES = "e-?mail|mail|contact|write|reach"
_IP_CUES = "ip|ipv6|address|host|client|login"
_CARD_CUES = "card|visa|mastercard|amex|karte|carte|tarjeta"
_PHONE_CUES = "phone|tel|telephone|telefon|teléfono|téléphone|mobile|cell|call|fax"
_CARD_ISSUER_PREFIXES = "4|5[1-5]|2[2-7]|3[0478]|6011|65"

# A trailing uncaptured alternative consumes runs where no match can start, keeping scans linear.
KINDS = (
    PiiKind(
        "email",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        _EMAIL_CUES,
        needs="@",
        rule=bool,
        form=r".*\.[A-Za-z]{2,}",
        listed=r".*\.(?:com|org|net|edu|gov|de|fr|es|uk)$",
    ),
    PiiKind(
        "ip",
        r"([0-9]++(?:\.[0-9]++){3})|[0-9]+",
        _IP_CUES,
        rule=_has_valid_octets,
        form=r"[1-9]\d{1,2}(?:\.\d{1,3}){3}",
    ),
    PiiKind(
        "card",
        r"([0-9](?:[ -]?[0-9])+)",
        _CARD_CUES,
        rule=lambda value: 16 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(value),
        form=r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}",
        checksum=_passes_luhn,
        listed=_CARD_ISSUER_PREFIXES,
    ),
    PiiKind(
        "phone",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        _PHONE_CUES,
        rule=lambda value: 8 <= len(_extract_digits(value)) <= 15,
        form=r"\+\d{1,3}[ .-].*",
        listed=r"\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
    ),
    PiiKind(
        "other_phone",
        r"(?<![\w+.-])((?:\+1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}"
        r"|0[0-9]{1,4}(?:[ /.-][0-9]{2,8}){1,4})(?![\w-]|\.\d)",
        _PHONE_CUES,
        form=r"(?:\+1.)?(?:\([2-9]\d\d\) ?|[2-9]\d\d-)\d{3}-\d{4}",
    ),
    PiiKind(
        "other_card",
        r"(?<![\w+.-])([0-9]{15,16}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![\w-])",
        _CARD_CUES,
        checksum=lambda value: _passes_luhn(value)
        and (len(value) == 16 or value[0] == "3"),
    ),
    PiiKind(
        "national_id",
        r"(?<![\w.-])([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![\w-])",
        "ssn|social security|tax id|passport",
        form=r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    ),
    PiiKind(
        "bank_account",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
        "iban|account|konto|compte|cuenta",
        checksum=_passes_mod_97,
        listed="AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT",
    ),
    PiiKind(
        "ipv6",
        r"(?i)(?<![\w:])([0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7})(?![\w:])",
        _IP_CUES,
        form=r"[23f]\w{3}(?:(?::\w+){7}|.*::.*)",
    ),
    PiiKind(
        "birth_date",
        r"\b([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    PiiKind(
        "address",
        rf"\b([0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}})\b",
        "address|lives? at|resides at|ship to",
        listed=r".* (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Terrace)\b",
    ),
    PiiKind(
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{8})(?=[\w+/-]*[0-9])(?=[\w+/-]*[A-Za-z])([\w+/-]++)",
        r"(?:password|passwd|pwd|secret|token|key)(?=\W{0,2}[:=]\W{0,3}$)|bearer(?= $)",
        form=r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pos]_\w{36}",
        listed="AKIA|ASIA|AIza|gh[pos]_|xox[bp]-|sk_live_",
    ),
    PiiKind(
        "spelled_email",
        r"(?i)(?<![\w.])([\w.]++ ?[\[(]at[\])] ?[\w-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)+)",
        _EMAIL_CUES,
        needs=r"[\[(](?:at|AT)[\])]",
        form=r".*\W[A-Za-z]{2,6}",
    ),
    PiiKind(
        "name",
        rf"({_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}})\b",
        rf"(?:{_TITLES}|name is|name:|signed|regards,|sincerely,)(?=\.?\s*$)",
        needs="",
        listed=rf"{_GIVEN_NAME_PATTERN} |.* (?:{'|'.join(SURNAMES)})$",
    ),
)
RULE_BASED_KINDS = tuple(kind.name for kind in KINDS if kind.rule)

# Capitalised words, such as titles, that precede a name but are not part of it.
_NAME_PREFIX_PATTERN = re.compile(
    rf"(?:(?:{_TITLES}) )+|(?!{_GIVEN_NAME_PATTERN} )\w+ (?={_GIVEN_NAME_PATTERN} )"
)


class Candidate(NamedTuple):
    """A candidate PII span with its matched text (``value``) and left context (``before``)."""

    kind: PiiKind
    start: int
    end: int
    value: str
    before: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield candidates by kind and start, skipping non-rule spans that overlap rule-based ones."""
    prefilter_matches = {
        pattern: re.search(pattern, text) for pattern in {kind.needs for kind in KINDS}
    }
    rule_mask = bytearray(len(text))
    for kind in KINDS:
        for match in (
            re.finditer(kind.pattern, text) if prefilter_matches[kind.needs] else ()
        ):
            start, end = match.span(1)
            if start < 0 or not (
                kind.rule(match[1]) if kind.rule else 1 not in rule_mask[start:end]
            ):
                continue
            if kind.rule:
                rule_mask[start:end] = b"\1" * (end - start)
            elif kind.name == "name" and (
                prefix := _NAME_PREFIX_PATTERN.match(match[1])
            ):
                start += prefix.end()
            left_context = text[max(0, start - _CONTEXT_CHARS) : start]
            yield Candidate(kind, start, end, text[start:end], left_context)


def _label_by_format(span: Candidate) -> int:
    return (
        YES if span.kind.form and re.fullmatch(span.kind.form, span.value) else ABSTAIN
    )


def _label_by_checksum(span: Candidate) -> int:
    if not span.kind.checksum:
        return ABSTAIN
    return YES if span.kind.checksum(span.value) else NO


def _label_by_placeholder(span: Candidate) -> int:
    return NO if _PLACEHOLDER_PATTERN.fullmatch(span.value) else ABSTAIN


def _label_by_known_value(span: Candidate) -> int:
    return (
        YES if span.kind.listed and re.match(span.kind.listed, span.value) else ABSTAIN
    )


def _label_by_common_word(span: Candidate) -> int:
    has_stopword = span.kind.name == "name" and not NAME_STOPWORDS.isdisjoint(
        span.value.split()
    )
    return NO if has_stopword else ABSTAIN


def _label_by_cue(span: Candidate) -> int:
    cue_pattern = rf"(?i)(?<![^\W_])(?:{span.kind.cues})(?!\w)\D*$"
    return YES if re.search(cue_pattern, span.before) else ABSTAIN


def _label_by_non_pii_cue(span: Candidate) -> int:
    return NO if _NON_PII_CUE_PATTERN.search(span.before) else ABSTAIN


LABELERS: dict[str, Callable[[Candidate], int]] = {
    "regex_form": _label_by_format,
    "regex_checksum": _label_by_checksum,
    "regex_filler": _label_by_placeholder,
    "gazetteer_listed": _label_by_known_value,
    "gazetteer_common_word": _label_by_common_word,
    "context_cue": _label_by_cue,
    "context_impersonal": _label_by_non_pii_cue,
}
