"""Synthetic training data for the default span model. All names, numbers and credentials are randomly generated."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from feedwright.llm import pii_words
from feedwright.llm.pii_patterns import Span, iban_remainder, passes_luhn_check

# Template syntax: # is a digit, % a digit from 2 to 9, ^ an uppercase letter, {...} a field filled by _ExampleGenerator.
# Each entry holds an entity kind, its value templates, and the context prefixes that may precede a value.
_ENTITY_TEMPLATES = (
    (
        "email",
        "{word}@{word}.com|{word}.##@{word}#.{word}.org|{word}_{word}@{word}.co.uk|{word}.{word}@{word}.net"
        "|{word} [at] {word} [dot] com|{word}(at){word}.de|{word}.{word} (at) {word} (dot) org|{word}[at]{word}.com"
        "|{word} at {word} dot com|{word}.{word} [at] {word}.org|{word}[at]{word}[dot]net|{word} AT {word} DOT com",
        "|||contact |write to |Email: |me at |or ",
    ),
    (
        "ip",
        "{ipv4}|{ipv4}|{ipv6}|{ipv6}|2001:{hex}::{hex}|fe80::{hex}:{hex}|fe80::{hex}:{hex}:{hex}:{hex}"
        "|2001:{hex}:{hex}::{hex}:{hex}:{hex}|2001:{hex}:{hex}::{hex}",
        "|||from |host |IP: |address |addr=",
    ),
    ("card", "{card}|{card}|{grouped_card}", "|||card |paid with |number is "),
    (
        "phone",
        "+1 (###) ###-####|(%##) ###-####|%##-###-####|%##.###.####|+44 ## #### ####|+49 ### #######|1-%##-###-####"
        "|+33 # ## ## ## ##|+1-%##-###-####|+%##########|(%##)###-####|(0#) #### ####",
        "||||call |phone: |Tel. |mobile |me at |on |number is ",
    ),
    (
        "phone",
        "0## #### ####|0#### ######|0# ## ## ## ##|%## ### ####|%##-####|0##########|%#########"
        "|0## #######|0###/######",
        "call |Phone: |tel: |Tel. |mobile |call me on |call us at |phone number is |Fax: |ring |cell: |telephone ",
    ),
    ("ssn", "###-##-####", "||SSN |ssn: |social security number |number is "),
    (
        "ssn",
        "### ## ####|#########",
        "SSN |SSN: |ssn=|SSN is |Social Security number: |social security number is ",
    ),
    ("iban", "{iban}|{grouped_iban}", "||IBAN |IBAN: |account |to "),
    (
        "secret",
        "{hex40}|{hex40}|{hex32}|{base62}|{base62}|{letters}|{word}{word}{word}{word}{word}{word}|{word}###|{base62}=="
        "|{base62}.{base62}.{base62}|{code}/{code}/{base62}|{code}-{base62}|{code}_{base62}|{Word}#{word}##!|{uuid}"
        "|{code}|{code}@{code}|{code}&#|{Word}####|{Word}###$|{capitals}|{base64}|{base64}|{base64}=|^@{code}!",
        'token = "|token = "|api_key="|secret: |password: |Password is |Bearer |key = \'|SECRET_KEY=|"token": "'
        "|DB_PASSWORD=|apikey=|API key is |pwd=|password |token: |Password: |access token is |password to |Key: ",
    ),
    (
        "secret",
        "{word}|{word}{word}|{Word}{word}|{word}-{word}-{word}|{word}_{word}|{Word}{Word}",
        'secret: |password: |Password: |password="|password = \'|passwd=|PASSWORD=|"password": "|passphrase: '
        "|my password is |The password is ",
    ),
    ("secret", "####|######", "PIN: |PIN is |pin=|passcode: |PIN |password: "),
    (
        "document",
        "^#######|^########|#########|^^#######",
        "passport |passport number |Passport No. |licence number ",
    ),
    (
        "secret",
        "sk_live_{base62}|ghp_{base62}|sk-{base62}|xoxb-###########-{base62}|eyJ{base62}.{base62}.{base62}|{capitals}",
        "|||use |key |with |token: |key=|Bearer ",
    ),
    (
        "person",
        "{Word}|{Word}|{Word}|{surname}|{Word} {surname}|{given} {surname}|{Word} ^. {Word}|^. {Word}",
        "Mr. |Mrs. |Ms. |Dr. |Prof. |Mr |Mrs |Ms |Dr |Miss |Professor |Herr |Frau |Dear Mr |Dear Ms. |Mme |Sir "
        "|{title} |{title} |{title} |Mr. and Mrs. |Mr and Mrs ",
    ),
    (
        "person",
        "{Word} {surname}|{Word} {Word}|{given} {surname}|{given}|{Word}|{Word} ^. {Word}",
        "my name is |My name is |Name: |Dear |Dear |Hi |Hello |Regards,\n|Sincerely,\n|regards, |Thanks,\n|Patient: "
        '|Author: |Attn: |"name": "|Customer: |Full name: ',
    ),
    (
        "person",
        "{given} {Word}|{given} {Word}|{given} {surname}|{given} ^. {Word}|{given} {given} {Word}|{given} {given}",
        "|||||by |with |I am |From: |contact |and |to |Contact |{Word} ",
    ),
    (
        "person",
        "{Word} {Word}|{Word} {surname}",
        "signed by |Signed by |patient |Patient |employee |From: |I am ",
    ),
    (
        "person",
        "{WORD}, {WORD}|{WORD} {WORD}|{Word}, {given}",
        "Patient: |Name: |NAME: |Applicant: |Employee: ",
    ),
    ("person", "{small_given} {word}", "my name is |My name is |name: "),
    (
        "address",
        "{Word}straße ##|{Word}gasse #|## rue {Word}|# rue de la {Word}|Calle {Word} ##|PO Box {number}|P.O. Box ###",
        "||at |in der |au |en |Address: |to ",
    ),
    (
        "address",
        "{number} {Word} {street}|{number} {Word} {street}|{number} {Word} {Word} {street}|{number}^ {Word} {street}"
        "|{number} ^. {Word} {street}|{number} {Word} ##th {street}|{number} #th {street}|{number} {given} {street}",
        "||at |lives at |Address: |to |is ",
    ),
    (
        "birthdate",
        "{date}",
        "born |born on |DOB: |date of birth: |birthday |Date of birth: |DOB |birthday is |Born: ",
    ),
    ("birthdate", "{date}", "D.O.B. |was born on |geboren am |Birthdate: "),
)
# Numbers, codes, names and phrases that resemble PII but do not identify anyone.
_HARD_NEGATIVE_TEMPLATES = (
    "{bad_card}|{bad_card}|{bad_card}|{bad_grouped_card}|{bad_ipv4}|{bad_ipv4}|{date}|on {date}|since {date}|19##|20##"
    "|{number}|{number} {word}|{number} {Word}|{number} {Word} {Word}|#.#|version #|Version #.#|v#.##.#|CC BY-NC #.#"
    "|$##.##|##%|#,###,###|##:##|##:##:##|19##-20##|order ########|ISBN 978-#-##-######-#|ref ####-####|commit {hex40}"
    "|checksum {hex32}|{word}#|{word}##|{word}####|{Word}###|^#|^^-###|@{word}|{word} @ {word}|### ###|## ## ##"
    "|#####|######|#########|##########|############|+##|+# ###|page ##|{word}_##|{word}#{word}|(at {word})"
    "|{Word} {Word}|the {Word} {Word} {Word}|{Word} {Word} {institution}|{given} {institution}|Dear {institution}"
    "|Dear {Word} {institution}|the {Word} {street}|{given} {word}|{word}{word}{word}{word}{word}{word}|{Word}{Word}"
    "|the key {word} {word}|a secret {word}|your password {word}|the token is {word}|the key is to {word}|key. {Word}"
    "|the name of the {Word}|{cue} {word}|{cue}. {Word} {word}|{cue}, {word}|{cue} {common} {word}|call {word}"
    "|id={uuid}|20##-0#-1#T##:##:##.###Z|20##-0#-2# ##:##:##,### INFO [{word}-#]|GET /{word}/v#/{number} HTTP/1.1"
    "|pid=#####|{number},#.####,{number},-##.##,####|#.### ##.## {number} ###|{word}={number} {word}=#.##ms"
    "|{word}.{word}({word})|token = {word}.{word}()|key={word}"
    "|Hi {institution}|Hello {institution}|password is {common} {word}|the password is {state}|License {number}"
    "|{word} = {word}_{word}|{word}: {word}|https://{word}.com/{word}/{code}"
)
_WORD_LISTS = {
    "given": pii_words.GIVEN_NAMES.split(),
    "small_given": pii_words.GIVEN_NAMES.lower().split(),
    "title": pii_words.CONTEXT_KEYWORDS["title"].title().split(),
    "state": "required invalid incorrect wrong expired missing empty stored used too weak set".split(),
    "street": pii_words.STREET_TYPES.split(),
    "institution": pii_words.INSTITUTIONS.split(),
    "particle": [*pii_words.NAME_PARTICLES.split(), "de"],
    "common": pii_words.COMMON_WORDS.split(),
    "cue": [
        word
        for category, words in pii_words.CONTEXT_KEYWORDS.items()
        for word in words.split()
        if category != "title"
    ],
}
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": string.digits[2:],
    "^": string.ascii_uppercase,
}
_SYLLABLES = [
    consonant + vowel for consonant in "bcdfghklmnprstvz" for vowel in "aeiou"
]
_WORD_SUFFIXES = (
    "",
    "",
    "",
    "",
    "",
    ".",
    ".",
    ",",
    ",",
    ";",
    ")",
    "!!",
    "***",
    "###",
    "%%%",
    "$$$",
    "&&&",
    " |",
    "?",
    ":",
)


def generate_synthetic_examples(
    n_examples: int = 7_000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Generate ``(text, spans)`` pairs: plain prose, or entities and hard negatives surrounded by filler words."""
    generator = _ExampleGenerator(random.Random(seed))
    return (generator.example() for _ in range(n_examples))


class _ExampleGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._draw = rng

    def example(self) -> tuple[str, list[Span]]:
        rng, text, spans = self._draw, "", []
        if rng.random() < 0.15:
            return self._prose(), spans
        for _ in range(rng.choice((1, 1, 1, 2))):
            text = text + self._filler()
            suffixes = _WORD_SUFFIXES
            if rng.random() < 0.5:
                text += self._fill(self._one_of(_HARD_NEGATIVE_TEMPLATES))
            else:
                kind, value_templates, prefixes = rng.choice(_ENTITY_TEMPLATES)
                value = self._fill(self._one_of(value_templates))
                text = text + self._fill(self._one_of(prefixes))
                spans.append(Span(kind, len(text), len(text) + len(value)))
                text += value + (text[-1] if text.endswith(('"', "'")) else "")
                name_suffixes = (
                    ".",
                    ",",
                    ",",
                    "\n",
                    "'s",
                    "!",
                    f" {self['word']}",
                    f" {self['common']}",
                )
                suffixes = {"person": name_suffixes, "secret": _WORD_SUFFIXES[:11]}.get(
                    kind, _WORD_SUFFIXES
                )
            text += rng.choice(suffixes) + rng.choice("    \n")
        return (text + self._filler()).rstrip(" "), spans

    def __getitem__(self, field: str) -> str:
        """Generate a random value for a template field."""
        rng = self._draw
        if field in _WORD_LISTS:
            return rng.choice(_WORD_LISTS[field])
        match field:
            case "word":
                return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            case "Word":
                return self["word"].title()
            case "WORD":
                return self["word"].upper()
            case "capitals":
                return "".join(rng.choices(string.ascii_uppercase + "234567", k=20))
            case "base64":
                return (
                    "".join(
                        self["code"] + rng.choice("+/")
                        for _ in range(rng.randint(1, 6))
                    )
                    + self["base62"]
                )
            case "number":
                return str(rng.randint(1, 10 ** rng.randint(1, 4)))
            case "surname":
                return self._fill(
                    self._one_of(
                        "{Word}|{Word}-{Word}|O'{Word}|Mc{Word}|{particle} {Word}"
                    )
                )
            case "date":
                year = rng.randint(1930, 2025)
                month = rng.randint(1, 12)
                day = rng.randint(1, 28)
                month_name = pii_words.MONTHS.split()[month - 1]
                padded_dates = f"{year}-{month:02}-{day:02}|{day:02}/{month:02}/{year}|{day:02}.{month:02}.{year}"
                long_dates = f"{day} {month_name} {year}|{month_name} {day}, {year}|{day}th {month_name} {year}|{month_name} {day}th, {year}"
                return self._one_of(f"{padded_dates}|{month}/{day}/{year}|{long_dates}")
            case "ipv4" | "bad_ipv4":
                octets = [rng.randrange(256) for _ in range(4)]
                octets[rng.randrange(4)] += rng.randint(256, 700) * (
                    field == "bad_ipv4"
                )
                return ".".join(map(str, octets))
            case "ipv6":
                return ":".join(self["hex"] for _ in range(8))
            case "uuid":
                return self._fill("{hex8}-{hex4}-{hex4}-{hex4}-{hex4}{hex8}")
            case "hex" | "hex4" | "hex8" | "hex32" | "hex40":
                return "".join(
                    rng.choices(
                        "0123456789abcdef", k=int(field[3:] or rng.choice("13444"))
                    )
                )
            case "base62" | "code" | "letters":
                length = rng.randint(6, 14) if field == "code" else rng.randint(20, 44)
                return "".join(
                    rng.choices(
                        string.ascii_letters + string.digits * (field != "letters"),
                        k=length,
                    )
                )
            case "card" | "bad_card":
                digits = self._fill("#" * rng.choice((15, 16, 16, 16)))
                return (
                    digits
                    if passes_luhn_check(digits) == (field == "card")
                    else self[field]
                )
            case "iban":
                country = rng.choice(("DE", "FR", "ES", "GB", "NL"))
                account = self._fill(
                    rng.choice(("####", "####", "^^^^"))
                    + "#" * rng.choice((10, 14, 14, 16, 19))
                )
                return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
        value = self[field.replace("grouped_", "")]
        separator = " " if "iban" in field else rng.choice(" -.")
        return separator.join(value[i : i + 4] for i in range(0, len(value), 4))

    def _fill(self, template: str) -> str:
        return re.sub(
            "[#%^]",
            lambda match: self._draw.choice(_PLACEHOLDER_CHARSETS[match[0]]),
            template,
        ).format_map(self)

    def _one_of(self, options: str) -> str:
        return self._draw.choice(options.split("|"))

    def _prose(self) -> str:
        """Generate sentences with no entities that include the stop words that often precede one."""
        templates = "{word}|{word}|{word}|{word}|{word},|{word}. {Word}|{common}|{common}|at|or|to|{word}-{word}|({word})"
        return " ".join(self._fill(self._one_of(templates)) for _ in range(14))

    def _filler(self) -> str:
        rng, words = self._draw, []
        for _ in range(rng.randint(0, 3)):
            word = self[rng.choice(("common", "word", "word", "Word"))]
            words.append(
                (word.upper() if rng.random() < 0.05 else word)
                + rng.choice(_WORD_SUFFIXES[:10] + _WORD_SUFFIXES)
                + " "
            )
        return "".join(words)
