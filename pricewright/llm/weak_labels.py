"""Generate weakly labelled PII examples from an unlabelled corpus.

Synthetic names and numbers are inserted into real texts, once after a cue phrase and then again without one. Non-PII
values of the same format are inserted the same way as hard negatives. This teaches a tagger the cue phrases, that the
corpus's original words are not PII, and that a mention with no cue can only be classified from the other mentions.
"""

import random
import re
from string import ascii_lowercase, digits

from pricewright.llm.personal_patterns import Span, pattern_spans

# Cue phrases that introduce each kind of PII, in English, German, French and Spanish.
CUES = {
    "name": (
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Dear",
        "my name is",
        "signed by",
        "written by",
        "Regards,",
        "Herr",
        "Frau",
        "ich heiße",
        "Monsieur",
        "Madame",
        "je m'appelle",
        "señor",
        "señora",
        "me llamo",
    ),
    "phone": (
        "call",
        "call me on",
        "phone:",
        "tel.",
        "mobile",
        "fax",
        "Telefon",
        "téléphone",
        "teléfono",
    ),
    "card": (
        "card",
        "card number",
        "Visa",
        "Mastercard",
        "Kreditkarte",
        "carte",
        "tarjeta",
    ),
    "email": ("", "write to", "email:"),
    "ip": ("", "host", "logged in from"),
}

# Phrases that introduce non-PII values of the same format. Some share their last word with a positive cue, so the
# tagger cannot rely on that word alone.
NEGATIVE_CUES = {
    "name": (
        "",
        "",
        "",
        "in",
        "near",
        "the river",
        "project",
        "is",
        "by",
        "nach",
        "à",
        "desde",
    ),
    "phone": ("", "order", "invoice", "part", "pages", "on", "Artikel"),
    "card": ("", "tracking", "serial number", "barcode"),
}

# Templates for synthetic values: # is a digit, w a lowercase word and W a capitalised word.
VALUE_TEMPLATES = {
    "name": ("W", "W W"),
    "phone": (
        "###-####",
        "###-###-####",
        "###.###.####",
        "### ### ####",
        "0### ######",
        "+1 (###) ###-####",
    ),
    "card": ("################", "#### #### #### ####", "####-####-####-####"),
    "email": ("w.w@w.com", "wé@w.org", "w#@wü.de"),
    "ip": ("1##.##.#.1##",),
}

_ENTITIES_PER_TEXT = 5

_TO_CASELESS = str.maketrans(ascii_lowercase, "אבגדהוזחטיךכלםמןנסעףפץצקרש")


def generate_weak_labels(
    text: str, rng: random.Random, uncased: bool = False
) -> tuple[str, list[Span]]:
    """Insert synthetic mentions into ``text`` and return it with the spans of PII mentions and all pattern matches.

    If ``uncased`` is set, each name is lowercased in all mentions, lowercased only in repeat mentions, or written in a
    caseless script.
    """
    existing_spans = pattern_spans(text)
    boundaries = [
        match.end()
        for match in re.finditer(r"^|\s+", text)
        if not any(start < match.end() < end for _, start, end in existing_spans)
    ]
    position_pools = [
        boundaries,
        boundaries,
        [boundary for boundary in boundaries if _is_sentence_start(text[:boundary])],
    ]
    mentions = [
        mention
        for _ in range(_ENTITIES_PER_TEXT)
        for mention in _generate_entity_mentions(rng, uncased)
    ]
    insertions = sorted(
        (rng.choice(rng.choice(position_pools)), rng.random(), *mention)
        for mention in mentions
    )

    result, spans, cursor = "", [], 0
    for position, _, cue, value, kind in insertions:
        result += text[cursor:position]
        result += (
            f"{cue[0].upper() if _is_sentence_start(result) else cue[0]}{cue[1:]} "
            if cue
            else ""
        )
        if kind:
            spans.append(Span(kind, len(result), len(result) + len(value)))
        result += value + rng.choice([" ", " ", ", ", ". "])
        cursor = position
    result += text[cursor:]
    return result, spans + pattern_spans(result)


def _is_sentence_start(preceding_text: str) -> bool:
    return preceding_text.rstrip(" ")[-1:] in ".\n"


def _generate_entity_mentions(
    rng: random.Random, uncased: bool
) -> list[tuple[str, str, str | None]]:
    def fill_placeholder(match: re.Match) -> str:
        word = "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9)))
        return {"#": rng.choice(digits), "w": word, "W": word.capitalize()}[match[0]]

    (kind,) = rng.choices(list(CUES), [10, 5, 3, 1, 1])
    value = re.sub("[#wW]", fill_placeholder, rng.choice(VALUE_TEMPLATES[kind]))
    is_pii = kind not in NEGATIVE_CUES or rng.random() < 0.35
    cue = rng.choice((CUES if is_pii else NEGATIVE_CUES)[kind])
    label = kind if is_pii else None
    variants = {
        "name": [value, *value.split()],
        "phone": [value, re.sub("[-.]", "", value)],
    }.get(kind, [value])
    repeats = rng.choices(variants, k=int(rng.expovariate(0.4)))
    if uncased and kind == "name":
        first_mention, char_map = rng.choice(
            [(value, {}), (value.lower(), {}), (value.lower(), _TO_CASELESS)]
        )
        value, repeats = first_mention.translate(char_map), [
            variant.lower().translate(char_map) for variant in repeats
        ]
    return [(cue, value, label), *(("", variant, label) for variant in repeats)]
