"""Synthetic annotated texts for training the default PII model. All words, names and numbers are fictitious.

The model uses word shapes, cue words and repetition, never the words themselves, so random letters work as well as
real names. Each text introduces some people and codes with a cue and mentions them again without one. Places and
products appear as distractors in the same cue-free templates, so only the edges between mentions distinguish them.
"""

import random
import re
import string

from clubledger.llm.pii_features import CUES
from clubledger.llm.pii_patterns import Span

_FIRST_MENTION_TEMPLATES = {
    "surname": [
        "{Words} {Title}. {surname} {words}.",
        "{Title} {forename} {surname} {words}.",
        "{Words} {Title} {initial} {surname}, {words}.",
        "{Greeting} {surname},\n{Words}.",
        "{Greeting},\n{forename} {surname}\n",
        "My name is {forename} {surname}.",
        "{Naming}: {forename} {surname}\n",
        "{Words} {naming} {forename} {surname} {words}.",
        "{Words} {given} {surname} {words}.",
        "{Words} {given} {surname}.",
        "{given} {surname} {speech} {words}.",
    ],
    "address": [
        "{Words} {residence} at {address}, {words}.",
        "{Residence}: {address}\n",
        "{Words} {address}.",
    ],
    "identifier": [
        "{Words} {document} {numbering} {identifier} {words}.",
        "{Document} {numbering} is {identifier}.",
        "{Document}: {identifier}\n",
    ],
    "secret": [
        '{Words} {credential} = "{secret}" {words}.',
        '{credential} = "{secret}" {Words}.',
        "{Words} {credential}={secret} {words}.",
        "{Words} {credential} is {secret}.",
        "{Credential}: {secret}\n",
    ],
}
_BARE_MENTION_TEMPLATES = [
    "{Words} {it} {words}.",
    "{Words} {it}.",
    "{it} {words}.",
    "{Words}, {it}, {words}.",
]
_FILLER_TEMPLATES = [
    *["{Words}.", "{Words}, {words}.", "{Words}.\n", "{Word}.", "{Word}, {words}."] * 3,
    "{Words} {Word} {words}.",
    "{Words} {Word} {Word} {words}.",
    "{Words} the {Word} {Word} {Institution}, {Word} {small}.{small}.",
    "{Words} {WORD} {Institution}.",
    "{Words} {WORD} {WORD}-{WORD} {small}.{small}.",
    "{Words} {small} {words} {number}, {words}.",
    "{Words} {small}-{small}-{small} {words}.",
    "{Words} {cue} {words}. {Word} {words}.",
    "{Words} {weak_cue}. {Word} {words}.",
    "{Word} {speech} {words}.",
    *[
        "{LETTER}. {Words}.",
        "{LETTER}.\n{Word}, {words}.",
        "{LETTER} {words}.",
        "{LETTER}, {words}.",
    ],
    "{WORD}!! {WORD}!! {WORD} {WORD}.\n",
    "{WORD}!! {COPULA}!! {LETTER}!! {WORD}.!! {WORD}, {WORDS}.\n",
    "{WORDS} {COPULA} {WORD} {WORD}. {WORDS}.",
    "{Word} | {Word} | {word} | {Word}\n",
    "{Word}### {word}%%% {Word}&&&\n",
    "{Word} {Word} {Word} {Word}\n",
    "{Word}, {Word}, {Word}, {words}.",
    "{thing} {thing} {thing} {thing} {thing} {words}.",
    "{Words} {cue}.\n{Words}.",
    "{WORD}!! {number}!! {WORD} | {number} | {number}\n",
]
_LABEL_BY_PLACEHOLDER = {
    **dict.fromkeys(("surname", "forename", "given", "initial"), "name"),
    **{label: label for label in ("address", "identifier", "secret")},
}


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` texts, each paired with its PII spans."""
    rng = random.Random(seed)
    return [_ExampleGenerator(rng).write() for _ in range(count)]


class _ExampleGenerator:
    """Generates one annotated text, reusing the same value for every mention of an entity."""

    def __init__(self, rng: random.Random):
        self.chance = rng
        self.subjects = {
            "surname": self._word(4).title(),
            "thing": self._word(4).title(),
            "address": f"{rng.randint(1, 9999)} {self._word(3).title()} {self._cue('street').title()}",
            **{entity: self._identifier() for entity in ("identifier", "order")},
            **{entity: self._code() for entity in ("secret", "checksum")},
        }
        self.vocabulary = [self._word(2) for _ in range(60)] + [
            self._cue("function") for _ in range(30)
        ]

    def write(self) -> tuple[str, list[Span]]:
        rng = self.chance
        pii_entities = [
            entity
            for entity in _FIRST_MENTION_TEMPLATES
            if rng.random() < (0.8 if entity == "surname" else 0.3)
        ]
        distractors = [
            "thing",
            *(entity for entity in ("order", "checksum") if rng.random() < 0.3),
        ]
        sentences = [
            rng.choice(_FIRST_MENTION_TEMPLATES[entity]) for entity in pii_entities
        ]
        sentences += rng.choices(_FILLER_TEMPLATES, k=10)
        for entity in pii_entities + distractors:
            mentions = rng.choices(_BARE_MENTION_TEMPLATES, k=rng.randint(0, 3))
            sentences += [
                mention.replace("{it}", f"{{{entity}}}") for mention in mentions
            ]
        rng.shuffle(sentences)

        text, spans = "", []
        for literal, placeholder in re.findall(
            r"([^{]*)(?:\{(\w+)})?", " ".join(sentences).replace("\n ", "\n")
        ):
            value = self._fill(placeholder) if placeholder else ""
            text += literal + value
            if placeholder in _LABEL_BY_PLACEHOLDER:
                spans.append(
                    Span(
                        _LABEL_BY_PLACEHOLDER[placeholder],
                        len(text) - len(value),
                        len(text),
                    )
                )
        return text, spans

    def _fill(self, placeholder: str) -> str:
        """Return a value for the placeholder, uppercased or capitalised to match the placeholder's name."""
        rng, name = self.chance, placeholder.lower()
        generators = {
            "word": lambda: rng.choice(self.vocabulary),
            "words": lambda: " ".join(
                rng.choices(self.vocabulary, k=rng.randint(1, 5))
            ),
            "forename": lambda: self._word(3).title(),
            "given": lambda: self._cue("given_name").title(),
            "letter": lambda: rng.choice(string.ascii_lowercase),
            "initial": lambda: rng.choice(string.ascii_uppercase) + ".",
            "small": lambda: str(rng.randint(0, 99)),
            "number": lambda: str(rng.randint(100, 10 ** rng.randint(3, 17))),
            "cue": lambda: self._cue(rng.choice(list(CUES))),
            "weak_cue": lambda: self._cue(
                rng.choice(["numbering", "copula", "credential", "street", "speech"])
            ),
        }
        value = (
            generators[name]()
            if name in generators
            else self.subjects.get(name) or self._cue(name)
        )
        if placeholder.isupper() or (
            name in ("surname", "thing") and rng.random() < 0.1
        ):
            return value.upper()
        return value.capitalize() if placeholder[0].isupper() else value

    def _word(self, min_length: int) -> str:
        return "".join(
            self.chance.choices(
                string.ascii_lowercase, k=self.chance.randint(min_length, 9)
            )
        )

    def _cue(self, category: str) -> str:
        return self.chance.choice(CUES[category].split())

    def _identifier(self) -> str:
        template = self.chance.choice(
            ["999-99-9999", "999999999", "X9999999", "9999 999999"]
        )
        return re.sub("9", lambda _: self.chance.choice(string.digits), template)

    def _code(self) -> str:
        return (
            "".join(
                self.chance.choices(
                    "0123456789abcdef", k=self.chance.choice([9, 19, 31, 39])
                )
            )
            + "7"
        )
