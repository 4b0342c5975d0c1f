"""Generate synthetic PII training data from an unlabelled corpus.

All PII values are randomly generated. They are inserted into corpus excerpts along with non-PII
names and numbers, which forces the model to learn from context rather than from the values.
"""

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.llm.training import sample_excerpts

ANNOTATIONS_SCHEMA = (
    "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
)

# Context cues that indicate an entity, in English, French, German and Spanish.
_CUE_TEMPLATES = {
    "name": (
        "Mr. {}|Mrs. {}|Ms. {}|Dr. {}|Prof. {}|Dear {},|My name is {}|Name: {}|contact {}|"
        "Sincerely, {}|Regards,\n{}|patient {}|{} said|Madame {}|Monsieur {}|Je m'appelle {}|"
        "Herr {}|Frau {}|Señor {}|Señora {}|Me llamo {}"
    ),
    "address": "lives at {}|Address: {}|ship to {}|{}|{}|habite {}|Adresse: {}|Dirección: {}",
    "birth_date": (
        "born on {}|born {}|DOB: {}|date of birth: {}|né le {}|geboren am {}|nacido el {}"
    ),
    "id_number": "SSN {}|SSN: {}|passport {}|passport number {}|IBAN {}|account {}|DNI {}",
    "local_phone": "call {}|phone {}|Phone: {}|Tel. {}|mobile {}|fax {}|Telefon {}|teléfono {}",
}
_STREET_TEMPLATES = (
    "{n} {w} Street|{n} {w} Road|{n} {w} Avenue|{n} {w} Lane|{n} {w} Drive|{n} {w} St|"
    "{n} rue {w}|{w} Straße {n}|Calle {w} {n}"
)
# Format placeholders: 9 is any digit and A is any uppercase letter.
_NUMBER_FORMATS = {
    "birth_date": "9999-99-99|99/99/9999|99.99.9999|9/99/9999",
    "id_number": "999-99-9999|A99999999|999999999|AA99999999999999999999|99999999A",
    "local_phone": "999-999-9999|999 999 9999|999.999.9999|9999 9999999|99 99 99 99 99|999-9999",
}
_NON_PII_NUMBER_FORMATS = (
    "9|99|999|9999|9.9|9.99.9|9999-99-99|99/99/9999|999999999|9999999999999999|999.99.999.9|"
    "+9 (999) 999-9999|9999 9999 9999 9999|AA-9999|99999999A"
)
_NON_PII_CUE_TEMPLATES = (
    "{}|{}|in {}|the {}|at {}|on {}|is {}|of {}|version {}|page {}|order {}|since {}"
)
_ONSETS = "b br ch d f g h j k l m n p r s sh st t th v w y z".split()
_VOWELS = "aaeeiioouy"

_LabelledSegment = tuple[str, str | None]


def bootstrap_annotations(
    docs: DataFrame, examples: int = 5000, max_documents: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate `examples` annotated texts from excerpts of up to `max_documents` rows of `docs`.

    The excerpts themselves are assumed to have no PII, so reviewed annotations will train a better
    model for a corpus with many names. Falls back to synthetic words if the corpus is empty.
    """
    random = Random(seed)
    excerpts = sample_excerpts(docs, max_documents, 400) or [""]
    rows = [
        _generate_example(random, excerpts[i % len(excerpts)]) for i in range(examples)
    ]
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    schema = pa.schema([("text", pa.string()), ("spans", pa.list_(span_type))])
    return docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, schema), ANNOTATIONS_SCHEMA
    )


def _generate_example(random: Random, excerpt: str) -> dict:
    words = excerpt.split(" ")
    words += [_generate_word(random).lower() for _ in range(30 - len(words))]
    phrases = [[(word, None)] for word in _augment_words(random, words)]
    for generator in random.choices(
        (
            _generate_person_mentions,
            _generate_other_pii_mentions,
            _generate_non_pii_mentions,
        ),
        k=random.randint(0, 4),
    ):
        for phrase in generator(random):
            phrases.insert(random.randint(0, len(phrases)), phrase)
    text, spans = "", []
    for phrase in phrases:
        for segment, kind in phrase:
            if kind:
                spans.append((kind, len(text), len(text) + len(segment)))
            text += segment
        text += " "
    return {"text": text.rstrip(), "spans": spans}


def _augment_words(random: Random, words: list[str]) -> list[str]:
    """Occasionally title-case, uppercase or repeat words to create capitalized negative examples."""
    random_value = random.random()
    if random_value < 0.04:
        return [word.capitalize() for word in words]
    if random_value < 0.1:
        suffix = random.choice(("", "!", "!!"))
        return [word.upper() + suffix for word in words]
    if random_value < 0.16:
        return [
            word.capitalize()
            for word in words[:4]
            for _ in range(random.randint(2, 25))
        ]
    return words


def _generate_person_mentions(random: Random) -> Iterator[list[_LabelledSegment]]:
    """Yield a name with a context cue, then any cue-free mentions that only skip edges can resolve."""
    name_parts = [_generate_word(random) for _ in range(random.choice((1, 2, 2)))]
    yield _fill_cue_template(
        random, _CUE_TEMPLATES["name"], " ".join(name_parts), "name"
    )
    for _ in range(random.choice((0, 0, 1, 2, 3, 8))):
        mention = random.choice(
            (*name_parts, " ".join(name_parts), name_parts[-1].upper())
        )
        yield _fill_cue_template(random, "{}|{}|{}'s|\n{}", mention, "name")


def _generate_other_pii_mentions(random: Random) -> Iterator[list[_LabelledSegment]]:
    kind = random.choice(("address", *_NUMBER_FORMATS))
    if kind == "address":
        value = _choose_option(random, _STREET_TEMPLATES).format(
            n=_generate_number(random, "9|99|999|9999"), w=_generate_word(random)
        )
    else:
        value = _generate_number(random, _NUMBER_FORMATS[kind])
    yield _fill_cue_template(random, _CUE_TEMPLATES[kind], value, kind)
    if " " not in value and random.random() < 0.4:
        yield _fill_cue_template(
            random, "{}", random.choice((value, value.replace("-", ""))), kind
        )


def _generate_non_pii_mentions(random: Random) -> Iterator[list[_LabelledSegment]]:
    title = " ".join(_generate_word(random) for _ in range(random.randint(1, 3)))
    value = random.choice((title, _generate_number(random, _NON_PII_NUMBER_FORMATS)))
    for _ in range(random.choice((1, 1, 2, 3, 4, 9))):
        mention = value.upper() if random.random() < 0.2 else value
        yield _fill_cue_template(
            random,
            random.choice((_NON_PII_CUE_TEMPLATES, "{}|{}|{}'s|\n{}")),
            mention,
            None,
        )


def _fill_cue_template(
    random: Random, templates: str, value: str, kind: str | None
) -> list[_LabelledSegment]:
    prefix, suffix = _choose_option(random, templates).split("{}")
    return [
        (prefix, None),
        (value, kind),
        (suffix or random.choice(("", "", ".", ",")), None),
    ]


def _choose_option(random: Random, choices: str) -> str:
    return random.choice(choices.split("|"))


def _generate_number(random: Random, formats: str) -> str:
    alphabets = {"9": string.digits, "A": string.ascii_uppercase}
    return re.sub(
        "[9A]",
        lambda match: random.choice(alphabets[match[0]]),
        _choose_option(random, formats),
    )


def _generate_word(random: Random) -> str:
    num_syllables = random.randint(1, 4)
    syllables = (
        random.choice(_ONSETS) + random.choice(_VOWELS) for _ in range(num_syllables)
    )
    return ("".join(syllables) + random.choice(_ONSETS)).capitalize()
