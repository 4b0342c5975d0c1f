"""Generate synthetic secret-detection training data for an unlabelled corpus.

All credentials here are randomly generated. They and their non-secret lookalikes are inserted into
corpus excerpts, so the network is trained on the same kind of text it will scan.
"""

import base64
import string
import uuid
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.llm.char_cnn import Snippet
from roadpulse.llm.secret_scan import FINDINGS_SCHEMA, find_candidates, match_patterns
from roadpulse.llm.spans import Span, coverage_mask
from roadpulse.llm.training import sample_excerpts

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Publicly documented access token prefixes.
_TOKEN_PREFIXES = (
    "ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- AIza npm_ hf_ SG. ya29.".split()
)
_WORDS = """account admin batch build cache client config create data default docs dragon event file
    get handler http image index input item list load main manager max model monkey name order page
    parse query read release report request response server service session set source stream
    summer sunshine table test text time update user utils value version winter write""".split()

_SECRET_CONTEXTS = (
    'password = "{}"',
    "DB_PASS={}",
    "pwd: {}",
    "passphrase='{}'",
    '"auth": "{}",',
    "SECRET_KEY={}",
    "access_key = {}",
    "'private_key' => '{}'",
    "X-Auth-Token: {}",
    "credentials: {}",
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "postgres://app:{}@db.example.com",
)
_HASH_CONTEXTS = (
    "commit {}",
    "sha256: {}",
    "MD5 = {}",
    "checksum {}",
    'etag: "{}"',
    "request_id={}",
    'integrity="sha384-{}"',
    "data:image/png;base64,{}",
)
_NEUTRAL_CONTEXTS = (
    "{}",
    "{}",
    "{}",
    "{}.",
    '"{}"',
    "use {} for",
    "({})",
    "value: {}",
    "\n{}\n",
)


def generate_synthetic_findings(
    docs: DataFrame, examples: int = 8000, max_documents: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate about `examples` findings from excerpts of at most `max_documents` rows of `docs`.

    Candidates already present in an excerpt are labelled too: as secret if they overlap an
    assignment or access key match, and as non-secret otherwise. An empty corpus produces examples
    with no surrounding corpus text.
    """
    random = Random(seed)
    excerpts = sample_excerpts(docs, max_documents, 400) or [""]
    texts, secrets = zip(
        *(_generate_example(random, excerpts) for _ in range(examples)), strict=True
    )
    text_array = pa.array(texts, pa.binary())
    pattern_matches = match_patterns(text_array)
    findings = []
    for row, candidates in find_candidates(text_array).items():
        trusted_spans = [span for span in pattern_matches[row] if span.kind != "hex"]
        is_secret = coverage_mask(
            trusted_spans if secrets[row] is None else secrets[row], len(texts[row])
        )
        for kind, start, end, _ in candidates:
            label = bool(is_secret[start:end].any())
            findings.append((kind, *Snippet.at(texts[row], start, end), label))
    column_names = [field.split()[0] for field in FINDINGS_SCHEMA.split(",")]
    table = pa.table(list(map(list, zip(*findings, strict=True))), names=column_names)
    return docs.sparkSession.createDataFrame(table, FINDINGS_SCHEMA)


def _generate_example(
    random: Random, excerpts: list[str]
) -> tuple[str, list[Span] | None]:
    """Return a text and the spans of any inserted secrets, or an unmodified excerpt and None."""
    excerpt = random.choice(excerpts)
    draw = random.random()
    if draw < 0.1:
        return excerpt, None
    words = (
        [w for w in excerpt.split() if w.isascii() and w.isalpha()]
        if draw > 0.85
        else []
    )
    if draw < 0.25:
        value = _random_token(random)
        contexts = _NEUTRAL_CONTEXTS
    elif draw < 0.5:
        value = random.choice((_random_token, _random_password, _random_hex_key))(
            random
        )
        contexts = _SECRET_CONTEXTS
    elif draw < 0.6:
        value = random.choice((_random_hex_key, _random_base64))(random)
        contexts = _HASH_CONTEXTS
    elif random.random() < 0.3:
        value = _random_placeholder(random, words or _WORDS)
        contexts = (*_SECRET_CONTEXTS, "basic {}")
    else:
        value = _random_identifier(random, words or _WORDS)
        contexts = _NEUTRAL_CONTEXTS
    prefix, suffix = random.choice(contexts).split("{}")
    offset = random.randint(0, len(excerpt))
    before = (
        f"{excerpt[max(offset - 30, 0) : offset]} " * (random.random() < 0.9) + prefix
    )
    after = suffix + f" {excerpt[offset : offset + 12]}" * (random.random() < 0.9)
    inserted_spans = [Span("secret", len(before), len(before) + len(value))]
    return before + value + after, inserted_spans if draw < 0.5 else []


def _random_string(
    random: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(random.choices(alphabet, k=random.randint(min_length, max_length)))


def _random_base64(random: Random) -> str:
    return base64.b64encode(random.randbytes(random.randint(16, 48))).decode()


def _random_hex_key(random: Random) -> str:
    return _random_string(random, random.choice((_HEX, _HEX.upper())), 32, 64)


def _random_token(random: Random) -> str:
    body = _random_string(random, _ALPHANUMERIC + random.choice(("", "_-")), 20, 48)
    jwt = f"eyJ{body}.eyJ{_random_string(random, _ALPHANUMERIC, 30, 80)}.{body[::-1]}"
    uppercase = _random_string(random, string.ascii_uppercase + string.digits, 20, 32)
    prefixed = random.choice(_TOKEN_PREFIXES) + body
    return random.choice(
        (body, prefixed, prefixed, jwt, uppercase, _random_base64(random))
    )


def _random_password(random: Random) -> str:
    word = random.choice(_WORDS).capitalize() + random.choice(
        ("", random.choice(_WORDS))
    )
    suffix = _random_string(random, string.digits, 2, 4) + _random_string(
        random, "!#$%&*?", 0, 2
    )
    leetspeak = word.translate(str.maketrans("aeios", "43105"))
    generated = _random_string(
        random, _ALPHANUMERIC + random.choice(("", "!#$%&*?")), 10, 24
    )
    return random.choice((word + suffix, leetspeak + suffix, generated, generated))


def _random_placeholder(random: Random, words: list[str]) -> str:
    first, second = random.choices(words, k=2)
    name = f"{first}_{random.choice(('key', 'token', 'password', second))}"
    return random.choice(
        (
            f"your_{name}_here",
            f"${{{name.upper()}}}",
            f"<{name}>",
            f"settings.{name.upper()}",
            f"os.environ.{name}",
            first + second,
            name,
            random.choice("x*X0") * random.randint(6, 24),
        )
    )


def _random_identifier(random: Random, words: list[str]) -> str:
    parts = random.choices(words, k=random.randint(3, 6))
    number = _random_string(random, string.digits, 1, 4)
    date = f"{random.randint(1990, 2040)}-{random.randint(1, 12):02}-{random.randint(1, 28):02}"
    value = random.choice(
        (
            parts[0]
            + "".join(map(str.capitalize, parts[1:]))
            + random.choice(("", number)),
            "".join(map(str.capitalize, parts)),
            random.choice("_-.").join(parts) + number,
            f"/{'/'.join(parts)}{number}.{random.choice(('html', 'py', 'png', 'tar.gz'))}",
            f"https://{parts[0]}.example.org/v{number}/{'-'.join(parts[1:])}",
            f"{parts[0]}.{number}@{parts[1]}{number[0]}.example.{random.choice(('com', 'net'))}",
            f"{parts[0]}-{'.'.join(number)}rc1-x86_64",
            f"{parts[0]}_{date}T{random.randint(0, 235959):06}Z",
            str(uuid.UUID(int=random.getrandbits(128), version=4)),
        )
    )
    return value.upper() if random.random() < 0.1 else value
