"""Regex patterns for secret detection, and training examples bootstrapped from their matches."""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

from pyspark.sql import DataFrame

from acquaint.llm.expressions import sanitize_text
from acquaint.llm.tasks import with_text_results
from acquaint.llm.training import bounded_sample


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a secret if it has ``least_length`` or more characters."""

    kind: str
    regex: re.Pattern
    group: int
    least_length: int


ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

PATTERNS = (
    SecretPattern(
        "assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6
    ),
    SecretPattern("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    SecretPattern("hex", re.compile("[0-9a-f]{24,}"), 0, 24),
)

ALPHANUMERIC = ascii_letters + digits

# Synthetic key formats: (prefix, alphabet, min length, max length). Lengths exclude the prefix.
KEY_FORMATS = (
    ("", ALPHANUMERIC, 20, 48),
    ("", ALPHANUMERIC + "+/", 32, 64),
    ("", ascii_lowercase + digits, 24, 40),
    ("", "0123456789abcdef", 32, 64),
    ("", "0123456789ABCDEF", 32, 64),
    ("AKIA", ascii_uppercase + digits, 16, 16),
    ("AIza", ALPHANUMERIC + "-_", 35, 35),
    ("ghp_", ALPHANUMERIC, 36, 36),
    ("sk_live_", ALPHANUMERIC, 24, 32),
    ("xoxb-", ALPHANUMERIC, 24, 40),
)
PASSWORD_FORMAT = ("", ascii_lowercase * 2 + ascii_uppercase + digits * 3, 8, 16)

# Templates for the context around a synthetic key or password.
PASSWORD_TEMPLATES = (
    "pwd={}",
    "password is {}",
    "passphrase: {}",
    "--password {}",
    'pass = "{}"',
)
KEY_TEMPLATES = (
    "{}",
    "{}",
    '"{}"',
    "Bearer {}",
    "key: {}",
    "auth={}",
    'credential = "{}"',
)

# Technical-looking text that is not a secret, formatted with three words and three numbers.
HARD_NEGATIVE_TEMPLATES = (
    "{0}{1}{2}",
    "get{0}{1}{2}V{3}",
    "df.set{0}Or{1}With{2}By(x)",
    "{0}_{1}_{4}.txt",
    "https://{0}.example.org/{1}/{5}?page={3}",
    "{0}.{3}@{1}.example.com",
    "v{3}.{4}.0",
    "{5}{5}",
    "2{4}-0{3}-1{3}",
    "{4}{0:.2} {1:.4}{4}",
    "/{0}/{1}-{2}/{4}",
    "{0} = {4}",
    '{0}: "{1}"',
    "the password is {0}",
    "key {0} token {1}",
)


def find_pattern_spans(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each pattern's leftmost matches, by start then pattern.

    A span covers only the secret value. With ``whole_matches`` it also covers the assigned name.
    """
    spans = [
        (pattern.kind, *match.span(0 if whole_matches else pattern.group))
        for pattern in PATTERNS
        for match in pattern.regex.finditer(text)
        if len(match[pattern.group]) >= pattern.least_length
    ]
    return sorted(spans, key=lambda span: span[1])


def bootstrap_examples(docs: DataFrame, sample_size: int = 1_500) -> DataFrame:
    """Generate ``(text, secrets)`` training examples for when no labeled data is available.

    About ``sample_size`` texts are weakly labeled by the patterns. Each is also augmented with a
    random synthetic secret and hard negatives so that the tagger generalizes beyond the patterns.
    """
    sample_df = bounded_sample(docs.select(sanitize_text()), sample_size)
    schema = "text string, secrets array<struct<start: long, end: long>>"
    return with_text_results(
        sample_df, schema, lambda texts: list(map(_augment_text, texts))
    )


def _generate_hard_negatives(rng: random.Random, words: list[str]) -> tuple[str, str]:
    """Return a filled-in hard negative template and a code-like string of the same values."""
    case_funcs = rng.choices([str.lower, str.title, str.upper], k=3)
    parts = [case_func(rng.choice(words)) for case_func in case_funcs]
    parts += [str(rng.randrange(10**width)) for width in (1, 3, 8)]
    separators = ["".join(rng.choices(punctuation, k=rng.randint(1, 2))) for _ in parts]
    code = "".join(
        part + sep for part, sep in zip(rng.sample(parts, len(parts)), separators)
    )
    return rng.choice(HARD_NEGATIVE_TEMPLATES).format(*parts), code


def _augment_text(text: str) -> tuple[str, list[tuple[int, int]]]:
    rng, words = random.Random(text), text.split(" ")
    for negative in _generate_hard_negatives(
        rng, [word for word in words if word.isalpha()] or ["name"]
    ):
        words.insert(rng.randint(0, len(words)), negative)

    prefix, alphabet, min_len, max_len = secret_format = rng.choice(
        [*KEY_FORMATS, PASSWORD_FORMAT]
    )
    chars = rng.choices(alphabet, k=rng.randint(min_len, max_len))
    # Include at least one digit: letter-only secrets would teach the tagger to flag ordinary words.
    chars[rng.randrange(len(chars))] = rng.choice(digits)
    secret = prefix + "".join(chars)
    template = rng.choice(
        PASSWORD_TEMPLATES if secret_format is PASSWORD_FORMAT else KEY_TEMPLATES
    )
    left_context, right_context = template.split("{}")
    insert_at = rng.randint(0, len(words))
    before = " ".join([*words[:insert_at], left_context])
    after = " ".join([right_context, *words[insert_at:]])
    text = before + secret + after
    pattern_spans = {(start, end) for _, start, end in find_pattern_spans(text)}
    return text, sorted(pattern_spans | {(len(before), len(before) + len(secret))})
