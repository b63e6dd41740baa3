"""Small test corpora. All texts are synthetic."""

import os
import random
import re

import tokenizers

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "café cafe\u0301 \U0001f35c\u00a0no-break 你好 \u3000 wide\x00nul",
    "It's  two spaces,\n\nthen lines.\nAnd <|endoftext|> </s> <s> stay. 'll 3.14,x",
    "x" * 20_000,
    "again " * 3_000,
]

REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def generate_words(seed, num_words, vocabulary=5_000):
    """Return a list of random synthetic words."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "vo", "ni", "pe", "dor"]
    word_ids = [rng.randrange(vocabulary) for _ in range(num_words)]
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def documents(spark, texts, clashing=()):
    """Build a documents DataFrame from ``(doc_id, text)`` rows or plain texts.

    Each name in ``clashing`` adds a dummy column, for testing column name collisions.
    """
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    dummy_columns = [f"'junk' AS `{name}`" for name in clashing]
    return frame(spark, rows, DOCUMENTS_SCHEMA).selectExpr("*", *dummy_columns)


def make_reference_encoder(filename):
    """Return a function that encodes a whole text using the tokenizers library."""
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def find_reference_pii_spans(text):
    """Return ``(kind, start, end)`` for each valid PII match of the reference patterns."""
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_pii_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def is_valid_pii_match(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in matched_text.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15
