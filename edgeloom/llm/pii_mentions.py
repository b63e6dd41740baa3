"""Extract candidate PII mentions from a text, with their features and the edges between them.

All consecutive capitalised words after a name cue are added to the graph, so the model decides
where the name ends. Other capitalised words with no link to a likely PII mention can be tagged as
names only with weights learned from hand labels, so they are excluded by default.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import regex

from edgeloom.llm.pii_patterns import (
    Span,
    extract_digits,
    is_address,
    is_card,
    is_phone,
)

# Lower-case context words that typically precede each kind of PII.
CUES = {
    "name": (
        "mr|mrs|ms|miss|dr|prof|dear|name is|name:|regards|sincerely"
        "|herr|herrn|frau|monsieur|madame|mme|señor|señora"
    ),
    "phone": "phone|telephone|tel|mobile|fax|call|telefon|téléphone|teléfono",
    "card": "card|visa|mastercard|amex|kreditkarte|tarjeta",
    "ip": "ip",
    "secret": "token|password|passwd|secret|key|apikey|bearer",
}
ANY_CUE = "|".join(CUES.values())

EDGE_KINDS = ("chain", "skip")

_CUE = (
    rf"(?i)(?<!\p{{L}})({ANY_CUE})(?!\p{{L}})"
    r"""(?:[ .]{1,2}(?:number|no|address|is|me|us|at|on)\b){0,3}[\s.,:=#"']{0,5}"""
)
_TOKEN = r"""(?x)
    (?<![\w+])
    (?: (?P<spelled_email> [\w.+-]{1,64}+ \ ?[\[(]at[\])]\ ? [\w-]++
            (?: (?: \ ?[\[(]dot[\])]\ ? | \. ) [\w-]++ )++ )
      | (?P<code> (?=[A-Za-z_]*+[0-9]) (?=[0-9_]*+[A-Za-z]) [A-Za-z0-9_]{8,}+ )
      | (?P<number> [0-9]{12,}+ | [+(]?[0-9] (?: [ ().-]{0,2} (?![0-9]{14}) [0-9] ){6,}+ )
      | (?P<word> \p{Lu}\p{Ll}++ (?: ['-]?\p{Lu}\p{Ll}++ )*+ )
    ) (*SKIP) (?!\w)
"""
_CUE_KINDS = {cue: kind for kind, cues in CUES.items() for cue in cues.split("|")}
_DISTINCTIVE_SHAPES = ("email", "spelled_email", "address", "international", "luhn")
_ECHO_SHAPES = {"word": "word_echo", "code": "code_echo"}
_LINK_KEY_DIGITS = 7


@dataclass
class Mention:
    """A candidate PII token. Mentions sharing a link key in ``ties`` are treated as one entity."""

    start: int
    end: int
    shape: str
    ties: Sequence[str]
    checked_kind: str | None = None
    context: str = "alone"
    usage: str = "ordinary"

    @property
    def features(self) -> tuple[str, str, str]:
        """The names of the mention's features."""
        return self.shape, self.context, self.usage

    @property
    def is_telling(self) -> bool:
        """Whether the mention's own shape or context indicates PII, regardless of its links."""
        if self.shape == "word":
            return self.context in ("after_name_cue", "continues")
        return self.shape in _DISTINCTIVE_SHAPES or self.context.startswith("after_")


def find_mentions(
    text: str, validated_spans: Sequence[Span], bare_words: bool = False
) -> list[Mention]:
    """Return mentions for the validated spans and other candidate PII tokens, sorted by start.

    With ``bare_words``, also include capitalised words that have no cue or linked mention.
    """
    mentions = [_validated_span_to_mention(text, span) for span in validated_spans]
    for match in regex.finditer(_TOKEN, _mask_spans(text, validated_spans)):
        if match.lastgroup == "number":
            mentions.append(
                Mention(
                    *match.span(), _number_shape(match[0]), _number_link_keys(match[0])
                )
            )
        else:
            mentions.append(Mention(*match.span(), match.lastgroup, [match[0].lower()]))
    mentions.sort(key=lambda mention: mention.start)

    cues = {
        cue.end(): _CUE_KINDS.get(cue[1].lower()) for cue in regex.finditer(_CUE, text)
    }
    for mention in mentions:
        if cues.get(mention.start):
            mention.context = f"after_{cues[mention.start]}_cue"
    _mark_continued_names(text, mentions)

    evidence_keys = {
        key for mention in mentions if mention.is_telling for key in mention.ties
    }
    candidates = [
        m
        for m in mentions
        if bare_words or m.shape != "word" or not evidence_keys.isdisjoint(m.ties)
    ]
    if any(mention.shape == "word" for mention in candidates):
        lowercase_words = set(
            regex.findall(r"\b\p{Ll}++\b", _mask_spans(text, validated_spans))
        )
        for mention in candidates:
            mention.usage = (
                "also_lower_case" if mention.ties[0] in lowercase_words else "ordinary"
            )
    for mention in candidates:
        if not mention.is_telling and not evidence_keys.isdisjoint(mention.ties):
            mention.shape = _ECHO_SHAPES.get(mention.shape, "number_echo")
            mention.context = "echoes"
    return candidates


def find_edges(
    text: str, mentions: Sequence[Mention]
) -> Iterator[tuple[int, int, str]]:
    """Yield ``(earlier, later, kind)``. Skip edges go to each key's first and previous mention."""
    indices_by_key: dict[str, list[int]] = defaultdict(list)
    for index, mention in enumerate(mentions):
        if index and _are_adjacent(text, mentions[index - 1], mention):
            yield index - 1, index, "chain"
        for key in mention.ties:
            for earlier_index in sorted(
                {*indices_by_key[key][:1], *indices_by_key[key][-1:]}
            ):
                yield earlier_index, index, "skip"
            indices_by_key[key].append(index)


def _validated_span_to_mention(text: str, span: Span) -> Mention:
    content = text[span.start : span.end]
    if span.kind != "email":
        shape = _number_shape(content)
        return Mention(
            span.start, span.end, shape, _number_link_keys(content), span.kind
        )
    name_parts = set(regex.findall(r"[a-z]{3,}", content.partition("@")[0].lower()))
    # Also link an address like first.last@... to the names in its local part.
    link_keys = [content.lower(), *(sorted(name_parts) if len(name_parts) > 1 else ())]
    return Mention(span.start, span.end, "email", link_keys, span.kind)


def _number_shape(number: str) -> str:
    if regex.fullmatch(r"[0-9]++(?:\.[0-9]++){3}", number):
        return "address" if is_address(number) else "dotted"
    if number.startswith("+") and is_phone(number):
        return "international"
    if is_card(number):
        return "luhn"
    num_digits = len(extract_digits(number))
    return (
        "short_number"
        if num_digits < 14
        else "card_sized" if num_digits < 20 else "long_number"
    )


def _number_link_keys(number: str) -> list[str]:
    """Return the trailing digits as the link key, ignoring formatting and dialling prefix."""
    return [extract_digits(number)[-_LINK_KEY_DIGITS:]]


def _mark_continued_names(text: str, mentions: Sequence[Mention]) -> None:
    in_name = False
    for previous, mention in zip([None, *mentions], mentions, strict=False):
        if mention.shape == "word" and mention.context == "after_name_cue":
            in_name = text[mention.start : mention.end].lower() not in _CUE_KINDS
            if not in_name:
                mention.context = "alone"
        elif (
            in_name
            and mention.shape == "word"
            and _are_adjacent(text, previous, mention)
        ):
            mention.context = "continues"
        else:
            in_name = False


def _are_adjacent(text: str, first: Mention, second: Mention) -> bool:
    return second.start == first.end + 1 and text[first.end] == " "


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Overwrite the spans with NUL characters, which no token can contain."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        start = max(span.start, cursor)
        end = max(span.end, cursor)
        parts += [text[cursor:start], "\0" * (end - start)]
        cursor = end
    return "".join([*parts, text[cursor:]])
