"""PII detection and masking, with labels that are consistent across a document.

Validated regex matches cover e-mail addresses, IP addresses, card and phone numbers. Those spans
are always kept. A skip-chain CRF adds what the patterns miss: names, secrets, spelled-out addresses
and numbers in other formats. Its skip edges propagate evidence from a clear mention to ones without
context, e.g. from "Dr. Vantor" to a later "Vantor", or a validated phone number to its local form.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.arrays import get_bytes_and_bounds, iter_bounded_slices
from edgeloom.llm.documents import (
    SLICE_BYTES,
    select_document_texts,
    document_sampling_key,
    text_or_empty,
)
from edgeloom.llm.pii_mentions import (
    ANY_CUE,
    EDGE_KINDS,
    Mention,
    find_edges,
    find_mentions,
)
from edgeloom.llm.pii_patterns import PATTERNS, Span, find_validated_spans
from edgeloom.llm.skip_chain import UNKNOWN, SkipChainCrf, TokenGraph

LABELS = ("other", *PATTERNS, "name", "secret")

# Prior mean weight of each feature for each label, in log-odds. A shape heavily penalises every
# PII label that is not listed for it.
_SHAPE_PRIOR = {
    "word": {"name": 3},
    "email": {"email": 9},
    "spelled_email": {"email": 9},
    "code": {"secret": 3},
    "address": {"ip": 9},
    "dotted": {"ip": 3},
    "international": {"phone": 9},
    "short_number": {"phone": 4},
    "luhn": {"card": 9},
    "card_sized": {"card": 4},
    "long_number": {},
    # Repeats without context are neutral, so that many of them cannot outweigh one clear mention.
    "word_echo": {"name": 0},
    "code_echo": {"secret": 0},
    "number_echo": {"ip": 0, "card": 0, "phone": 0},
}
_FEATURE_PRIOR = {
    **{
        shape: dict.fromkeys(LABELS[1:], -10) | weights
        for shape, weights in _SHAPE_PRIOR.items()
    },
    "alone": {"other": 6},
    "continues": {"other": 3.5},
    "echoes": {},
    "after_name_cue": {"other": 6, "name": 7},
    "after_phone_cue": {"other": 6, "phone": 7},
    "after_card_cue": {"other": 6, "card": 7},
    "after_ip_cue": {"other": 6, "ip": 5},
    "after_secret_cue": {"other": 6, "secret": 6},
    "ordinary": {},
    "also_lower_case": {"other": 3},
}
# Symmetric prior weights of label pairs for each edge kind.
_EDGE_PRIOR = {
    "chain": {("name", "name"): 2},
    "skip": {**{(label, label): 6 for label in LABELS}, ("email", "name"): 2},
}
# Unless bare_words is set, a text can have a mention only if it has a digit, an at sign or a cue.
_PII_PREFILTER_PATTERN = (
    rf"(?i)[0-9@]|[\[(]at[\])]|(?:^|[^a-z])(?:{ANY_CUE})(?:[^a-z]|$)"
)

_SPAN = pa.struct(
    zip(Span._fields, [pa.string(), pa.int64(), pa.int64(), pa.bool_()], strict=True)
)
_SPANS = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, checked: BOOLEAN>>"


@dataclass(frozen=True)
class Tagger:
    """Labels the PII mentions in a text. Offsets are in code points.

    Each text is tagged in full and independently of ids, duplicate rows and other columns. A null
    or empty text has no spans. A name with no cue or linked mention is detected only after
    ``refine``, which sets ``bare_words`` so that every capitalised word of every text is scored.
    """

    crf: SkipChainCrf
    bare_words: bool = False

    @classmethod
    def untrained(cls) -> "Tagger":
        """Return a tagger initialised with the prior mean weights."""
        node_weights = [
            [row.get(label, 0.0) for label in LABELS] for row in _FEATURE_PRIOR.values()
        ]
        edge_weights = np.zeros((len(EDGE_KINDS), len(LABELS), len(LABELS)))
        for weights, kind in zip(edge_weights, EDGE_KINDS, strict=True):
            for pair, weight in _EDGE_PRIOR[kind].items():
                i, j = map(LABELS.index, pair)
                weights[i, j] = weights[j, i] = weight
        return cls(SkipChainCrf(np.array(node_weights, dtype=float), edge_weights))

    def refine(
        self, examples: Sequence[tuple[str, Iterable[tuple[str, int, int]]]]
    ) -> "Tagger":
        """Fine-tune on texts that are fully hand-labelled with ``(kind, start, end)`` spans."""
        graph, mentions = _build_token_graph(
            [text for text, _ in examples], bare_words=True
        )
        labels = np.zeros(len(mentions), dtype=np.int64)
        for node, (row, mention) in enumerate(mentions):
            for kind, start, end in examples[row][1]:
                if start < mention.end and mention.start < end:
                    labels[node] = LABELS.index(kind)
        return Tagger(self.crf.fit(graph, labels), bare_words=True)

    def spans(self, text: Column | str) -> Column:
        """Return ``(kind, start, end, checked)`` spans, sorted by start, then ``LABELS`` order."""

        @F.arrow_udf(_SPANS)
        def find_spans(texts: pa.Array) -> pa.Array:
            spans_by_row = self.tag(texts)
            return pa.array(
                [spans_by_row.get(row, []) for row in range(len(texts))],
                pa.list_(_SPAN),
            )

        return find_spans(text_or_empty(text))

    def masked(self, text: Column | str) -> Column:
        """Replace each span in the text with a placeholder like ``[EMAIL]``, preserving nulls."""

        @F.arrow_udf("string")
        def mask_texts(texts: pa.Array) -> pa.Array:
            spans_by_row = self.tag(texts)
            has_pii = pa.array(np.isin(np.arange(len(texts)), list(spans_by_row)))
            masked = [
                _mask_spans(texts[row].as_py(), spans)
                for row, spans in spans_by_row.items()
            ]
            return pc.replace_with_mask(texts, has_pii, pa.array(masked, texts.type))

        return F.when(F.isnotnull(text), mask_texts(text_or_empty(text)))

    def tag(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return spans keyed by ascending row index, omitting texts that have none."""
        prefilter = (
            rf"\p{{Lu}}|{_PII_PREFILTER_PATTERN}"
            if self.bare_words
            else _PII_PREFILTER_PATTERN
        )
        candidate_rows = np.flatnonzero(
            pc.match_substring_regex(texts, prefilter).to_numpy(False)
        )
        texts = texts.take(candidate_rows)
        spans_by_row = {}
        for chunk in iter_bounded_slices(get_bytes_and_bounds(texts)[1], SLICE_BYTES):
            graph, mentions = _build_token_graph(
                texts[chunk].to_pylist(), self.bare_words
            )
            labels = self.crf.beliefs(graph, _get_validated_labels(mentions))[0].argmax(
                axis=1
            )
            for (row, mention), label in zip(mentions, labels, strict=True):
                if label:
                    _add_span(
                        spans_by_row.setdefault(int(candidate_rows[chunk][row]), []),
                        mention,
                        LABELS[label],
                    )
        return spans_by_row


def fit_tagger(
    documents: DataFrame, sample_size: int = 2_000, max_chars: int = 20_000
) -> Tagger:
    """Adapt the prior to a corpus, using up to ``sample_size`` texts of at most ``max_chars``.

    Training is weakly supervised by the patterns: a validated span is labelled with its kind, and
    a mention with no cue, edge or valid format as non-PII. All other mentions stay unlabelled.
    """
    texts = select_document_texts(documents)
    candidate_ids = texts.select("doc_id").where(
        document_sampling_key() * texts.count() <= 2 * sample_size
    )
    sample_ids = candidate_ids.orderBy(document_sampling_key()).limit(sample_size)
    sample = texts.join(F.broadcast(sample_ids), "doc_id", "semi").where(
        F.length("text") <= max_chars
    )
    examples = sample.orderBy("doc_id", "text").limit(sample_size).toArrow()["text"]
    examples = examples.filter(
        pc.match_substring_regex(examples, _PII_PREFILTER_PATTERN)
    )
    graph, mentions = _build_token_graph(examples.to_pylist())

    prior = Tagger.untrained()
    labels = _get_validated_labels(mentions)
    is_isolated = np.bincount(graph.ends.ravel(), minlength=len(labels)) == 0
    is_non_pii = prior.crf.beliefs(graph, labels)[0].argmax(axis=1) == 0
    labels[is_isolated & is_non_pii] = 0
    return Tagger(prior.crf.fit(graph, labels, spread=0.3))


def _build_token_graph(
    texts: Sequence[str], bare_words: bool = False
) -> tuple[TokenGraph, list[tuple[int, Mention]]]:
    """Return one graph for all texts, and each node's text index and mention."""
    nodes, edges = [], []
    for row, text in enumerate(texts):
        mentions, node_offset = find_mentions(
            text, find_validated_spans(text), bare_words
        ), len(nodes)
        nodes += [(row, mention) for mention in mentions]
        for src, dst, kind in find_edges(text, mentions):
            edges.append((node_offset + src, node_offset + dst, EDGE_KINDS.index(kind)))
    feature_ids = {name: index for index, name in enumerate(_FEATURE_PRIOR)}
    features = [
        [feature_ids[name] for name in mention.features] for _, mention in nodes
    ]
    features, edges = (
        np.array(rows, dtype=np.int64).reshape(-1, 3) for rows in (features, edges)
    )
    return TokenGraph(features, edges[:, :2], edges[:, 2]), nodes


def _get_validated_labels(mentions: Sequence[tuple[int, Mention]]) -> np.ndarray:
    kinds = [mention.checked_kind for _, mention in mentions]
    return np.array(
        [LABELS.index(kind) if kind else UNKNOWN for kind in kinds], dtype=np.int64
    )


def _add_span(spans: list[Span], mention: Mention, kind: str) -> None:
    """Append a mention's span, merging adjacent words of a name into one span."""
    if (
        spans
        and kind == spans[-1].kind == "name"
        and mention.start == spans[-1].end + 1
    ):
        spans[-1] = spans[-1]._replace(end=mention.end)
    else:
        spans.append(
            Span(kind, mention.start, mention.end, mention.checked_kind is not None)
        )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
