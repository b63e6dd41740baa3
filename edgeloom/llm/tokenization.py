"""Encode texts as token ids using a public tokenizer file."""

import hashlib
import json
import os
import string
from collections import defaultdict
from dataclasses import dataclass, field
from functools import partial
from importlib.metadata import version
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from edgeloom.llm.arrays import (
    sizes_to_bounds,
    get_bytes_and_bounds,
    concat_ranges,
    to_binary,
)

# Token ids are serialised as little-endian unsigned 32-bit integers in a binary column.
TOKEN = np.dtype("<u4")

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_IDS = 4_000_000
# ASCII and Latin-1 letters. A plain word is a run of these with an optional leading space.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = f"^ ?[{_LETTERS}]+$"
_IS_CLOSING_MARK = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?'))

# Split pattern of BPE vocabularies with end-of-word markers; no match crosses a word start.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

Encoded = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a tokenizer file, serialised with tasks so executors need no local copy."""

    library: str
    definition: bytes = field(repr=False)

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

        A relative name is resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ".")) / name
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(f"expected a .json or .model file, not {name!r}")
        return cls(libraries[path.suffix], path.read_bytes())

    def version_digest(self) -> str:
        """Return a digest of the file contents and the library version."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.definition).hexdigest()


class Encoder:
    """Encodes texts within one task, without special tokens, truncation or padding.

    Most words in a corpus are repeats. If the tokenizer encodes words independently, each distinct
    word is encoded once and its token ids are cached. Otherwise whole texts are passed to the
    library. Both paths produce the same ids.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._words: _WordCache | None = None
        if tokenizer.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(
                model_proto=tokenizer.definition
            )
            self._by_library = lambda texts: _flatten_token_ids(
                model.encode(texts, num_threads=1)
            )
            return
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(tokenizer.definition)
        model.no_truncation()
        model.no_padding()
        self._by_library = partial(_encode_each, model)
        if _supports_word_splitting(json.loads(tokenizer.definition)):
            self._words = _WordCache(model)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Encoded:
        """Return flat token ids and per-text bounds, appending ``end_id`` to each text if given."""
        ids, bounds = (
            self._words.encode(texts)
            if self._words
            else self._by_library(texts.tolist())
        )
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


class _WordCache:
    """A token id cache for BPE models that encode words independently. Cleared when full."""

    def __init__(self, model: tokenizers.Tokenizer) -> None:
        self._model = model
        # Disable the library's own cache, which would only ever see misses.
        model.model._resize_cache(0)
        self._symbols = {
            ord(letter): _normalize_character(model, letter)
            for letter in f" {_LETTERS}"
        }
        self._clear()

    def encode(self, texts: pa.Array) -> Encoded:
        if len(self._numbers) > _MAX_CACHED_WORDS or len(self._ids) > _MAX_CACHED_IDS:
            self._clear()
        data, text_bounds = get_bytes_and_bounds(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary(data, word_bounds).view(pa.string()).dictionary_encode()

        n_cached = len(self._numbers)
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        indices = np.fromiter(
            map(self._numbers.__getitem__, distinct), np.int64, len(distinct)
        )
        self._add(words.dictionary.filter(indices >= n_cached))
        starts, sizes = self._places.take(indices, axis=1).take(
            words.indices.to_numpy(), axis=1
        )
        bounds = sizes_to_bounds(sizes)[np.searchsorted(word_bounds, text_bounds)]
        return self._ids.take(concat_ranges(starts, sizes)), bounds

    def _clear(self) -> None:
        self._numbers: dict[str, int] = defaultdict(count().__next__)
        self._ids = np.empty(0, dtype=TOKEN)
        # Offset and length of each cached word's token ids in ``_ids``.
        self._places = np.empty((2, 0), dtype=np.int32)

    def _add(self, words: pa.Array) -> None:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        spans = np.empty((2, len(words)), dtype=np.int32)
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_any),
        ):
            ids, bounds = encode(
                words.filter(mask).to_numpy(zero_copy_only=False).tolist()
            )
            spans[:, mask] = len(self._ids) + bounds[:-1], np.diff(bounds)
            self._ids = np.concatenate([self._ids, ids])
        self._places = np.concatenate([self._places, spans], axis=1)

    def _encode_any(self, words: list[str]) -> Encoded:
        return _encode_each(self._model, words)

    def _encode_plain(self, words: list[str]) -> Encoded:
        """Encode plain words by calling the BPE model directly.

        These are never split and can be normalised per character, so only merges are needed.
        """
        normalised = "\n".join(words).translate(self._symbols).splitlines()
        apply_merges = self._model.model.tokenize
        ids, sizes = [], []
        for tokens in map(apply_merges, normalised):
            ids += [token.id for token in tokens]
            sizes.append(len(tokens))
        return np.array(ids, dtype=TOKEN), sizes_to_bounds(
            np.array(sizes, dtype=np.int64)
        )


def _normalize_character(model: tokenizers.Tokenizer, character: str) -> str:
    """Apply the normaliser and the pre-tokenizer to a single character."""
    normalised = (
        model.normalizer.normalize_str(character) if model.normalizer else character
    )
    return "".join(part for part, _ in model.pre_tokenizer.pre_tokenize_str(normalised))


def _encode_each(model: tokenizers.Tokenizer, texts: list[str]) -> Encoded:
    encodings = model.encode_batch_fast(texts, add_special_tokens=False)
    return _flatten_token_ids([encoding.ids for encoding in encodings])


def _flatten_token_ids(id_lists: list[list[int]]) -> Encoded:
    bounds = sizes_to_bounds(np.fromiter(map(len, id_lists), np.int64, len(id_lists)))
    return np.fromiter(chain.from_iterable(id_lists), TOKEN, bounds[-1]), bounds


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a word-splitting tokenizer always starts a new word.

    Boundaries fall before a space or line feed that follows a visible character, after such a line
    feed if a visible character follows, and between a letter and closing punctuation.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    # No character with a UTF-8 lead byte in C3-DF or E4-EF is whitespace.
    two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    three_byte_lead = (data >= 0xE4) & (data <= 0xEF)
    starts_visible = is_visible | two_byte_lead | three_byte_lead
    ends_visible = is_visible.copy()
    ends_visible[1:] |= two_byte_lead[:-1]
    ends_visible[2:] |= three_byte_lead[:-2]
    is_line_feed = data == ord("\n")
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # Characters with lead byte C3 are letters, except U+00D7 (multiply) and U+00F7 (divide).
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)

    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[1:-1] = ends_visible[:-1] & (is_line_feed | (data == ord(" ")))[1:]
    starts[1:-1] |= is_letter[:-1] & _IS_CLOSING_MARK.take(data[1:])
    starts[2:-1] |= ends_visible[:-2] & is_line_feed[1:-1] & starts_visible[2:]
    return starts


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether splitting texts at ``_word_start_mask`` is known to preserve token ids."""

    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        return [] if component is None else component.get(steps_key, [component])

    def is_byte_level(step: dict, use_regex: bool) -> bool:
        settings = (
            step["type"],
            step.get("add_prefix_space"),
            step.get("use_regex", True),
        )
        return settings == ("ByteLevel", False, use_regex)

    def is_split_safe(token: dict) -> bool:
        content = token["content"]
        may_be_split = (
            "\n" in content
            or _word_start_mask(np.frombuffer(content.encode(), "u1")).any()
        )
        may_occur_in_plain_word = not content.strip(f" {_LETTERS}")
        is_context_dependent = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not (is_context_dependent or may_be_split or may_occur_in_plain_word)

    if definition["model"].get("type") != "BPE" or definition["model"].get("dropout"):
        return False
    if not all(map(is_split_safe, definition["added_tokens"])):
        return False
    normalisers = get_steps(definition["normalizer"], "normalizers")
    match get_steps(definition["pre_tokenizer"], "pretokenizers"):
        case [only_step]:
            return is_byte_level(only_step, use_regex=True) and not normalisers
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            second_step,
        ]:
            supported = all(step in _WORDWISE_NORMALISERS for step in normalisers)
            return (
                supported
                and pattern == _WORD_END_PATTERN
                and is_byte_level(second_step, False)
            )
    return False
