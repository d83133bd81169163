"""Encode text to token IDs using a Hugging Face ``tokenizers`` file."""

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The regex that the byte-level pre-tokenizer uses to split text.
BYTE_LEVEL_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in a byte-level vocabulary; the rest are remapped from U+0100 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# If any of these options is set, the merge list alone does not determine the encoding.
MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")

# tiktoken's regex engine overflows its stack on very long runs of whitespace.
LONG_TEXT_CHARS = 100_000
LONG_WHITESPACE_PATTERN = re.compile(r"\s{1000}")


class TokenEncoder:
    """Produces the IDs of ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation.

    Plain byte-level BPE vocabularies use ``tiktoken``, which returns the same IDs six times faster.
    Other tokenizers, and texts that contain an added token, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._definition = definition
        spec = json.loads(definition)
        self._added = [token["content"] for token in spec["added_tokens"]]
        self._ranks = (
            _build_tiktoken_encoding(spec) if _is_plain_byte_level_bpe(spec) else None
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token IDs of the full text."""
        if (
            self._ranks is None
            or any(token in text for token in self._added)
            or (len(text) > LONG_TEXT_CHARS and LONG_WHITESPACE_PATTERN.search(text))
        ):
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._ranks.encode_to_numpy(text, disallowed_special=())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@lru_cache(maxsize=2)
def encoder_for(definition: str) -> TokenEncoder:
    """Return the encoder for the contents of a tokenizer file, cached per process."""
    return TokenEncoder(definition)


def _is_plain_byte_level_bpe(spec: dict) -> bool:
    """Return whether the tokenizer only splits on the standard regex and merges in ID order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in MODEL_OPTIONS)
        or spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    ids = [model["vocab"][token] for token in _merged_tokens(model)]
    return ids == sorted(set(ids)) and byte_alphabet().keys() <= model["vocab"].keys()


def _build_tiktoken_encoding(spec: dict) -> tiktoken.Encoding:
    alphabet, model = byte_alphabet(), spec["model"]
    tokens = [*alphabet, *_merged_tokens(model)]
    ranks = {bytes(map(alphabet.get, token)): model["vocab"][token] for token in tokens}
    return tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _merged_tokens(model: dict) -> list[str]:
    return ["".join(merge).replace(" ", "") for merge in model["merges"]]


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of a byte-level vocabulary."""
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    remapped = {chr(0x100 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in PRINTABLE_BYTES} | remapped
