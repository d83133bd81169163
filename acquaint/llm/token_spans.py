"""Align the tokens of a byte-level tokenizer (A) and a SentencePiece tokenizer (B) by byte offset.

Both libraries report a span per token, but only at character granularity. These spans give the
token boundaries, unless a character is split across tokens; then token byte lengths are used.

An alignment has one little-endian 32-bit record per token of either tokenizer, sorted by start
offset with A first on ties. From the most significant bit, a record holds the token ID, its length
in bytes, whether it belongs to B, and whether a token of the other tokenizer has the same start.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path
from unicodedata import ucd_3_2_0

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from acquaint.llm.tokenization import byte_alphabet
from acquaint.llm.words import lengths_to_offsets

RECORD_DTYPE = np.dtype("<u4")
ID_SHIFT = 12
SIZE_SHIFT = 2
IS_B = 2
OPENS_GROUP = 1
ID_LIMIT = 1 << (32 - ID_SHIFT)
SIZE_LIMIT = 1 << (ID_SHIFT - SIZE_SHIFT)

SPACE = ord(" ")
SENTENCEPIECE_SPACE = "▁"

# True for bytes that cannot start a whitespace character in UTF-8.
IS_NON_SPACE_LEAD_BYTE = ~np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Target size in bytes of a batch of uncached words, which is encoded as a single text.
BYTES_AT_ONCE = 1 << 13

# A letter or digit followed by a tab, line break or punctuation. No token of A spans both.
SPLIT_POINT_RE = re.compile(r"[^\W_][\t\n\r!-/:-@\[-`{-~、。！，：；？]")

# Per-process memory budget for the word alignment cache, and the overhead per entry.
# A full cache accepts no new entries, and is cleared once the bytes offered to it exceed
# CACHE_LIFETIME times its budget.
MEMO_BYTES = 128 << 20
CACHE_ENTRY_BYTES = 120
CACHE_LIFETIME = 16


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of a byte-level ``tokenizers`` file (A) and a SentencePiece model (B)."""

    a_definition: str
    b_model: bytes

    @classmethod
    def from_files(cls, a_path: str, b_path: str) -> "TokenizerPair":
        """Load both files into memory, so executors do not need access to them."""
        return cls(Path(a_path).read_text(encoding="utf-8"), Path(b_path).read_bytes())


class TokenAligner:
    """Aligns A's encoding of a space-prefixed text with B's, which adds the prefix space itself.

    Neither tokenizer may merge a word with the following space. This allows splitting a text before
    every single space and encoding each distinct word only once. Long text without spaces, such as
    Chinese or minified code, is encoded in chunks, split where no token of either can cross.
    """

    def __init__(self, pair: TokenizerPair):
        spec = json.loads(pair.a_definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
            "use_regex", True
        ):
            raise ValueError(
                "the first tokenizer must be byte-level and split text into words"
            )
        minimal_spec = spec | dict.fromkeys(["truncation", "padding", "post_processor"])
        self._a = Tokenizer.from_str(json.dumps(minimal_spec))
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=pair.b_model)

        alphabet = byte_alphabet()
        vocab = spec["model"]["vocab"]
        bytes_by_id = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            added["id"]: added["content"].encode() for added in spec["added_tokens"]
        }
        a_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        b_bytes = [self._piece_bytes(token_id) for token_id in range(len(self._b))]
        if any(b" " in piece.lstrip(b" ") for piece in b_bytes):
            raise ValueError("the pieces of the second tokenizer must not span words")
        for vocab_bytes in (a_bytes, b_bytes):
            if len(vocab_bytes) > ID_LIMIT or max(map(len, vocab_bytes)) >= SIZE_LIMIT:
                raise ValueError(
                    f"at most {ID_LIMIT} tokens of under {SIZE_LIMIT} bytes fit"
                )
        self._a_bytes = pa.array(a_bytes)
        self._b_bytes = pa.array(b_bytes)
        token_strings = [added["content"] for added in spec["added_tokens"]]
        token_strings += [piece.decode(errors="ignore") for piece in b_bytes]
        self._bridged = set(SPLIT_POINT_RE.findall(" ".join(token_strings)))
        self._memo: dict[bytes, bytes] = {}
        self._offered_bytes = 0

    def align(self, texts: list[str]) -> pa.BinaryArray:
        """Return each text's alignment, which is empty if either encoding does not round-trip."""
        words, text_offsets = _words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cached = list(map(self._memo.get, distinct_words))
        new = dict(
            self._align_new(
                [word for word, entry in zip(distinct_words, cached) if entry is None]
            )
        )
        self._remember(new)
        records = [
            new[word] if entry is None else entry
            for word, entry in zip(distinct_words, cached)
        ]

        offsets, data = flatten_binary(
            pa.array(records, pa.binary()).take(dict_encoded.indices)
        )
        failure_counts = np.diff(
            lengths_to_offsets(np.diff(offsets) == 0)[text_offsets]
        )
        alignments = to_binary_array(data, offsets[text_offsets])
        return (
            pc.if_else(failure_counts > 0, b"", alignments)
            if failure_counts.any()
            else alignments
        )

    def _remember(self, new: dict[bytes, bytes]) -> None:
        self._offered_bytes += CACHE_ENTRY_BYTES * len(new) + sum(
            map(len, chain(new, new.values()))
        )
        if self._offered_bytes <= MEMO_BYTES:
            self._memo |= new
        elif self._offered_bytes > CACHE_LIFETIME * MEMO_BYTES:
            self._memo, self._offered_bytes = {}, 0

    def _align_new(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Align uncached words in batches.

        A word is aligned separately if it is very long, or if its leading or trailing whitespace
        could merge with an adjacent word.
        """
        batchable = []
        for word in words:
            if len(word) > BYTES_AT_ONCE:
                yield word, self._align_long(word.decode())
            elif word[-1] > SPACE and IS_NON_SPACE_LEAD_BYTE[word[1]]:
                batchable.append(word)
            else:
                yield word, self._align_run([word])[0]
        batch_ids = lengths_to_offsets(list(map(len, batchable)))[:-1] // BYTES_AT_ONCE
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch_ids)]
        ):
            yield from zip(batchable[start:end], self._align_run(batchable[start:end]))

    def _align_long(self, word: str) -> bytes:
        """Align a long word in chunks.

        Each chunk is prefixed with the preceding character, which absorbs the space that B adds.
        """
        start, parts = 0, []
        while start < len(word):
            end = self._next_seam(word, start + BYTES_AT_ONCE)
            prefix = [f" {word[start - 1]}".encode()] if start else []
            parts.append(self._align_run([*prefix, word[start:end].encode()])[-1])
            if not parts[-1]:
                return b""
            start = end
        return b"".join(parts)

    def _next_seam(self, word: str, start: int) -> int:
        """Return the next safe split point after ``start``, or the end of the word.

        Only Unicode 3.2 letters and digits qualify, as the libraries may not know newer ones.
        """
        for match in SPLIT_POINT_RE.finditer(word, start):
            if (
                match[0] not in self._bridged
                and ucd_3_2_0.category(match[0][0])[0] in "LN"
            ):
                return match.start() + 1
        return len(word)

    def _align_run(self, words: list[bytes]) -> list[bytes]:
        """Encode the words as a single text and return the alignment of each."""
        data = b"".join(words)
        text = data.decode()
        byte_values = np.frombuffer(data + b" ", np.uint8)
        char_offsets = np.flatnonzero(byte_values & 0xC0 != 0x80)
        a = self._a.encode(text, add_special_tokens=False)
        b = self._b.encode(text[1:], return_type="offset_mapping")
        a_ids = np.array(a.ids, np.int64)
        b_ids = np.array(b["ids"], np.int64)
        a_offsets = _token_byte_offsets(
            data, char_offsets, a.offsets, self._a_bytes.take(a_ids)
        )
        b_offsets = _token_byte_offsets(
            data, char_offsets[1:], b["offsets"], self._b_bytes.take(b_ids)
        )
        if a_offsets is None or b_offsets is None:
            mid = len(words) // 2
            return (
                self._align_run(words[:mid]) + self._align_run(words[mid:])
                if mid
                else [b""]
            )

        starts = np.concatenate([a_offsets[:-1], b_offsets[:-1]])
        records = np.concatenate([a_ids << ID_SHIFT, b_ids << ID_SHIFT | IS_B])
        records |= (
            np.concatenate([np.diff(a_offsets), np.diff(b_offsets)]) << SIZE_SHIFT
        )
        records |= (np.bincount(starts)[starts] > 1) * OPENS_GROUP
        order = np.argsort(starts, kind="stable")
        record_offsets = np.searchsorted(
            starts[order], lengths_to_offsets(list(map(len, words)))
        )
        packed = records[order].astype(RECORD_DTYPE).tobytes()
        return [
            packed[start:end]
            for start, end in pairwise(
                (record_offsets * RECORD_DTYPE.itemsize).tolist()
            )
        ]

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._b.id_to_piece(token_id)
        if self._b.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(SENTENCEPIECE_SPACE, " ").encode()


@lru_cache(maxsize=1)
def aligner_for(pair: TokenizerPair) -> TokenAligner:
    """Return the aligner for a tokenizer pair, cached per process."""
    return TokenAligner(pair)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return the zero-based offsets and the contiguous data buffer of a binary array."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, values.offset + len(values) + 1)[
        values.offset :
    ]
    return offsets - offsets[0], data[int(offsets[0]) : int(offsets[-1])]


def to_binary_array(data: pa.Buffer | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a data buffer and offsets; the inverse of ``flatten_binary``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _words(texts: list[str]) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the space-prefixed words of all texts, and each text's offsets into that array."""
    prefixed = [f" {text}".encode() if text else b"" for text in texts]
    data = b"".join(prefixed)
    text_offsets = lengths_to_offsets(list(map(len, prefixed)))
    byte_values = np.frombuffer(data + b"  ", np.uint8)
    spaces = np.flatnonzero(byte_values[:-2] == SPACE)
    is_word_start = np.zeros(len(byte_values), bool)
    is_word_start[spaces] = (byte_values[spaces - 1] > SPACE) & IS_NON_SPACE_LEAD_BYTE[
        byte_values[spaces + 1]
    ]
    is_word_start[text_offsets] = True
    starts = np.flatnonzero(is_word_start)
    return to_binary_array(data, starts), np.searchsorted(starts, text_offsets)


def _token_byte_offsets(
    data: bytes,
    char_offsets: np.ndarray,
    spans: Sequence[tuple[int, int]],
    token_bytes: pa.Array,
) -> np.ndarray | None:
    """Return 0 followed by each token's end offset, or None if the tokens do not decode to ``data``.

    ``spans`` are character indices, which ``char_offsets`` maps to byte offsets. A token ends
    mid-character if the next span overlaps its own, or if it is a byte fallback token with an empty
    span. Its end is then the next character-aligned boundary minus the bytes of the tokens between.
    """
    decoded_offsets, decoded = flatten_binary(token_bytes)
    if decoded.to_pybytes() != data:
        return None
    starts, ends = np.fromiter(chain.from_iterable(spans), np.int64).reshape(-1, 2).T
    is_char_aligned = np.append(
        (starts[:-1] < ends[:-1]) & (ends[:-1] <= starts[1:]), True
    )
    next_aligned = np.flatnonzero(is_char_aligned)[
        lengths_to_offsets(is_char_aligned)[:-1]
    ]
    return np.append(
        0,
        char_offsets[ends[next_aligned]]
        - (decoded_offsets[next_aligned + 1] - decoded_offsets[1:]),
    )
