"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from acquaint.llm.corpus import default_sentencepiece_model_file, default_tokenizer_file
from acquaint.llm.tokenization import byte_alphabet

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def near_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    """Return sorted ``(doc_id, n_shingles, component_id, kept)`` rows by comparing all pairs."""
    shingles = {doc: shingle_set(text) for doc, text in texts.items()}
    components = {doc: {doc} for doc in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc, len(shingles[doc]), min(members), doc == min(members))
        for doc, members in components.items()
    )


def secret_pattern_report(text: str | None) -> tuple:
    """Return ``(n_assign, n_access, n_hex, base_sha256)`` for the secret patterns in a text."""
    text = text or ""
    matches = {
        "assign": [
            m.span()
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, ascii_lower(text))
            if len(m[2]) >= 6
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (start, n, f"{kind}:{start}:{end}")
        for n, kind in enumerate(matches)
        for start, end in matches[kind]
    ]
    serialized = ",".join(span for *_, span in sorted(spans))
    return *map(len, matches.values()), hashlib.sha256(serialized.encode()).hexdigest()


def license_report(text: str | None) -> tuple:
    """Return ``(n_words, n_base, first_word, last_word, base_labels)`` for a text."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in (
            (key.split(), label) for key, label in LICENSE_PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = {label for _, label in matches}
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(sorted(labels))


def match_url_rule(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    """Return ``(host, path, rule, verdict)`` for the longest matching ``(verdict, host, path)``."""
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def nearest_vectors(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    """Return sorted ``(query_id, rank, vec_id, score)`` rows for each query's top-k neighbors."""
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(map(math.prod, zip(quantized[query_id], quantized[vec_id])))
            for vec_id in quantized
        }
        top_k = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


def tokenize_unchunked(texts: list[str | None]) -> list[tuple[list, list]]:
    """Encode each text whole with both tokenizers and return their ``(id, bytes)`` tokens.

    Both token lists are empty if either tokenizer fails to round-trip the text.
    """
    hf_tokenizer = Tokenizer.from_file(default_tokenizer_file())
    hf_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(default_sentencepiece_model_file())
    alphabet = byte_alphabet()

    def piece_to_bytes(piece: str) -> bytes:
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("\u2581", " ").encode()
        )

    def tokenize_with_both(text: str) -> tuple[list, list]:
        encoded = hf_tokenizer.encode(f" {text}", add_special_tokens=False)
        a = [
            (token_id, bytes(map(alphabet.get, token)))
            for token_id, token in zip(encoded.ids, encoded.tokens)
        ]
        b = [
            (token_id, piece_to_bytes(sp_tokenizer.id_to_piece(token_id)))
            for token_id in sp_tokenizer.encode(text)
        ]
        decoded = {b"".join(token_bytes for _, token_bytes in side) for side in (a, b)}
        return (a, b) if decoded == {f" {text}".encode()} else ([], [])

    return [tokenize_with_both(text or "") for text in texts]


def alignment_reports(texts: list[str | None]) -> list[tuple]:
    """Return ``(n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for each text.

    Tokens are aligned byte by byte.
    """
    tokens = tokenize_unchunked(texts)
    links = []
    groups = []
    for a, b in tokens:
        byte_to_token = (
            [n for n, (_, token_bytes) in enumerate(side) for _ in token_bytes]
            for side in (a, b)
        )
        links.append([(a[i][0], b[j][0]) for i, j in set(zip(*byte_to_token))])
        ends = [
            list(accumulate(len(token_bytes) for _, token_bytes in side))
            for side in (a, b)
        ]
        shared_ends = set(ends[0]) & set(ends[1])
        serialized_sides = (
            "".join(
                f"{token_id}{';' if end in shared_ends else ','}"
                for (token_id, _), end in zip(side, side_ends)
            )
            for side, side_ends in zip((a, b), ends)
        )
        groups.append(
            list(
                map(
                    "|".join,
                    zip(
                        *(serialized.split(";")[:-1] for serialized in serialized_sides)
                    ),
                )
            )
        )
    counts = Counter(link for text_links in links for link in text_links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            *map(len, (a, b, text_groups, text_links)),
            sum(counts[link] == max_counts[link[1]] for link in text_links),
            sum(counts[link] for link in text_links),
            ";".join(text_groups),
        )
        for (a, b), text_links, text_groups in zip(tokens, links, groups)
    ]


def top_collocations(entries: list[tuple], top_k: int, min_count: int) -> list[tuple]:
    """Return sorted ``(lang, rank, phrase, a, l, r, n, score)`` rows by counting every phrase.

    Each entry is a ``(text, lang)`` pair.
    """
    counts_by_lang, results = defaultdict(Counter), []
    for text, lang in entries:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in (1, 2, 3):
                counts_by_lang[lang or "und"].update(
                    zip(*(words[n:] for n in range(size)))
                )
    for lang, freq in counts_by_lang.items():
        n, scored = sum(count for phrase, count in freq.items() if len(phrase) == 1), []
        candidates = [
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        ]
        nested_bigrams = [
            (bigram, p) for p in candidates if len(p) == 3 for bigram in (p[:2], p[1:])
        ]
        for p in set(candidates) - {
            bigram for bigram, p in nested_bigrams if 2 * freq[p] >= freq[bigram]
        }:
            splits = [(k, freq[p[:k]], freq[p[k:]]) for k in range(1, len(p))]
            score, _, *part_counts = min(
                (10**6 * freq[p] ** 2 // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append((" ".join(p), freq[p], *part_counts, n, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return sorted(results)


def viterbi_path(scores, transitions) -> list[int]:
    """Decode one sequence with the textbook Viterbi algorithm; ties go to the lower state."""
    if not len(scores):
        return []
    states, path_scores, backpointers = range(len(transitions)), list(scores[0]), []
    for emissions in scores[1:]:
        backpointers.append(
            [
                max(states, key=lambda a: path_scores[a] + transitions[a][b])
                for b in states
            ]
        )
        path_scores = [
            path_scores[a] + transitions[a][b] + emissions[b]
            for b, a in enumerate(backpointers[-1])
        ]
    path = [max(states, key=path_scores.__getitem__)]
    for prev_states in reversed(backpointers):
        path.append(prev_states[path[-1]])
    return path[::-1]
