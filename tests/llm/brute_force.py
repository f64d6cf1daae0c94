"""Brute-force reference implementations of the operators. Input rows are (id, text) pairs."""

import hashlib
import math
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from xxhash import xxh64_intdigest

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
_SECRET_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(values, size):
    return [
        tuple(values[start : start + size]) for start in range(len(values) - size + 1)
    ]


def positions_to_spans(positions):
    """Merge consecutive positions into half-open (start, end) spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def simhash(text):
    doc_words = words(ascii_lower(text))
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in sliding_windows(doc_words, min(3, len(doc_words)))
        if doc_words
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_groups(fingerprints, max_distance=3):
    """Map each unsigned fingerprint to its connected component, linking by Hamming distance <= ``max_distance``."""
    clusters = []
    for fingerprint in set(fingerprints):
        neighbors = [
            cluster
            for cluster in clusters
            if any(
                (fingerprint ^ other).bit_count() <= max_distance for other in cluster
            )
        ]
        clusters = [cluster for cluster in clusters if cluster not in neighbors] + [
            frozenset({fingerprint}.union(*neighbors))
        ]
    return {fingerprint: cluster for cluster in clusters for fingerprint in cluster}


def near_duplicates(rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    clusters = close_groups(fingerprint for _, fingerprint in doc_fingerprints)
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(clusters[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(clusters[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def tokens(text):
    return [*words(ascii_lower(text)), None]


def compute_unigram_scores(rows, is_training):
    """Return each row's ID, token count, in-vocabulary count, training token count and add-half log10 probability."""
    counts = Counter(
        token for doc_id, text in rows if is_training(doc_id) for token in tokens(text)
    )
    total, result = counts.total(), []
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokens(text)]
        score = math.fsum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in frequencies
        )
        result.append(
            (doc_id, len(frequencies), sum(map(bool, frequencies)), total, score)
        )
    return result


def find_secrets(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in _SECRET_RULES.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def find_repeated_window_positions(values, size):
    counts = Counter(sliding_windows(values, size))
    return {
        start + offset
        for start, window in enumerate(sliding_windows(values, size))
        if counts[window] > 1
        for offset in range(size)
    }


def compute_repetition_stats(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams; flag base rule failure."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols, n_repeated = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        find_repeated_window_positions(doc_words, 8)
    )
    failed = len(doc_words) < 20 or 100 * n_repeated > 30 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def compute_contamination(rows, benchmark_items):
    """Return each row's ID, word count, matched word count, matched benchmark item IDs and contamination flag."""
    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        for ngram in (
            sliding_windows(terms(text), min(13, len(terms(text))))
            if terms(text)
            else []
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    result = []
    for doc_id, text in rows:
        doc_terms = terms(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(doc_terms, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids.update(item_ids_by_ngram[ngram])
        result.append(
            (
                doc_id,
                len(doc_terms),
                len(hit_positions),
                sorted(item_ids - {None}),
                bool(hit_positions) and 20 * len(hit_positions) >= len(doc_terms),
            )
        )
    return result


def deduplicate_passages(rows, size=20):
    """Return each row's ID, word count, removed word count, removed spans and deduplicated text."""
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        doc_words, removed = words(text), set()
        for start, window in enumerate(sliding_windows(doc_words, size)):
            removed.update(range(start, start + size) if window in seen else ())
            seen.add(window)
        deduped_text = " ".join(
            word for pos, word in enumerate(doc_words) if pos not in removed
        )
        result.append(
            (
                doc_id,
                len(doc_words),
                len(removed),
                positions_to_spans(removed),
                deduped_text,
            )
        )
    return result


def deduplicate_byte_spans(rows, size=200):
    """Return each row's ID, byte count, removed byte count, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + size]
        for text in texts
        for start in range(len(text) - size + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        removed = set()
        for start in range(len(text) - size + 1):
            removed.update(
                range(start, start + size)
                if counts[text[start : start + size]] > 1
                else ()
            )
        deduped_bytes = bytes(
            byte for pos, byte in enumerate(text) if pos not in removed
        )
        result.append(
            (
                doc_id,
                len(text),
                len(removed),
                positions_to_spans(removed),
                deduped_bytes,
            )
        )
    return result
