"""Brute-force reference implementations that compute the operators' expected results."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def nearest(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    ids, neighbours = np.array(list(vectors)), []
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in sorted(query_ids):
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_token_digests(records) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    digests = []
    for doc_id, text in records:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        digests.append(
            (doc_id, len(ids), *(sha256(data).hexdigest() for data in payloads))
        )
    return sorted(digests)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = tuple(words((text or "").encode().lower().decode()))
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (left, right)
        for (left, right), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct
        * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
    ]
    component_ids = connected_components(shingle_sets, edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n in sorted(shingle_sets)
    ]


def repeated_spans(
    texts: dict[int, str | None], min_bytes: int
) -> dict[int, list[tuple[int, int]]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    hashes = {
        doc_id: [*map(hash, windows(data, min_bytes))]
        for doc_id, data in encoded.items()
    }
    counts = Counter(value for doc_hashes in hashes.values() for value in doc_hashes)
    spans = {}
    for doc_id, doc_hashes in hashes.items():
        mask = bytearray(len(encoded[doc_id]))
        for start, value in enumerate(doc_hashes):
            if counts[value] > 1:
                mask[start : start + min_bytes] = b"x" * min_bytes
        if any(mask):
            spans[doc_id] = [match.span() for match in re.finditer(b"x+", mask)]
    return spans


def repeated_words(texts: dict[int, str | None], size: int) -> dict[int, list[int]]:
    """Return each document's word positions covered by a repeated n-gram of ``size`` words."""
    ngrams = {
        doc_id: windows(tuple(words(text)), size) for doc_id, text in texts.items()
    }
    counts = Counter(ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams)
    positions = {}
    for doc_id, doc_ngrams in ngrams.items():
        starts = (start for start, ngram in enumerate(doc_ngrams) if counts[ngram] > 1)
        positions[doc_id] = sorted(
            {start + offset for start in starts for offset in range(size)}
        )
    return positions
