"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_substrings(
    docs: dict[int, str | None], width: int
) -> dict[int, list[str]]:
    """Return each document's words, dropping windows that occur in a document with a lower id."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(docs):
        tokens = words(docs[doc_id])
        windows = [
            " ".join(tokens[i : i + width]) for i in range(len(tokens) - width + 1)
        ]
        starts = [start for start, window in enumerate(windows) if window in seen]
        covered = {pos for start in starts for pos in range(start, start + width)}
        deduplicated[doc_id] = [
            word for pos, word in enumerate(tokens) if pos not in covered
        ]
        seen.update(windows)
    return deduplicated


def shingles(text: str | None, width: int = 5) -> frozenset[str]:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(1, len(tokens) - width + 1)) if tokens else ()
    return frozenset(" ".join(tokens[start : start + width]) for start in starts)


def smallest_reachable(edges) -> dict[int, int]:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_rows(docs: dict[int, str | None], width: int = 5) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` using all-pairs Jaccard similarity."""
    sets = {doc_id: shingles(text, width) for doc_id, text in docs.items()}
    postings, edges = defaultdict(list), []
    for doc_id, doc_shingles in sets.items():
        for other_id, overlap in Counter(
            d for s in doc_shingles for d in postings[s]
        ).items():
            if 100 * overlap >= 75 * (
                len(doc_shingles) + len(sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    roots = smallest_reachable(edges)
    return [
        (d, len(sets[d]), roots.get(d, d), roots.get(d, d) == d) for d in sorted(sets)
    ]


def nearest(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    """Return each query's top k by inner product as ``(query_id, rank, vec_id, score)``."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours = []
    for query_id in sorted(query_ids):
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_indices = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if ids[idx] != query_id
        ]
        for rank, idx in enumerate(top_indices[:k], 1):
            neighbours.append((query_id, rank, ids[idx].item(), scores[idx].item()))
    return neighbours


def chat_digests(turns: list[tuple[str, str]]) -> tuple:
    """Return ``(n_turns, turns_sha256, loss_chars, loss_sha256)`` for ordered ``(role, text)``."""
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), sha256(transcript), len(assistant_text), sha256(assistant_text)
