"""Naive reference implementations of the corpus operators that share no code with the library."""

import hashlib
import operator
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import batched, combinations, groupby
from os.path import commonprefix


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def quality_counts(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text, shingle_size):
    tokens = split_words(lower_ascii(text))
    return (
        {
            " ".join(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        if tokens
        else set()
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    adjacency, component_ids = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(adjacency[node])
    return component_ids


def find_near_duplicates(texts, shingle_size):
    """Map each document ID to its shingle count and component ID, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_similar(left, right):
        if not left or 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
            return False
        overlap = len(left & right)
        return 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    component_ids = components(
        shingle_sets,
        [
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ],
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }


def compute_mix_targets(sizes, weights, volume, max_epochs):
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its epoch cap."""
    budget, targets = Fraction(volume) * sum(sizes.values()), {}
    while remaining_sources := [source for source in sizes if source not in targets]:
        words_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        caps = {source: max_epochs * sizes[source] for source in remaining_sources}
        capped_targets = {
            source: cap
            for source, cap in caps.items()
            if words_per_weight * weights[source] > cap
        }
        targets |= capped_targets or {
            source: words_per_weight * weights[source] for source in remaining_sources
        }
    return {source: float(target) for source, target in targets.items()}


def find_periodic_runs(tokens, min_words=6, min_repeats=4):
    """Return ``(start, length, period)`` for every periodic run by checking each period at each position."""
    runs = []
    for period in range(1, len(tokens) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(operator.eq, tokens, tokens[period:])):
            count = len(list(group))
            if is_match and count + period >= max(min_words, min_repeats * period):
                run = tokens[start : start + count + period]
                if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                    runs.append((start, len(run), period))
            start += count
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(tokens, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(tokens) if i not in dropped_positions)


def compute_run_digests(doc_id, tokens):
    runs = find_periodic_runs(tokens)
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else [None] * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        sha256(serialized_runs),
        sha256(collapse_runs(tokens, runs)),
    )


def find_license_notices(text, phrases):
    """Return the word count and a ``(start word index, phrase)`` pair for every phrase match."""
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    patterns = [phrase.split(" ") for phrase in phrases]
    first_words = {pattern[0] for pattern in patterns}
    starts = (i for i, word in enumerate(tokens) if word in first_words)
    return len(tokens), [
        (i, " ".join(pattern))
        for i in starts
        for pattern in patterns
        if tokens[i : i + len(pattern)] == pattern
    ]


def merkle_leaf(*values):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's inclusion proof: its left and right siblings at every level."""
    proofs, indices = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, indices):
            group_start = i - i % arity
            proof.append(
                (
                    "".join(nodes[group_start:i]),
                    "".join(nodes[i + 1 : group_start + arity]),
                )
            )
        nodes, indices = [
            sha256("".join(children)) for children in batched(nodes, arity)
        ], [i // arity for i in indices]
    return nodes[0], proofs


def build_merkle_proofs(documents, arity=3):
    """Return ``(row, leaf, subroot, root, proof)`` for tuples that start with ID, source, language, size and text."""
    sources = sorted(
        {row[1] for row in documents},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_rows = sorted(
        documents,
        key=lambda row: (row[0] is not None, row[0] or 0, merkle_leaf(*row[:5])),
    )
    rows_by_source = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    subtrees = [
        build_merkle_tree([merkle_leaf(*row[:5]) for row in rows], arity)
        for rows in rows_by_source
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, merkle_leaf(*row[:5]), subroot, root, proof + subroot_proof)
        for rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source, subtrees, subroot_proofs
        )
        for row, proof in zip(rows, proofs)
    ]


def audit_copies(documents):
    """Yield the expected ``verify_copies`` rows for document tuples whose sixth value is the copied text."""
    for row, leaf, subroot, root, proof in build_merkle_proofs(documents):
        node = merkle_leaf(*row[:4], row[5])
        for left, right in proof:
            node = sha256(left + node + right)
        yield row[0], leaf, subroot, root, sha256(
            "".join(map("".join, proof))
        ), node, node == root


def diff_pages(pages):
    """Map each page ID to the same-host page with the nearest path and the lines missing from that page.

    ``pages`` maps ``page_id`` to ``(host, path, lines)``. Lines must be unique within a page and
    appear in the same order across pages.
    """
    sorted_ids = sorted(pages, key=lambda page_id: (*pages[page_id][:2], page_id))
    diffs = {}
    for i, page_id in enumerate(sorted_ids):
        host, path, lines = pages[page_id]
        candidates = [
            (j, *pages[other_id])
            for j, other_id in enumerate(sorted_ids)
            if j != i and pages[other_id][0] == host
        ]
        nearest = min(
            candidates,
            key=lambda other: (
                -len(commonprefix([path, other[2]])),
                abs(other[0] - i),
                other[0],
            ),
        )
        diffs[page_id] = sorted_ids[nearest[0]], [
            line for line in lines if line not in nearest[3]
        ]
    return diffs


def expected_warc_records(pages):
    """Yield the ID, payload size, SHA-1, record type and referenced ID for each ``(page_id, html)`` pair."""
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    for page_id, payload in payloads:
        canonical_id = max(
            other_id for other_id, other_payload in payloads if other_payload == payload
        )
        record = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record


def find_exact_duplicates(texts):
    """Yield each document's ID, canonical ID, duplicate group size, is-canonical flag and normalized text digest."""
    normalized = {doc_id: "".join(split_words(text)) for doc_id, text in texts.items()}
    for doc_id in texts:
        group = [
            other_id for other_id in texts if normalized[other_id] == normalized[doc_id]
        ]
        canonical_id = min(
            group, key=lambda other_id: (-len(texts[other_id] or ""), other_id)
        )
        yield doc_id, canonical_id, len(group), canonical_id == doc_id, sha256(
            normalized[doc_id]
        )


def split_host_and_path(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return lower_ascii(host), slash + path


def match_longest_rule(url, rules):
    """Return the name and verdict of the longest matching rule, or None if no rule matches."""
    host, path = split_host_and_path(url)
    domains = {".".join(host.split(".")[i:]) for i in range(host.count(".") + 1)}
    matching_rules = [
        rule for rule in rules if rule.host in domains and path.startswith(rule.path)
    ]
    return max(
        ((rule.host + rule.path, rule.verdict) for rule in matching_rules),
        key=lambda match: len(match[0]),
        default=None,
    )


def url_ngrams(url):
    """Return ``(URL part, n-gram)`` pairs for the character 3- to 5-grams of the space-padded host and path words."""
    ngrams = set()
    for part_name, part in zip(("host", "path"), split_host_and_path(url)):
        padded = " ".join(["", *re.findall(r"[^\W\d_]+", part.lower()), ""])
        ngrams |= {
            (part_name, padded[i : i + n])
            for n in (3, 4, 5)
            for i in range(len(padded) - n + 1)
        }
    return ngrams
