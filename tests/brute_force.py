"""Brute-force reference implementations used to verify the library's results."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import combinations

from protkin.sources.delimited import ExportFormat
from tests.support import Record, read_table_rows

Pairs = dict[tuple[str, str], float]
Labels = dict[str, str | None]


def pieces(interpro: str | None) -> list[str]:
    return [domain for domain in (interpro or "").split(";") if domain.strip()]


def get_domain_sets(entries: Iterable[Record]) -> dict[str, frozenset[str]]:
    sets = {
        entry["accession"]: frozenset(pieces(entry.get("interpro")))
        for entry in entries
    }
    return {accession: domains for accession, domains in sets.items() if domains}


def get_labels(entries: Iterable[Record]) -> Labels:
    return {entry["accession"]: entry.get("ec_number") for entry in entries}


def similar_pairs(entries: Iterable[Record], above: float = 0) -> Pairs:
    domains = get_domain_sets(entries)
    scores = {
        (a, b): len(domains[a] & domains[b]) / len(domains[a] | domains[b])
        for a, b in combinations(sorted(domains), 2)
        if not domains[a].isdisjoint(domains[b])
    }
    return {pair: score for pair, score in scores.items() if score > above}


@cache
def export_pairs(data_dir: str, above: float) -> Pairs:
    return similar_pairs(read_table_rows(data_dir, "protein_entries"), above)


def rank_neighbors(pairs: Pairs) -> dict[str, list[tuple[str, float]]]:
    """Return each protein's (neighbor, similarity) pairs, by descending similarity, then ID."""
    neighbors = defaultdict(list)
    for (a, b), score in pairs.items():
        neighbors[a].append((b, score))
        neighbors[b].append((a, score))
    return {
        node: sorted(edges, key=lambda e: (-e[1], e[0]))
        for node, edges in neighbors.items()
    }


def compute_final_labels(pairs: Pairs, labels: Labels) -> Labels:
    """Return each paired protein's label, falling back to its nearest labelled neighbor's."""
    return {
        node: next(
            (labels[p] for p in [node, *dict(neighbors)] if labels[p] is not None), None
        )
        for node, neighbors in rank_neighbors(pairs).items()
    }


def propagate(pairs: Pairs, labels: Labels) -> dict[str, tuple[str, int]]:
    """Propagate labels by majority vote and return (label, hop) for each protein reached."""
    assigned = {node: (label, 0) for node, label in labels.items() if label is not None}
    neighbors = rank_neighbors(pairs)
    for hop in range(1, len(labels) + 1):
        updates = {}
        for node in neighbors.keys() - assigned.keys():
            candidates = [
                (assigned[n][0], score) for n, score in neighbors[node] if n in assigned
            ]
            votes = Counter(label for label, _ in candidates)
            if candidates:
                updates[node] = (
                    min(candidates, key=lambda c: (-votes[c[0]], -c[1], c[0]))[0],
                    hop,
                )
        if not updates:
            break
        assigned |= updates
    return assigned


def shortest_paths(
    edges: Iterable[tuple[str, str]], source: str
) -> dict[str, list[tuple]]:
    """Return all shortest directed paths from ``source`` to itself and each reachable node."""
    edges = set(edges)
    paths = frontier = {source: [(source,)]}
    while frontier:
        next_frontier = defaultdict(list)
        for src, dst in edges:
            if src in frontier and dst not in paths:
                next_frontier[dst] += [(*path, dst) for path in frontier[src]]
        paths, frontier = paths | next_frontier, next_frontier
    return paths


def betweenness_centrality(edges: list[tuple[str, str]]) -> Counter:
    scores = Counter()
    for source in {src for src, _ in edges}:
        for paths in shortest_paths(edges, source).values():
            for node in (node for path in paths for node in path[1:-1]):
                scores[node] += 1 / len(paths)
    return scores


def connected_components(edges: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Map each node in ``edges`` to the smallest ID in its connected component."""
    groups: dict[str, set[str]] = {}
    for a, b in edges:
        smaller, larger = sorted(
            (groups.setdefault(a, {a}), groups.setdefault(b, {b})), key=len
        )
        larger |= smaller
        groups.update(dict.fromkeys(smaller, larger))
    return {node: min(group) for node, group in groups.items()}


def parse_records(body: str, fmt: ExportFormat) -> list[list[str | None]]:
    """Parse delimited text field by field and return its records, excluding the header."""
    pattern = re.compile(
        rf'(?:"((?:[^"]|"")*)"|(.*?))({fmt.separator}|\r?\n|\Z)', re.DOTALL
    )
    records, fields = [], []
    for match in pattern.finditer(body):
        quoted, unquoted, delimiter = match.groups()
        if unquoted == "" and delimiter != fmt.separator and not fields:
            continue
        if quoted is not None:
            fields.append(quoted.replace('""', '"') or None)
        else:
            fields.append(
                (unquoted.rstrip() if fmt.trims_field_ends else unquoted) or None
            )
        if delimiter != fmt.separator:
            records.append(fields)
            fields = []
    return records[1:]


def accepted_records(files: Iterable[Record], fmt: ExportFormat) -> list[Record]:
    """Return the valid records from files in the given format, oldest first."""
    return [
        {"file_id": file["file_id"], **dict(zip(fmt.columns, fields, strict=True))}
        for file in sorted(files, key=lambda file: file["file_id"])
        if file["file_format"] == fmt.name
        for fields in parse_records(file["body"], fmt)
        if len(fields) == len(fmt.columns) and fields[0] is not None
    ]
