"""Brute-force reference implementations for testing the distributed algorithms."""

from collections import defaultdict

from hourcast.schema import UPDATE_COLUMNS


def label_components(edges):
    """Map each node in `edges` to the smallest node in its connected component."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    labels = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack.extend(adjacency[node])
    return labels


def upsert_row_by_row(stored_rows, batch_rows):
    """Upsert rows sequentially in run and row order, and return the resulting rows by key."""
    table = {(row["location_name"], row["time"]): dict(row) for row in stored_rows}
    seen = set()
    for row in sorted(batch_rows, key=lambda row: (row["run_id"], row["row_id"])):
        key = (row["location_name"], row["time"])
        if (row["run_id"], key) not in seen:
            seen.add((row["run_id"], key))
            table.setdefault(key, {**row, "id": None}).update(
                {name: row[name] for name in UPDATE_COLUMNS}
            )
    return table
