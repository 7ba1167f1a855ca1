"""Pure-Python reference implementation of the Merkle tree manifest, built level by level."""

import hashlib
from itertools import groupby


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(*fields):
    return digest(
        *[
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        ]
    )


def build_merkle_tree(leaves):
    """Return the root hash and each leaf's proof path: its concatenated left and right siblings at every level."""
    nodes, paths, level = leaves, [[] for _ in leaves], 0
    while len(nodes) > 1:
        groups = [nodes[start : start + 16] for start in range(0, len(nodes), 16)]
        for leaf_index, path in enumerate(paths):
            group_index, offset = divmod(leaf_index // 16**level, 16)
            path.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, level = [digest(*group) for group in groups], level + 1
    return nodes[0], paths


def build_reference_manifest(rows):
    """Return the root hash and an (id, leaf, subroot, proof) tuple per (id, source, language, length, text) row."""

    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            hash_leaf(*row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree([hash_leaf(*row) for row in group]) for group in source_groups
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in subtrees])
    return root, [
        (row[0], hash_leaf(*row), subroot, path + subroot_path)
        for group, (subroot, paths), subroot_path in zip(
            source_groups, subtrees, subroot_paths
        )
        for row, path in zip(group, paths)
    ]
