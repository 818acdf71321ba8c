"""Brute-force reference implementations of the operators in plain Python."""

import hashlib
import re
from itertools import groupby


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def remove_repeated_windows(texts, width):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        yield len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def line_blocks(text):
    blocks = []
    for line in (text or "").split("\n"):
        if blocks and not line.strip(" \t\r"):
            blocks[-1] += "\n" + line
        else:
            blocks.append(line)
    return blocks


def maximal_repeated_runs(texts, min_chars):
    """Yield each text's maximal repeated line runs, with the text and line index of their first occurrence."""
    first_seen = {}
    for text_index, text in enumerate(texts):
        lines, repeats = [block.strip(" \t\r\n") for block in line_blocks(text)], {}
        for start in range(0 if lines[0] else 1, len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = "\n".join(lines[start:end]) + "\n"
                if (
                    first_seen.setdefault(run, (text_index, start))
                    != (text_index, start)
                    and len(run) >= min_chars
                ):
                    repeats[start, end] = first_seen[run]
        yield [
            (a, b - a, *pos)
            for (a, b), pos in repeats.items()
            if not {(a - 1, b), (a, b + 1)} & repeats.keys()
        ]


def remove_repeated_runs(texts, min_chars):
    seen = set()
    for blocks in map(line_blocks, texts):
        lines, removed = [block.strip(" \t\r\n") for block in blocks], set()
        for start in range(0 if lines[0] else 1, len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = "\n".join(lines[start:end]) + "\n"
                if run in seen and len(run) >= min_chars:
                    removed.update(range(start, end))
                seen.add(run)
        yield sorted(removed), "\n".join(
            block for index, block in enumerate(blocks) if index not in removed
        )


def find_similar_texts(texts):
    """For each text, return the indices of other texts with word 5-gram Jaccard similarity of at least 0.8."""
    tokenized = [
        [word.decode() for word in (text or "").lower().encode().split()]
        for text in texts
    ]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    return [
        [
            b
            for b, y in enumerate(shingles)
            if a != b and 5 * len(x & y) >= 4 * len(x | y)
        ]
        for a, x in enumerate(shingles)
    ]


def connected_component_labels(graph):
    labels = list(range(len(graph)))
    while labels != (
        updated := [
            min(labels[v] for v in [u, *neighbors]) for u, neighbors in enumerate(graph)
        ]
    ):
        labels = updated
    return labels


def all_runs(words, min_length=12):
    """Return `(start, length, period)` for each maximal repetition by trying every period."""
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_length, 2 * period):
                min_periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words, runs):
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(word for index, word in enumerate(words) if index not in dropped)


def leaf_digest(values):
    return sha256(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def merkle_tree(nodes, fan_out):
    """Return the Merkle root and each leaf's inclusion proof: its left and right siblings at every level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // span, fan_out)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, span = [sha256(*group) for group in groups], span * fan_out
    return nodes[0], proofs


def merkle_manifest(leaves, fan_out=8):
    """Given `(group, id, digest)` leaves, return the root and each leaf's `(id, digest, subroot, proof)` in order."""
    ordered = sorted(
        leaves,
        key=lambda x: (
            x[0] is not None,
            (x[0] or "").encode(),
            x[1] is None,
            x[1] or 0,
            x[2],
        ),
    )
    groups = [list(members) for _, members in groupby(ordered, lambda leaf: leaf[0])]
    trees = [
        merkle_tree([digest for *_, digest in members], fan_out) for members in groups
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in trees], fan_out)
    return root, [
        (doc_id, digest, subroot, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for (_, doc_id, digest), proof in zip(members, proofs)
    ]


def root_from_proof(digest, proof):
    for left_siblings, right_siblings in proof:
        digest = sha256(left_siblings, digest, right_siblings)
    return digest
