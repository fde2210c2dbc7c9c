"""Brute-force reference implementations of periodic runs and prefix tries, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_periodic_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run by checking each period at each position."""
    word_to_code = {}
    codes = np.array(
        [word_to_code.setdefault(word, len(word_to_code)) for word in words]
    )
    runs = []
    for period in range(1, len(codes) // min_repeats + 1):
        matches = np.r_[False, codes[period:] == codes[:-period], False]
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        long_enough = ends - starts + period >= max(min_words, min_repeats * period)
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            segment = codes[start : end + period]
            if not any(
                (segment[lag:] == segment[:-lag]).all() for lag in range(1, period)
            ):
                runs.append((start, len(segment), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def summarize_runs(words: list[str]) -> tuple:
    """Return the expected ``describe_runs`` row, without the id column."""
    runs = find_periodic_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        len(runs),
        *longest_stats,
        sha256(serialized_runs),
        sha256(collapsed(words, runs)),
    )


def group_conversations(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group rows by conversation id into (role, text) pairs, sorted by turn."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def build_trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return the expected ``describe_prefixes`` rows in sorted order."""
    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    rows = []
    for node, conv_ids in members.items():
        subtree = [node]
        for descendant in subtree:
            subtree += children[descendant]
        n_leaves = sum(not children[descendant] for descendant in subtree)
        saved_tokens = sum(
            (len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n
        )
        ending_digest = sha256(
            ",".join(
                str(cid) for cid in conv_ids if len(conversations[cid]) == len(node)
            )
        )
        parent = members[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent,
                len(conv_ids),
                len(children[node]),
                n_leaves,
                saved_tokens,
                ending_digest,
            )
        )
    return sorted(rows, key=lambda row: row[:2])
