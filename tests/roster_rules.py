"""Plain-Python statement of the roster import rules, used as a brute-force check."""

from __future__ import annotations

import csv
from collections import defaultdict

NULL_TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
NAME_HEADERS = ("player", "name", "player_name")


def _leftmost(header, names):
    hits = [i for i, h in enumerate(header) if h in names]
    return hits[0] if hits else None


def parse_files(lines):
    """lines: iterable of (file_name, line_no, line). Returns (rows, rejects)."""
    files = defaultdict(list)
    for f, n, line in lines:
        files[f].append((n, line))
    rows, rejects = [], []
    for f, items in files.items():
        items.sort()
        header = [h.lower() for h in next(csv.reader([items[0][1]]))] if items and items[0][0] == 1 else []
        ni = _leftmost(header, NAME_HEADERS)
        ci = _leftmost(header, ("country",))
        ri = _leftmost(header, ("role", "playing_role"))
        if ni is None:
            rejects.append((f, 1, "no name column"))
            continue
        for n, line in items:
            if n == 1 or line == "":
                continue
            fields = next(csv.reader([line]))

            def cell(i):
                if i is None or i >= len(fields):
                    return None
                v = fields[i]
                return None if v in NULL_TOKENS else v
            name = cell(ni)
            if name is None:
                rejects.append((f, n, "missing name"))
                continue
            tokens = name.split()
            first = tokens[0] if tokens else name
            last = " ".join(tokens[1:])
            rows.append((f, n, first, last, cell(ci), cell(ri)))
    return rows, rejects


def import_players(lines, max_id):
    rows, _ = parse_files(lines)
    seen, kept = set(), []
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        k = (r[0], r[2], r[3])
        if k not in seen:
            seen.add(k)
            kept.append(r)
    return [(max_id + i + 1, r[2], r[3], r[4], r[5], None, None) for i, r in enumerate(kept)]


def import_players_skip_existing(lines, max_id, stored_names):
    rows, _ = parse_files(lines)
    seen, kept = set(stored_names), []
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        k = (r[2], r[3])
        if k not in seen:
            seen.add(k)
            kept.append(r)
    return [(max_id + i + 1, r[2], r[3], r[4], r[5], None, None) for i, r in enumerate(kept)]
