"""Plain-Python statements of the batch semantics, applied one batch at a time.

They are slow and obviously sequential; tests compare the set-based Spark
jobs with them on small tables.
"""

from __future__ import annotations

from collections import defaultdict

ATTRS = ["first_name", "last_name", "email", "street", "city", "state", "country"]


def differs(a, b, rule):
    if rule == "strict":
        return a is not None and b is not None and a != b
    if rule == "blank":
        return (a or "") != (b or "")
    if rule == "null_safe":
        return a != b
    return True


def changed(old, new, rule):
    if rule == "always":
        return True
    return any(differs(o, n, rule) for o, n in zip(old, new))


def batches(staged_rows):
    """staged rows (dicts) -> [(batch_time, [(key, attrs) ...])] in arrival order."""
    seen = {}
    for r in staged_rows:
        seen[(r["source_file"], r["file_time"], r["line_no"])] = r
    by_time = defaultdict(list)
    for r in seen.values():
        by_time[r["file_time"]].append(r)
    out = []
    for t in sorted(by_time):
        rows = by_time[t]
        best = {}
        nulls = []
        for r in rows:
            if r["customer_id"] is None:
                nulls.append(r)
                continue
            cur = best.get(r["customer_id"])
            if cur is None or (r["source_file"], r["line_no"]) > (cur["source_file"], cur["line_no"]):
                best[r["customer_id"]] = r
        out.append((t, [(k, tuple(r[a] for a in ATTRS)) for k, r in best.items()]
                    + [(None, tuple(r[a] for a in ATTRS)) for r in nulls]))
    return out


def type1(dim_rows, staged_rows, rule, insert_every_new_row=False):
    """dim rows: dicts with customer_id, ATTRS, update_timestamp. Returns tuples.

    With ``insert_every_new_row`` every line of a key not stored yet is
    inserted, as a plain MERGE does with several unmatched source rows.
    """
    table = [[r["customer_id"], tuple(r[a] for a in ATTRS), r["update_timestamp"]] for r in dim_rows]
    for t, rows in batches(staged_rows):
        if insert_every_new_row:
            stored = {row[0] for row in table if row[0] is not None}
            lines = {}
            for r in staged_rows:
                if r["file_time"] == t and r["customer_id"] is not None and r["customer_id"] not in stored:
                    lines[(r["source_file"], r["line_no"])] = r
            new_keys = {r["customer_id"] for r in lines.values()}
            for r in lines.values():
                table.append([r["customer_id"], tuple(r[a] for a in ATTRS), t])
            rows = [(k, v) for k, v in rows if k is None or k not in new_keys]
        index = defaultdict(list)
        for row in table:
            if row[0] is not None:
                index[row[0]].append(row)
        for k, values in rows:
            targets = index.get(k) if k is not None else None
            if not targets:
                table.append([k, values, t])
                continue
            for row in targets:
                if changed(row[1], values, rule):
                    row[1], row[2] = values, t
    return [(k, *v, ts) for k, v, ts in table]


def type3(prev_rows, staged_rows, prev_col, src, mode, rule="strict"):
    si = ATTRS.index(src)
    table = [[r["customer_id"], tuple(r[a] for a in ATTRS), r.get(prev_col), r["update_timestamp"]] for r in prev_rows]
    for t, rows in batches(staged_rows):
        index = defaultdict(list)
        for row in table:
            if row[0] is not None:
                index[row[0]].append(row)
        for k, values in rows:
            targets = index.get(k) if k is not None else None
            if not targets:
                table.append([k, values, None, t])
                continue
            for row in targets:
                if changed(row[1], values, rule):
                    if mode == "any_change" or row[1][si] != values[si]:
                        row[2] = row[1][si]
                    row[1], row[3] = values, t
    return table


def versioned(dim_rows, staged_rows, history_rows, kind, open_end):
    """History after every batch: Type 2 versions changed rows, Type 4 every touched key."""
    hist = [list(r) for r in history_rows]
    table = [[r["customer_id"], tuple(r[a] for a in ATTRS), r["update_timestamp"]] for r in dim_rows]
    for t, rows in batches(staged_rows):
        index = defaultdict(list)
        for row in table:
            if row[0] is not None:
                index[row[0]].append(row)
        touched = defaultdict(set)
        for k, values in rows:
            targets = index.get(k) if k is not None else None
            if not targets:
                table.append([k, values, t])
                if k is not None:
                    touched[k].add(values)
                continue
            for row in targets:
                if kind == "type4" or changed(row[1], values, "blank"):
                    row[1], row[2] = values, t
                    touched[k].add(values)
        for k, news in touched.items():
            for h in hist:
                if h[0] == k and h[10] is True:
                    h[9], h[10] = t, False
            for v in news:
                hist.append([k, *v, t, open_end, True])
    return [tuple(h) for h in hist]
