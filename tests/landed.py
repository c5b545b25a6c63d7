"""Plain-Python statement of the landed-file rules, for brute-force comparison."""

from __future__ import annotations

import decimal
import re
from collections import defaultdict

import pyarrow.parquet as pq

DECIMAL = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$")
STAMP = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
BOUND = ("user_id", "uid", "coin", "side", "quantity", "trade_time")


def split_cells(line: str) -> list[str]:
    cells, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            cells.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    cells.append("".join(cur))
    out = []
    for c in cells:
        if len(c) >= 2 and c.startswith('"') and c.endswith('"'):
            c = c[1:-1].replace('""', '"')
        out.append(c)
    return out


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def files(folder: str) -> dict[str, dict[int, str]]:
    t = pq.read_table(f"{folder}/trade_lines.parquet").to_pylist()
    by_path: dict[str, dict[int, str]] = defaultdict(dict)
    for r in t:
        by_path[r["path"]][r["line_no"]] = r["line"]
    return by_path


def bound_rows(folder: str) -> list[dict]:
    out = []
    for path, lines in files(folder).items():
        header = split_cells(strip_cr(lines[0])) if 0 in lines else []
        pos = {}
        for i, name in enumerate(header):
            pos[name] = i
        for no, line in lines.items():
            if no < 1:
                continue
            cells = split_cells(strip_cr(line))
            row = {"source_file": path.rsplit("/", 1)[-1], "line_no": no, "path": path}
            for name in BOUND:
                i = pos.get(name)
                row[name] = cells[i] if i is not None and i < len(cells) else None
            out.append(row)
    return out


def parse_decimal(text):
    if text is None or not DECIMAL.match(text):
        return None
    try:
        v = decimal.Decimal(text.strip()).quantize(decimal.Decimal("0.00000001"), rounding=decimal.ROUND_HALF_UP)
    except decimal.InvalidOperation:
        return None
    return v if abs(v) < decimal.Decimal(10) ** 16 else None


def conformed_rows(folder: str) -> list[dict]:
    out = []
    for r in bound_rows(folder):
        user = r["user_id"] if r["user_id"] not in (None, "") else r["uid"]
        out.append({
            "source_file": r["source_file"], "line_no": r["line_no"], "user_id": user, "coin": r["coin"],
            "side": r["side"], "quantity": parse_decimal(r["quantity"]), "raw_quantity": r["quantity"],
            "trade_time": r["trade_time"], "path": r["path"],
        })
    return out


def valid_time(text: str) -> bool:
    import datetime as dt

    if not STAMP.match(text):
        return False
    try:
        dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def grades(folder: str) -> dict[str, dict]:
    out = {p.rsplit("/", 1)[-1]: {"data_rows": 0, "bad_rows": 0, "reasons": set()} for p in files(folder)}
    for r in conformed_rows(folder):
        g = out[r["source_file"]]
        g["data_rows"] += 1
        kinds = []
        if r["user_id"] is None:
            kinds.append("null_user_id")
        if r["coin"] is None:
            kinds.append("null_coin")
        if r["trade_time"] is None:
            kinds.append("null_trade_time")
        elif not valid_time(r["trade_time"]):
            kinds.append("bad_trade_time")
        if r["user_id"] is not None and len(r["user_id"]) > 50:
            kinds.append("long_user_id")
        if r["coin"] is not None and len(r["coin"]) > 20:
            kinds.append("long_coin")
        if r["side"] is not None and len(r["side"]) > 10:
            kinds.append("long_side")
        if kinds:
            g["bad_rows"] += 1
            g["reasons"].update(kinds)
    return out
