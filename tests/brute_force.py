"""Plain-Python versions of the load rules, written as literal loops.

They follow the rules one file, one day and one row at a time, the way a
row-by-row loader would, and serve as the expected answers for the set-based
Spark plans on small inputs.
"""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

DATE_RE = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")
NUMBER_RE = re.compile(r"[0-9.]+(,[0-9]+)?")
CODE_RE = re.compile(r"[0-9]+")
SIX = Decimal("0.000001")
RATES = ["taxa_compra", "taxa_venda", "paridade_compra", "paridade_venda"]


def parse_date(text):
    if text is None or not DATE_RE.fullmatch(text):
        return None
    d, m, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_number(text):
    if text is None or not NUMBER_RE.fullmatch(text):
        return None
    try:
        value = Decimal(text.replace(".", "").replace(",", ".")).quantize(SIX, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if value < Decimal(10) ** 9 else None


def rounded(value, places):
    return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def parse_code(text):
    if text is None or not CODE_RE.fullmatch(text):
        return None
    v = int(text)
    return v if v <= 2**31 - 1 else None


def is_blank_line(line):
    return re.fullmatch(r"[ \t]*", line) is not None


def is_loadable(status, body):
    return status == 200 and body is not None and re.search(rb"[^ \t\r\n]", bytes(body)) is not None


def split_lines(body):
    """Returns the lines of a valid UTF-8 body, or None when it is not UTF-8."""
    try:
        text = bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith("﻿"):
        text = text[1:]
    return [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]


def parse_line(line):
    parts = line.split(";")
    if len(parts) != 8:
        return None
    d, code = parse_date(parts[0]), parse_code(parts[1])
    if d is None or code is None:
        return None
    rates = []
    for p in parts[4:]:
        if p == "":
            rates.append(None)
            continue
        v = parse_number(p)
        if v is None:
            return None
        rates.append(v)
    return {"data_fechamento": d, "moeda_codigo": code, "moeda_tipo": parts[2] or None,
            "moeda_descricao": parts[3] or None, **dict(zip(RATES, rates))}


def scan_file(body):
    """(reason, first bad line, good lines as (line_no, fields))."""
    lines = split_lines(body)
    if lines is None:
        return "encoding", None, []
    good = []
    for i, line in enumerate(lines, start=1):
        if is_blank_line(line):
            continue
        fields = parse_line(line)
        if fields is None:
            return "malformed", i, []
        good.append((i, fields))
    return None, None, good


def sao_paulo_wall_clock(instant: dt.datetime) -> dt.datetime:
    from zoneinfo import ZoneInfo
    local = instant.astimezone(ZoneInfo("America/Sao_Paulo")).replace(tzinfo=None)
    return local.replace(microsecond=0)


def staging_load(staging_rows, files):
    """Applies loadable files one by one in (fetched_at, file_id) order."""
    rows = [dict(r) for r in staging_rows]
    seq = max((r["seq"] for r in rows), default=0)
    for f in sorted((f for f in files if is_loadable(f["http_status"], f["body"])),
                    key=lambda f: (f["fetched_at"], f["file_id"])):
        reason, _, good = scan_file(f["body"])
        if reason is not None:
            continue
        rows = [r for r in rows if not (r["feed"] == f["feed"] and r["data_fechamento"] == f["ds"])]
        stamp = sao_paulo_wall_clock(f["fetched_at"])
        for _, fields in good:
            seq += 1
            rows.append({"seq": seq, "feed": f["feed"], **fields, "data_processamento": stamp})
    return rows


def loaded_fact(fact_rows, staging_rows, file_rows):
    """The fact after every write in turn: staging rows by seq, then each accepted file's lines in fetch order."""
    keyed = {(r["feed"], r["data_fechamento"], r["moeda_codigo"]): dict(r) for r in fact_rows}
    writes = sorted(staging_rows, key=lambda r: r["seq"])
    for f in sorted(file_rows, key=lambda f: (f["fetched_at"], f["file_id"])):
        if is_loadable(f["http_status"], f["body"]):
            reason, _, good = scan_file(f["body"])
            stamp = sao_paulo_wall_clock(f["fetched_at"])
            writes += [{"feed": f["feed"], "data_processamento": stamp, **fields} for _, fields in good if not reason]
    for r in writes:
        if r["moeda_codigo"] is not None:
            k = (r["feed"], r["data_fechamento"], r["moeda_codigo"])
            keyed[k] = {c: r[c] for c in ["feed", "data_fechamento", "moeda_codigo", *RATES, "data_processamento"]}
    return list(keyed.values())


def fact_upsert(fact_rows, staging_rows):
    keyed = {(r["feed"], r["data_fechamento"], r["moeda_codigo"]): dict(r) for r in fact_rows}
    latest = {}
    for r in staging_rows:
        if r["moeda_codigo"] is None:
            continue
        k = (r["feed"], r["data_fechamento"], r["moeda_codigo"])
        if k not in latest or r["seq"] > latest[k]["seq"]:
            latest[k] = r
    for k, r in latest.items():
        keyed[k] = {"feed": k[0], "data_fechamento": k[1], "moeda_codigo": k[2],
                    **{c: r[c] for c in RATES}, "data_processamento": r["data_processamento"]}
    return list(keyed.values())


def _trim(v):
    """Python's strip() removes the same Unicode white space as the loader."""
    return None if v is None else v.strip()


def scd2_merge(dim_rows, staging_rows):
    """Walks each currency's batch dates in order against its open version."""
    dim = [dict(r) for r in dim_rows]
    batch = {}
    for r in staging_rows:
        if r["moeda_codigo"] is None:
            continue
        k = (r["feed"], r["moeda_codigo"], r["data_fechamento"])
        if k not in batch or r["seq"] > batch[k]["seq"]:
            batch[k] = r
    opened = []
    next_id = max((r["moeda_id"] for r in dim), default=0)
    by_key = {}
    for (feed, code, d), r in batch.items():
        by_key.setdefault((feed, code), []).append((d, r["seq"], _trim(r["moeda_tipo"]), _trim(r["moeda_descricao"])))
    for key, events in by_key.items():
        actives = [r for r in dim if (r["feed"], r["moeda_codigo"]) == key and r["registro_ativo"]]
        current = max(actives, key=lambda r: (r["data_inicio"], r["moeda_id"])) if actives else None
        for d, seq, tipo, desc in sorted(events):
            if current is not None and d < current["data_inicio"]:
                continue
            if current is not None and current["moeda_tipo"] == tipo and current["moeda_descricao"] == desc:
                continue
            if current is not None:
                current["data_fim"] = d - dt.timedelta(days=1)
                current["registro_ativo"] = False
            current = {"moeda_id": None, "feed": key[0], "moeda_codigo": key[1], "moeda_tipo": tipo,
                       "moeda_descricao": desc, "data_inicio": d, "data_fim": None,
                       "registro_ativo": True, "_seq": seq}
            opened.append(current)
            dim.append(current)
    for row in sorted(opened, key=lambda r: (r["data_inicio"], r["_seq"])):
        next_id += 1
        row["moeda_id"] = next_id
    for row in opened:
        row.pop("_seq")
    return dim


def ordered_replay(events):
    """events: (sort key, feed, code, tipo, desc, effective date); returns versions."""
    versions, current = [], {}
    for _, feed, code, tipo, desc, eff in sorted(events, key=lambda e: e[0]):
        cur = current.get((feed, code))
        if cur is not None and cur["moeda_tipo"] == tipo and cur["moeda_descricao"] == desc:
            continue
        if cur is not None:
            cur["data_fim"] = eff - dt.timedelta(days=1)
            cur["registro_ativo"] = False
        cur = {"moeda_id": len(versions) + 1, "feed": feed, "moeda_codigo": code, "moeda_tipo": tipo,
               "moeda_descricao": desc, "data_inicio": eff, "data_fim": None, "registro_ativo": True}
        versions.append(cur)
        current[(feed, code)] = cur
    return versions


def sequence_replay(staging_rows):
    first = {}
    for r in staging_rows:
        if r["moeda_codigo"] is None:
            continue
        k = (r["feed"], r["moeda_codigo"], r["data_fechamento"], _trim(r["moeda_tipo"]), _trim(r["moeda_descricao"]))
        first[k] = min(first.get(k, r["seq"]), r["seq"])
    events = [((k[2], s), k[0], k[1], k[3], k[4], k[2]) for k, s in first.items()]
    return ordered_replay(events)


def replay_per_run(run_rows, staging_rows):
    runs = {r["run_id"]: r for r in run_rows}
    sets = {}
    for r in staging_rows:
        if r["moeda_codigo"] is None:
            continue
        k = (r["feed"], r["data_fechamento"], r["moeda_codigo"], _trim(r["moeda_tipo"]), _trim(r["moeda_descricao"]))
        sets[k] = min(sets.get(k, r["seq"]), r["seq"])
    by_day = {}
    for k, s in sets.items():
        by_day.setdefault((k[0], k[1]), []).append((s, k))
    events = []
    for run in runs.values():
        eff = sao_paulo_wall_clock(run["run_at"]).date()
        for s, k in by_day.get((run["feed"], run["ds"]), []):
            events.append(((run["run_at"], run["run_id"], s), k[0], k[2], k[3], k[4], eff))
    return ordered_replay(events)
