"""Plain-Python versions of the similarity, re-ranking and search rules, for small inputs."""

from __future__ import annotations

import collections
import math
import re


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h, n = seed, len(data)
    for i in range(n // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[(n // 4) * 4:]
    if tail:
        k = 0
        for i, b in enumerate(tail):
            k |= b << (8 * i)
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def content_pairs(movie_rows: list[tuple[int, str | None]], buckets: int | None = 50, threshold: float = 0.6):
    """{(mid, other): sim} of genre TF-IDF cosine above the threshold."""
    genres: dict[int, str | None] = {}
    for mid, g in movie_rows:
        cur = genres.get(mid)
        genres[mid] = g if cur is None or (g is not None and g > cur) else cur
    docs = {}
    for mid, g in genres.items():
        toks = [t for t in (g or "").replace("|", " ").lower().split() if t]
        docs[mid] = collections.Counter(murmur3_32(t.encode()) % buckets if buckets else t for t in toks)
    n = len(docs)
    df = collections.Counter()
    for c in docs.values():
        df.update(c.keys())
    vec = {m: {b: tf * math.log((n + 1) / (df[b] + 1)) for b, tf in c.items()} for m, c in docs.items()}
    norms = {m: math.sqrt(sum(x * x for x in v.values())) for m, v in vec.items()}
    out = {}
    for a, va in vec.items():
        for b, vb in vec.items():
            if a == b or norms[a] == 0 or norms[b] == 0:
                continue
            s = round(sum(w * vb.get(k, 0.0) for k, w in va.items()) / (norms[a] * norms[b]), 6)
            if s > threshold:
                out[(a, b)] = s
    return out


def realtime_scores(recent: list[tuple[int, float]], sims: dict[tuple[int, int], float], candidate: int):
    """Score of one candidate against (mid, score) recent events, or None when no event is kept."""
    kept = [(sims.get((candidate, m), 0.0), s) for m, s in recent]
    kept = [(x, s) for x, s in kept if x > 0.7]
    if not kept:
        return None
    hi = sum(1 for _, s in kept if s > 3)
    lo = len(kept) - hi
    return sum(x * s for x, s in kept) / len(kept) + math.log10(max(hi, 1)) - math.log10(max(lo, 1))


WORD = re.compile(r"[^\W_]+")


def words(text: str | None) -> list[str]:
    return [w for w in WORD.findall((text or "").lower()) if all(ch.isalpha() or ch.isdecimal() for ch in w)]


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


# ---------------------------------------------------------------- raw log lines

PERF_KEYS = ["PLV", "CIP", "CMID", "CMN", "SN", "DPN", "UID", "UN", "LOC", "EID", "AGN", "RID", "MTD", "URL",
             "RQT", "MID", "PID", "PQ", "MEM", "CPU", "UCPU", "SCPU", "FRE", "FWR", "NRE", "NWR", "SQLC", "SQLT",
             "RPS", "SID", "GID"]
WS = " \t\n\r\x0b\x0c"


def parse_perf(line: str):
    """One performance line to its 34 values, or None for a reject (scans token by token)."""
    if "," not in line:
        return None
    date_time, after = line.split(",", 1)
    cost = after[:4].strip(WS)
    cost_time = int(cost) if re.fullmatch(r"[+-]?[0-9]+", cost) and -2**31 <= int(cost) < 2**31 else None
    rest = after[4:].strip(WS)
    at = rest.find("STK=")
    stk = rest[at + 4:].strip(WS) if at >= 0 else None
    text = rest[:at] if at >= 0 else rest
    quoted: dict[str, str] = {}
    plain: dict[str, str] = {}
    i, n = 0, len(text)
    while i < n:
        if text[i].isspace():
            i += 1
            continue
        j = i
        while j < n and "A" <= text[j] <= "Z":
            j += 1
        if j > i and j < n and text[j] == "=":
            key, v = text[i:j], j + 1
            if v < n and text[v] == '"' and text.find('"', v + 1) >= 0:
                end = text.find('"', v + 1)
                quoted[key] = text[v + 1:end].strip(WS)
                i = end + 1
                continue
            end = v
            while end < n and not text[end].isspace():
                end += 1
            plain[key] = text[v:end].strip(WS)
            i = end
            continue
        while i < n and not text[i].isspace():
            i += 1
    values = [quoted.get(k, plain.get(k)) for k in PERF_KEYS]
    return (date_time, cost_time, *values, stk)


def _tokens(text: str) -> list[str]:
    out, i, n = [], 0, len(text)
    while i < n:
        if text[i].isspace():
            i += 1
        elif text[i] == '"' and text.find('"', i + 1) >= 0:
            end = text.find('"', i + 1)
            out.append(text[i + 1:end])
            i = end + 1
        else:
            end = i
            while end < n and not text[end].isspace():
                end += 1
            out.append(text[i:end].replace('"', ""))
            i = end
    return out


def _ipv4(s: str) -> str:
    parts = s.split(".")
    ok = len(parts) == 4 and all(p.isdigit() and p.isascii() and (p == "0" or not p.startswith("0"))
                                 and int(p) <= 255 for p in parts)
    return s if ok else "0.0.0.0"


def _number(s: str) -> float:
    return float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s) else 0.0


def parse_access(line: str):
    import datetime as dt
    parts = line.split(None, 2)
    first = parts[0] if parts else ""
    second = parts[1] if len(parts) > 1 else ""
    rest = parts[2] if len(parts) > 2 else ""
    toks = _tokens(rest.replace("[", '"').replace("]", '"'))
    if len(toks) < 13 or not re.fullmatch(r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} \+0000", toks[2]):
        return None
    try:
        ts = dt.datetime.strptime(toks[2][:20], "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        return None
    return (_ipv4(first), _ipv4(second), toks[0], ts, toks[3], toks[4], _number(toks[5]), toks[6], toks[7],
            toks[8], toks[9], toks[10], _number(toks[11]), _number(toks[12]))


def _server_fields(line: str, limit: int):
    spans = [(m.group(0), m.end()) for m in re.finditer(r"\S+", line)]
    log_time = spans[0][0] if spans else ""
    level = spans[1][0] if len(spans) > 1 else ""
    end = spans[1][1] if len(spans) > 1 else (spans[0][1] if spans else 0)
    brackets = []
    for tok, tok_end in spans[2:]:
        if len(brackets) == limit or not (len(tok) >= 2 and tok[0] == "[" and tok[-1] == "]"):
            break
        brackets.append(tok[1:-1])
        end = tok_end
    return log_time, level, brackets, line[end:].strip(WS)


def parse_server(line: str):
    if not re.match(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", line):
        return None
    log_time, level, b, message = _server_fields(line, 5)
    b = b + [""] * (5 - len(b))
    return (log_time, level, *b, message)


def key_server(line: str):
    if not re.match(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", line):
        return None
    log_time, level, b, text = _server_fields(line, 4)
    b = b + [""] * (4 - len(b))
    return (f"{log_time}_{level}_{b[1]}", f"{b[0]}=={b[2]}=={b[3]}", text)


def blank_params(url: str, parts: list[str]) -> str:
    if "?" not in url:
        return url
    path, query = url.split("?", 1)
    out = []
    for p in query.split("&"):
        if "=" in p and any(x in p.split("=", 1)[0] for x in parts):
            out.append(p.split("=", 1)[0] + "=")
        else:
            out.append(p)
    return path + "?" + "&".join(out)


def request_template(url: str | None) -> str:
    u = url or ""
    tail = u[1:]
    if not any(w in tail for w in ("crb", "user", "company")):
        return u
    if "perfLogServlet" in tail:
        return "/perfLogServlet"
    m = re.search(r"([A-Z]+)\s+(\S+)\s+(\S+)", u)
    if m:
        return blank_params(m.group(2), ["crb", "user"])
    return u
