"""Plain-Python statements of the text, JSON and pipeline rules, used as test references."""

from __future__ import annotations

import html
import json
import math
import re
import unicodedata

SPACE_CHARS = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85")
PUNCT = set(".!?,;:")


def is_space(ch: str) -> bool:
    return ch in SPACE_CHARS or unicodedata.category(ch).startswith("Z")


def is_word(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch)[0] in "LN"


def strip_special(t: str) -> str:
    return "".join(ch if (is_word(ch) or is_space(ch) or ch in PUNCT) else " " for ch in t)


def collapse(t: str) -> str:
    out, prev_space = [], False
    for ch in t:
        if is_space(ch):
            if not prev_space:
                out.append(" ")
            prev_space = True
        else:
            out.append(ch)
            prev_space = False
    return "".join(out).strip(" ")


def clean_text(t) -> str:
    t = "" if t is None else t
    t = html.unescape(t)
    t = re.sub(r"<[^>]+>", "", t)
    t = re.sub(r"https?://[!$-_a-z]+", "", t)
    t = t.lower()
    return collapse(strip_special(t))


def tokens(t: str) -> list[str]:
    out, cur = [], []
    for ch in t:
        if is_word(ch):
            cur.append(ch)
            continue
        if cur:
            out.append("".join(cur))
            cur = []
        if ch in PUNCT:
            out.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def word_count(t: str) -> int:
    return len([w for w in t.split(" ") if w])


def blank(t) -> bool:
    return t is None or all(is_space(ch) for ch in t)


def _float_text(s: str):
    try:
        v = float(s.strip())
    except ValueError:
        return None
    return None if math.isnan(v) else v


def parse_line(line):
    """Typed fields of one raw JSON line, or None when the line is quarantined."""
    if line is None or not line.strip():
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def num(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    out = {}
    for f in ("user_id", "parent_asin", "asin", "title", "text"):
        out[f] = obj[f] if isinstance(obj.get(f), str) else None
    r = obj.get("rating")
    out["rating"] = _float_text(r) if isinstance(r, str) else (float(r) if num(r) and not math.isnan(float(r)) else None)
    t = obj.get("timestamp")
    if isinstance(t, str):
        out["timestamp"] = int(t.strip()) if re.fullmatch(r"[+-]?\d+", t.strip()) else None
    else:
        out["timestamp"] = t if isinstance(t, int) and not isinstance(t, bool) else None
    im = obj.get("images")
    out["images"] = im if isinstance(im, list) and all(isinstance(x, str) for x in im) else None
    h = obj.get("helpful_vote")
    out["helpful_vote"] = h if isinstance(h, int) and not isinstance(h, bool) else None
    v = obj.get("verified_purchase")
    out["verified_purchase"] = v if isinstance(v, bool) else None
    return out


def kcore_rounds(edges, k_user=5, k_item=5, max_rounds=10):
    """edges: list of (id, user, item). Returns (kept edges, rows after each round)."""
    cur = list(edges)
    rows = []
    r = 0
    while max_rounds is None or r < max_rounds:
        r += 1
        before = len(cur)
        cnt = {}
        for _, u, _ in cur:
            cnt[u] = cnt.get(u, 0) + 1
        cur = [e for e in cur if cnt[e[1]] >= k_user]
        cnt = {}
        for _, _, i in cur:
            cnt[i] = cnt.get(i, 0) + 1
        cur = [e for e in cur if cnt[e[2]] >= k_item]
        rows.append(len(cur))
        if len(cur) == before:
            break
    return cur, rows
