"""Plain-Python statements of the JSON rules, for checking Spark results."""

from __future__ import annotations

import json
import math
import re

FAIL = object()
NUMERIC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _reject(name):
    raise ValueError(name)


def strict(text):
    """The parsed value of text that is exactly one JSON value, else FAIL.

    A repeated key keeps its last value; NaN and Infinity are not JSON.
    """
    if text is None or text.strip(" \t\n\r") == "":
        return FAIL
    try:
        return json.loads(text, parse_constant=_reject)
    except ValueError:
        return FAIL


def payload(body):
    v = strict(body)
    return {"raw": body} if v is FAIL else v


def string_at(v, key):
    if isinstance(v, dict) and isinstance(v.get(key), str):
        return v[key]
    return None


def number_at(v, key):
    if not isinstance(v, dict) or key not in v:
        return None
    x = v[key]
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str) and NUMERIC.fullmatch(x.strip()):
        return float(x.strip())
    return None


def text_at(v, key):
    """String unchanged, other non-null values as compact JSON text."""
    if not isinstance(v, dict) or v.get(key) is None:
        return None
    x = v[key]
    return x if isinstance(x, str) else json.dumps(x, separators=(",", ":"))


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def tokens(text):
    """Lower-cased runs of letters, digits and underscore."""
    import regex
    return regex.findall(r"[\p{L}\p{N}_]+", (text or "").lower())


def bm25_rank(docs, query, size):
    """docs: {doc_id: tokens}. Returns (total_hits, [(doc_id, score)] top size)."""
    import math
    n = len(docs)
    if n == 0:
        return 0, []
    avgdl = sum(len(t) for t in docs.values()) / n
    terms = set(tokens(query))
    df = {t: sum(1 for d in docs.values() if t in d) for t in terms}
    scores = {}
    for doc_id, toks in docs.items():
        s, hit = 0.0, False
        for t in terms:
            tf = toks.count(t)
            if tf:
                hit = True
                idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(toks) / avgdl))
        if hit:
            scores[doc_id] = s
    ranked = sorted(scores.items(), key=lambda kv: (-round(kv[1], 10), kv[0]))
    return len(scores), ranked[:size]
