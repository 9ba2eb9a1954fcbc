"""A plain-Python, one-row-at-a-time model of the engine's semantics.

Tests compare the Spark jobs with this model on small tables: it parses each
document with the standard json module and applies changes one by one in
``seq`` order, exactly as a per-row trigger would.
"""

from __future__ import annotations

import json
import re

import regex

from vitae.functions.porter2 import stem
from vitae.functions.text import STOP_WORDS

_MISSING = object()
_EMPTY_OBJECT = re.compile(r"^[ \t\n\r]*\{[ \t\n\r]*\}[ \t\n\r]*$")
_TOKEN = regex.compile(r"[\p{L}\p{N}]+(?:[.@/][\p{L}\p{N}]+)*")
_LETTERS = regex.compile(r"^\p{L}+$")
_STOP = set(STOP_WORDS)
TRUE_WORDS = {"t", "tr", "tru", "true", "y", "ye", "yes", "on", "1"}
FALSE_WORDS = {"f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0"}


class Unparsed(Exception):
    pass


def parse(text):
    """The parsed document, or raise Unparsed."""
    if text is None:
        raise Unparsed()
    try:
        return json.loads(text)
    except ValueError as exc:
        raise Unparsed() from exc


def dumps(value) -> str:
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def as_text(value):
    """The txt rule: strings as stored, other values compact JSON, null -> None."""
    if value is _MISSING or value is None:
        return None
    if isinstance(value, str):
        return value
    return dumps(value)


def get(doc, *path):
    cur = doc
    for step in path:
        if isinstance(step, int):
            if not isinstance(cur, list) or step >= len(cur):
                return _MISSING
            cur = cur[step]
        else:
            if not isinstance(cur, dict) or step not in cur:
                return _MISSING
            cur = cur[step]
    return cur


def txt(doc, *path):
    return as_text(get(doc, *path))


def resolve_exact(row_id, text):
    """First non-NULL of row id, document id, document original_id ('' counts)."""
    if row_id is not None:
        return row_id
    try:
        doc = parse(text)
    except Unparsed:
        return None
    for key in ("id", "original_id"):
        value = txt(doc, key)
        if value is not None:
            return value
    return None


def eligible(original_id, text) -> bool:
    return original_id is not None and text is not None and not _EMPTY_OBJECT.match(text)


def classify(item, pos):
    if isinstance(item, dict) and "duration" in item:
        raw = txt(item, "duration", "to_present")
        flag = raw.strip().lower() if raw is not None else None
        if flag in TRUE_WORDS:
            current = True
        elif flag is not None and flag not in FALSE_WORDS:
            current = None
        else:
            current = get(item, "duration", "end_date") is _MISSING
        return dict(
            pos=pos,
            nested=True,
            company=txt(item, "company", "name"),
            title=txt(item, "projects", 0, "role_and_group", "title"),
            start=None,
            end=None,
            current=current,
        )
    end = txt(item, "end_date")
    current = end is None or end == "" or re.search("current|present|ongoing", end, re.I) is not None
    return dict(
        pos=pos,
        nested=False,
        company=txt(item, "company"),
        title=txt(item, "title"),
        start=txt(item, "start_date"),
        end=end,
        current=current,
    )


def work_items(doc):
    value = get(doc, "workexp")
    if value is _MISSING:
        value = get(doc, "work_experience")
    return value if isinstance(value, list) else None


def skills(doc):
    value = get(doc, "skills")
    if isinstance(value, list):
        parts = [as_text(e) for e in value if e is not None]
        return ", ".join(parts) if parts else None
    return as_text(value)


IDENTITY = [
    ("full_name", ("candidate", "full_name"), ("name",)),
    ("current_title", ("candidate", "title"), ("headline",)),
    ("location", ("candidate", "location_raw"), ("location",)),
    ("about_me", ("candidate", "about_me"), ("summary",)),
    ("linkedin", ("candidate", "linkedin"), ("linkedin",)),
    ("gender", ("candidate", "gender"), ("gender",)),
]


def flatten(text, original_id, label):
    """The flat row of one document, or None when it fails."""
    try:
        doc = parse(text)
    except Unparsed:
        return None
    items = work_items(doc)
    jobs = [classify(it, i) for i, it in enumerate(items)] if items is not None else []
    if any(j["current"] is None for j in jobs):
        return None
    row = {"original_id": original_id}
    for name, nested, legacy in IDENTITY:
        value = txt(doc, *nested)
        row[name] = value if value is not None else txt(doc, *legacy)
    row["skills"] = skills(doc)
    current = next((j for j in jobs if j["current"]), None)
    company = current["company"] if current else None
    title = current["title"] if current else None
    row["current_company"] = company if company is not None else txt(doc, "current_company")
    row["current_title_from_workexp"] = title if title is not None else row["current_title"]
    past = []
    for j in jobs:
        if j["current"]:
            continue
        piece = f"{j['title'] or ''} at {j['company'] or ''}"
        if not j["nested"] and j["start"] is not None:
            piece += f" ({j['start']} - {j['end'] or ''})"
        past.append(piece)
    row["past_experience"] = "; ".join(past) if past else None
    row["full_jsonb"] = text
    row["label"] = label
    return row


def _literals(value, out):
    if isinstance(value, dict):
        for k, v in value.items():
            out.append(k)
            _literals(v, out)
    elif isinstance(value, list):
        for v in value:
            _literals(v, out)
    elif isinstance(value, str):
        out.append(value)
    else:
        out.append(dumps(value))


def lexemes_of_text(text):
    tokens = set(_TOKEN.findall((text or "").lower())) - _STOP
    return sorted({stem(t) if _LETTERS.match(t) else t for t in tokens})


def document_lexemes(text):
    try:
        doc = parse(text)
    except Unparsed:
        return lexemes_of_text(text)
    parts = []
    _literals(doc, parts)
    return lexemes_of_text(" ".join(parts))


def dedupe_key(row):
    return (row["id"] is None, row["profile"], row["label"] is not None, row["label"] or "")


def backfill(source_rows, with_labels=True):
    """FLAT: one row per original_id from eligible, non-failing source rows."""
    best = {}
    for r in source_rows:
        oid = resolve_exact(r["id"], r["profile"])
        if not eligible(oid, r["profile"]):
            continue
        flat = flatten(r["profile"], oid, r["label"])
        if flat is None:
            continue
        if oid not in best or dedupe_key(r) < dedupe_key(best[oid][0]):
            best[oid] = (r, flat)
    out = {}
    for oid, (_, flat) in best.items():
        row = dict(flat)
        if not with_labels:
            row["label"] = None
        out[oid] = row
    return out


def outcome(change):
    key = resolve_exact(change["id"], change["profile"])
    if key is None:
        return key, "no_id"
    if change["op"].strip(" ").upper() == "DELETE":
        return key, "deleted"
    text = change["profile"]
    if text is None or _EMPTY_OBJECT.match(text):
        return key, "empty"
    if flatten(text, key, change["label"]) is None:
        return key, "failed"
    return key, "synced"


def apply_changes(flat, changes, start_created=None):
    """Sequential model: (table, created_at, last_updated, counts, jobs)."""
    table = {k: dict(v) for k, v in flat.items()}
    created = {k: start_created for k in table}
    updated = {k: start_created for k in table}
    counts = {"inserts": 0, "updates": 0, "deletes": 0}
    jobs = []
    by_seq = {}
    for c in changes:
        by_seq.setdefault(c["seq"], c)
    for seq in sorted(by_seq):
        c = by_seq[seq]
        key, result = outcome(c)
        if result == "deleted":
            if key in table:
                del table[key]
                counts["deletes"] += 1
        elif result == "synced":
            if key in table:
                counts["updates"] += 1
            else:
                counts["inserts"] += 1
                created[key] = c["ts"]
            table[key] = flatten(c["profile"], key, c["label"])
            updated[key] = c["ts"]
            jobs.append((key, seq))
    return table, created, updated, counts, jobs
