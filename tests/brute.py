"""Plain-Python versions of the job definitions, used to check the Spark jobs.

They follow the rules stated in the docstrings of the jobs directly, row by
row, with no Spark involved.
"""

from __future__ import annotations

import json
from decimal import Decimal

_WS = " \t\r\n"


def _last_wins(pairs):
    return dict(pairs)


def single_object(text: str | None):
    """The parsed object when the text is exactly one JSON object, else None."""
    if text is None:
        return None
    s = text.strip(_WS)
    if not s.startswith("{"):
        return None
    dec = json.JSONDecoder(object_pairs_hook=_last_wins, parse_float=Decimal, parse_int=Decimal)
    try:
        value, end = dec.raw_decode(s)
    except ValueError:
        return None
    if s[end:].strip(_WS):
        return None
    return value if isinstance(value, dict) else None


def canonical(value) -> str:
    """Canonical text: sorted members, numbers normalised."""
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k) + ":" + canonical(value[k]) for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(canonical(v) for v in value) + "]"
    if isinstance(value, Decimal):
        n = value.normalize()
        return format(n, "f") if n == n.to_integral_value() else str(n)
    return json.dumps(value, ensure_ascii=False)


def _int_or_none(v):
    if isinstance(v, Decimal) and v == v.to_integral_value() and "." not in str(v) and "E" not in str(v).upper():
        return int(v)
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return str(v)
    return v if isinstance(v, str) else canonical(v)


def _price(ladder, i):
    if not isinstance(ladder, list) or not ladder or not isinstance(ladder[0], list):
        return None
    entry = ladder[0]
    if len(entry) <= i or entry[i] is None:
        return None
    return float(entry[i])


def messages(rows):
    """Distinct messages of (batch_id, source_file, line_no, line) rows:
    canonical text -> (message, smallest batch_id)."""
    out: dict[str, list] = {}
    for batch_id, _sf, _ln, line in rows:
        obj = single_object(line)
        if obj is None or not isinstance(obj.get("mc"), list):
            continue
        key = canonical(obj)
        if key in out:
            out[key][1] = min(out[key][1], batch_id)
        else:
            out[key] = [obj, batch_id]
    return out


def ticks(rows, with_batch=False):
    """Runner-grain ticks as tuples."""
    result = []
    for obj, batch in messages(rows).values():
        token = obj.get("initialClk") if obj.get("initialClk") is not None else obj.get("clk")
        token = _text(token)
        pt = _int_or_none(obj.get("pt"))
        for m in obj["mc"]:
            if not isinstance(m, dict) or not isinstance(m.get("rc"), list):
                continue
            for r in m["rc"]:
                if not isinstance(r, dict):
                    continue
                t = (
                    _text(m.get("id")), token, pt, _text(r.get("id")),
                    _price(r.get("batb"), 1), _price(r.get("batb"), 2),
                    _price(r.get("batl"), 1), _price(r.get("batl"), 2),
                )
                result.append(t + ((batch,) if with_batch else ()))
    return result


def replay_keys(feed_rows, catalogue_rows):
    """The capture loop run literally, batch by batch: returns
    {(mkt_id, selection_id, timestamp, image): (added_batch, runner_name, total_matched)}.

    ``catalogue_rows`` are (batch_id, source_file, body)."""
    msgs = messages(feed_rows)
    by_batch: dict[str, list] = {}
    for obj, batch in msgs.values():
        token = _text(obj.get("initialClk") if obj.get("initialClk") is not None else obj.get("clk"))
        pt = _int_or_none(obj.get("pt"))
        for m in obj["mc"]:
            if isinstance(m, dict) and isinstance(m.get("rc"), list):
                for r in m["rc"]:
                    if isinstance(r, dict):
                        by_batch.setdefault(batch, []).append((_text(m.get("id")), _text(r.get("id")), pt, token))
    processed = sorted({b for b, _sf, _ln, line in feed_rows
                        if (o := single_object(line)) is not None and isinstance(o.get("mc"), list)})
    entries = []
    for batch, sf, body in catalogue_rows:
        doc = single_object(body)
        if doc is None or not isinstance(doc.get("result"), list):
            continue
        for pos, e in enumerate(doc["result"]):
            if isinstance(e, dict) and e.get("marketId") is not None:
                entries.append(((batch, sf, pos), e))
    stored: dict = {}
    pending: list = []
    for b in processed:
        visible: dict = {}
        for order, e in entries:
            if order[0] <= b:
                cur = visible.get(e["marketId"])
                if cur is None or order > cur[0]:
                    visible[e["marketId"]] = (order, e)
        waiting = []
        for t in pending + by_batch.get(b, []):
            market, sel, pt, token = t
            hit = visible.get(market)
            runners = [] if hit is None else [
                r for r in (hit[1].get("runners") or [])
                if isinstance(r, dict) and r.get("selectionId") is not None and str(r["selectionId"]) == sel
            ]
            if not runners:
                waiting.append(t)
                continue
            key = (market, sel, pt, token)
            if key not in stored:
                name = runners[0].get("runnerName")
                tm = hit[1].get("totalMatched")
                stored[key] = (b, name.strip(" ") if isinstance(name, str) else None,
                               None if tm is None else float(tm))
        pending = waiting
    return stored


def flagged_ticks(rows):
    """Runner-grain ticks with an is_image flag appended."""
    result = []
    for obj, _batch in messages(rows).values():
        is_image = obj.get("initialClk") is not None
        token = _text(obj.get("initialClk") if is_image else obj.get("clk"))
        pt = _int_or_none(obj.get("pt"))
        for m in obj["mc"]:
            if not isinstance(m, dict) or not isinstance(m.get("rc"), list):
                continue
            for r in m["rc"]:
                if isinstance(r, dict):
                    result.append((
                        _text(m.get("id")), token, pt, _text(r.get("id")),
                        _price(r.get("batb"), 1), _price(r.get("batb"), 2),
                        _price(r.get("batl"), 1), _price(r.get("batl"), 2), is_image,
                    ))
    return result


def _nulls_first(v):
    return (0,) if v is None else (1, v)


def price_timeline(ticks):
    """Prevailing back and lay odds after every tick, by the carry-forward rule."""
    timed = [t for t in ticks if t[2] is not None]
    images: dict = {}
    for t in timed:
        if t[8]:
            images.setdefault(t[0], []).append(t[2])
    by_runner: dict = {}
    for t in timed:
        by_runner.setdefault((t[0], t[3]), []).append(t)
    out = []
    for (market, rid), ts in by_runner.items():
        ts.sort(key=lambda t: (t[2], _nulls_first(t[1]), _nulls_first(t[4]), _nulls_first(t[6]),
                               _nulls_first(t[5]), _nulls_first(t[7])))
        for i, x in enumerate(ts):
            t0 = max((p for p in images.get(market, []) if p <= x[2]), default=None)
            vals = []
            for col in (4, 6):
                last = next((y for y in reversed(ts[: i + 1]) if y[col] is not None), None)
                ok = t0 is not None and last is not None and last[2] >= t0
                vals.append(last[col] if ok else None)
            out.append((market, rid, x[1], x[2], vals[0], vals[1]))
    return out


def odds_at(ticks, at_ms):
    """Latest non-NULL price per side of every runner since its market's last
    snapshot at or before at_ms."""
    timed = [t for t in ticks if t[2] is not None and t[2] <= at_ms]
    t0: dict = {}
    for t in timed:
        if t[8]:
            t0[t[0]] = max(t0.get(t[0], t[2]), t[2])
    best: dict = {}
    for t in timed:
        if t[0] not in t0 or t[2] < t0[t[0]]:
            continue
        cur = best.setdefault((t[0], t[3]), [None, None])
        for side, (o, a) in enumerate(((4, 5), (6, 7))):
            if t[o] is None:
                continue
            cand = (t[2], t[o], -1e300 if t[a] is None else t[a])
            if cur[side] is None or cand > cur[side][0]:
                cur[side] = (cand, t[o], t[a])
    return [
        (m, r, *(b[1:] if b else (None, None)), *(lay[1:] if lay else (None, None)))
        for (m, r), (b, lay) in best.items()
    ]


class _Raw(str):
    """A number kept as it was spelled."""


def _raw_dump(v) -> str:
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _raw_dump(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_raw_dump(x) for x in v) + "]"
    if isinstance(v, _Raw):
        return str(v)
    return json.dumps(v, ensure_ascii=False)


def message_table(rows):
    """canonical -> dict(obj, batch, first_line) over distinct messages."""
    out: dict = {}
    for batch_id, sf, ln, line in rows:
        obj = single_object(line)
        if obj is None or not isinstance(obj.get("mc"), list):
            continue
        key = canonical(obj)
        cur = out.get(key)
        if cur is None:
            out[key] = {"obj": obj, "batch": batch_id, "first": (sf, ln, line)}
        else:
            cur["batch"] = min(cur["batch"], batch_id)
            cur["first"] = min(cur["first"], (sf, ln, line))
    return out


def _token(obj):
    return _text(obj.get("initialClk") if obj.get("initialClk") is not None else obj.get("clk"))


def runner_field_values(rows):
    result = []
    for m in message_table(rows).values():
        obj = m["obj"]
        raw = json.loads(m["first"][2], parse_float=_Raw, parse_int=_Raw)
        token, pt = _token(obj), _int_or_none(obj.get("pt"))
        for i, entry in enumerate(raw["mc"]):
            if not isinstance(entry, dict) or not isinstance(entry.get("rc"), list):
                continue
            market = _text(obj["mc"][i].get("id"))
            for j, r in enumerate(entry["rc"]):
                if not isinstance(r, dict):
                    continue
                for k, v in r.items():
                    value = None if v is None else (v if (k == "id" and isinstance(v, str) and not isinstance(v, _Raw)) else _raw_dump(v))
                    result.append((market, token, pt, j, k, value))
    return result


def message_grain(rows):
    result = []
    for m in message_table(rows).values():
        obj = m["obj"]
        token, pt = _token(obj), _int_or_none(obj.get("pt"))
        for entry in obj["mc"]:
            if not isinstance(entry, dict) or not isinstance(entry.get("rc"), list) or not entry["rc"]:
                continue
            runners = [r for r in entry["rc"] if isinstance(r, dict)]
            ids = [_text(r.get("id")) for r in runners if r.get("id") is not None]
            sides = []
            for side in ("batb", "batl"):
                texts = [(canonical(r[side]), r[side]) for r in runners if r.get(side) is not None]
                best = max(texts, key=lambda t: t[0])[1] if texts else None
                sides += [_price(best, 1), _price(best, 2)]
            result.append((_text(entry.get("id")), token, pt, max(ids) if ids else None, *sides))
    return result


def message_sizes(rows):
    result = []
    for m in message_table(rows).values():
        obj = m["obj"]
        markets = len(obj["mc"])
        runners = sum(len(e["rc"]) for e in obj["mc"] if isinstance(e, dict) and isinstance(e.get("rc"), list))
        result.append((m["batch"], _token(obj), _int_or_none(obj.get("pt")), markets, runners,
                       obj.get("initialClk") is not None))
    return result


def market_changes(rows):
    result = []
    for m in message_table(rows).values():
        obj = m["obj"]
        token, pt, img = _token(obj), _int_or_none(obj.get("pt")), obj.get("initialClk") is not None
        for e in obj["mc"]:
            if isinstance(e, dict):
                rc = e.get("rc")
                result.append((_text(e.get("id")), token, pt, img, len(rc) if isinstance(rc, list) else 0,
                               e.get("marketDefinition") is not None))
            else:
                result.append((None, token, pt, img, 0, False))
    return result
