"""Plain versions of repairs and summaries, over landed rows as lists of dictionaries."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

from caudal.spec import CONTACT_COLUMNS, DATA_COLUMNS, KEY_COLUMN

CODE = KEY_COLUMN
PROVIDER_COLUMNS = [c for c in DATA_COLUMNS[1:] if c in (
    "nombreprestador tipoid numeroidentificacion naturalezajuridica ese municipio_prestador departamentoprestadordesc "
    "municipioprestadordesc direccionprestador email_prestador telefonoprestador claseprestador").split()]
SITE_COLUMNS = "codigoprestador nombresede municipiosede departamentodededesc municipiosededesc direcci_nsede email_sede t_lefonosede".split()


def arrivals(rows):
    return list({(r["run_id"], r["_seq"]): r for r in rows}.values())


def blank(r):
    return all(r[c] is None for c in DATA_COLUMNS)


def canonical(code):
    digits = re.sub("[^0-9]", "", code or "")
    return digits.zfill(12) if digits else None


def name(text):
    return " ".join(text.split()).upper() or None if text is not None else None


def municipality(text):
    text = re.sub(r"\.0\Z", "", (text or "").strip())
    return text.zfill(5) if re.fullmatch("[0-9]{4,5}", text) else None


def clean_code(text):
    return "nan" if text is None else re.sub(r"[^A-Za-z0-9\s]", "", text.strip())


def known(column, value):
    missing = not (value or "").strip() or value == ("0" if column in CONTACT_COLUMNS else "nan")
    return None if missing else value


def sites(clean):
    """{run: {clean code: row}} with the first row of each code."""
    out = defaultdict(dict)
    for r in sorted(clean, key=lambda r: r["_seq"]):
        out[r["run_id"]].setdefault(r[CODE], r)
    return dict(sorted(out.items()))


def restored_codes(rows):
    rows = [r for r in arrivals(rows) if not blank(r)]
    place = lambda r: (name(r["codigoprestador"]), name(r["direcci_nsede"]))
    candidates, in_run = defaultdict(set), defaultdict(set)
    for r in rows:
        if canonical(r[CODE]):
            in_run[r["run_id"]].add(canonical(r[CODE]))
            if all(place(r)):
                candidates[place(r)].add(canonical(r[CODE]))
    for r in rows:
        if not canonical(r[CODE]):
            found = sorted(candidates[place(r)]) if all(place(r)) else []
            code = found[0] if len(found) == 1 else None
            yield (r["run_id"], r["_seq"], len(found), ("unknown", "restored", "ambiguous")[min(len(found), 2)], code,
                   code and code not in in_run[r["run_id"]])


def recovered_contacts(clean):
    last = {}
    for run, found in sites(clean).items():
        for code, r in found.items():
            if code in ("nan", ""):
                continue
            for c in CONTACT_COLUMNS:
                if known(c, r[c]) is None:
                    yield (run, code, c, *last.get((code, c), (None, None)))
        last |= {(code, c): (r[c], run) for code, r in found.items() for c in CONTACT_COLUMNS if known(c, r[c]) is not None}


def consolidated(rows):
    groups = defaultdict(list)
    for r in sorted(arrivals(rows), key=lambda r: r["_seq"]):
        if canonical(r[CODE]):
            groups[r["run_id"], canonical(r[CODE])].append(r)
    columns = [c for c in DATA_COLUMNS if c != CODE]
    full = lambda v: v is not None and v.strip() != ""
    for (run, code), members in groups.items():
        values = [next((r[c] for r in members if full(r[c])), None) for c in columns]
        yield (run, code, len(members), *values, tuple(c for c, v in zip(columns, values) if v is not None and not full(members[0][c])))


def directory(clean):
    """{(run, provider): (values, sites, conflicting columns)}"""
    groups = defaultdict(list)
    for run, found in sites(clean).items():
        for r in found.values():
            if r["codigoprestador"] not in ("nan", ""):
                groups[run, r["codigoprestador"]].append(r)
    out = {}
    for key, members in groups.items():
        values, conflicts = [], []
        for c in PROVIDER_COLUMNS:
            given = [r[c] for r in sorted(members, key=lambda r: r["_seq"]) if known(c, r[c]) is not None]
            values.append(Counter(given).most_common(1)[0][0] if given else None)  # ties go to the first one counted
            conflicts += [c] * (len(set(given)) > 1)
        out[key] = (tuple(values), len(members), tuple(conflicts))
    return out


PLACE = ("municipiosede", "municipiosededesc", "departamentodededesc")


def place(r):
    return municipality(r["municipiosede"]), name(r["municipiosededesc"]), name(r["departamentodededesc"])


def location_conflicts(rows):
    held, runs = defaultdict(lambda: [set(), set(), set()]), defaultdict(set)
    for r in rows:
        code = clean_code(r[CODE])
        if code not in ("nan", ""):
            runs[code].add(r["run_id"])
            for values, value in zip(held[code], place(r)):
                if value:
                    values.add((r["run_id"], value))
    for code, columns in held.items():
        conflicts = tuple(c for c, values in zip(PLACE, columns) if any(a[0] != b[0] and a[1] != b[1] for a in values for b in values))
        if conflicts:
            yield (code, len(runs[code]), conflicts, *[tuple(sorted({v for _, v in values})) for values in columns])


def corrected_locations(tables):
    rows = [(table, r, place(r)) for table, landed in tables.items() for r in arrivals(landed) if any(place(r))]
    counts = defaultdict(lambda: (Counter(), Counter()))
    for _, r, (code, *names) in rows:
        if code:
            for counter, value in zip(counts[r["run_id"], code], names):
                counter.update([value] if value else [])
    usual = {k: tuple(min(c, key=lambda v: (-c[v], v)) if c else None for c in pair) for k, pair in counts.items()}
    for table, r, own in rows:
        code = own[0]
        if not code:
            same = [c for (run, c), names in usual.items() if run == r["run_id"] and names == own[1:]]
            code = same[0] if len(same) == 1 else None
        result = (code, *(usual[r["run_id"], code] if code else own[1:]))
        yield (table, r["run_id"], r["_seq"], *result, tuple(c for c, a, b in zip(PLACE, own, result) if a != b))


def cutoff_lags(clean, usual):
    groups = defaultdict(list)
    for run, found in sites(clean).items():
        for r in found.values():
            date = r["fecha_corte_reps"]
            lag = (usual[run] - dt.date.fromisoformat(date[:10])).days if date and usual[run] else None
            groups[run, r["departamentodededesc"]].append(lag)
    for (run, department), lags in groups.items():
        dated = [x for x in lags if x is not None]
        yield (run, department, usual[run], len(lags), len(lags) - len(dated), sum(x > 0 for x in dated),
               sum(dated) / len(dated) if dated else None, max(dated, default=None))


def parts(text):
    return {text[i:i + 3] for i in range(max(1, len(text) - 2))}


def matches(published, clean_run, raw_run):
    raw = {r["_seq"]: r for r in raw_run}
    registry = defaultdict(list)
    for r in next(iter(sites(clean_run).values())).values():
        if r[CODE] not in ("nan", "") and name(r["nombresede"]) not in (None, "NAN"):
            registry[municipality(raw[r["_seq"]]["municipiosede"])].append((parts(name(r["nombresede"])), r[CODE]))
    for facility, code in {(name(r["nombresede"]), municipality(r["municipiosede"])) for r in published}:
        if facility in (None, "NAN"):
            continue
        own = parts(facility)
        found = [(len(own & other) / len(own | other), c) for other, c in registry[code] if code]
        best = max((s for s, _ in found if s >= 0.8), default=None)
        codes = tuple(sorted(c for s, c in found if s == best))
        yield facility, code, ("unmatched", "matched", "ambiguous")[min(len(codes), 2)], best, codes


def versions(found, runs):
    """{(run, key): (filled values, version)} of {(run, key): values}"""
    out = {}
    for key in {k for _, k in found}:
        last, before, version = {}, None, None
        for run in runs:
            if (run, key) not in found:
                before = None
                continue
            last |= {i: v for i, v in enumerate(found[run, key]) if v is not None}
            values = tuple(last.get(i) for i in range(len(found[run, key])))
            version = version if before == values else run
            before, out[run, key] = values, (values, version)
    return out


def registry_model(clean):
    runs = list(sites(clean))
    own = versions({(run, code): [known(c, r[c]) for c in SITE_COLUMNS] for run, found in sites(clean).items()
                    for code, r in found.items() if code not in ("nan", "")}, runs)
    providers = versions({key: values for key, (values, _, _) in directory(clean).items()}, runs)
    return {(run, code, version, values[0], providers.get((run, values[0]), (None, None))[1]) for (run, code), (values, version) in own.items()}
