"""The landing-file parser agrees with a plain character-by-character CSV reader."""

from __future__ import annotations

import pytest

from marquee.plans import ingest as I
from marquee.sources.tables import EXPORT_FIELDS, EXPORT_LINES_SCHEMA, read_table

TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
          "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def split_records(text: str):
    """RFC 4180 records of a file: (first line_no, fields, unterminated); blank lines skipped."""
    out = []
    i, n, line = 0, len(text), 1
    while i < n:
        if text[i] == "\n":
            i += 1
            line += 1
            continue
        start_line, fields, field, unterminated = line, [], [], False
        at_field_start = True
        while True:
            if i >= n:
                fields.append("".join(field))
                break
            c = text[i]
            if at_field_start and c == '"':
                i += 1
                while True:
                    if i >= n:
                        unterminated = True
                        break
                    if text[i] == '"':
                        if i + 1 < n and text[i + 1] == '"':
                            field.append('"')
                            i += 2
                            continue
                        i += 1
                        break
                    if text[i] == "\n":
                        line += 1
                    field.append(text[i])
                    i += 1
                at_field_start = False
                continue
            at_field_start = False
            if c == ",":
                fields.append("".join(field))
                field = []
                at_field_start = True
                i += 1
            elif c == "\n":
                fields.append("".join(field))
                i += 1
                line += 1
                break
            else:
                field.append(c)
                i += 1
        out.append((start_line, fields, unterminated))
    return out


def brute_force(lines_rows):
    files = {}
    for r in lines_rows:
        files.setdefault(r.export_file, {})[r.line_no] = r.line
    parsed, quarantine, accepted = [], [], []
    for f, by_no in files.items():
        texts = []
        for no in sorted(by_no):
            t = by_no[no]
            if t.endswith("\r"):
                t = t[:-1]
            if no == 1 and t.startswith("﻿"):
                t = t[1:]
            texts.append(t)
        records = split_records("\n".join(texts))
        if not records:
            quarantine.append((f, None, None, "bad_header"))
            continue
        header = records[0][1]
        ok = len(header) == 12 and len(set(header)) == 12 and set(header) == set(EXPORT_FIELDS)
        if not ok:
            quarantine.append((f, None, None, "bad_header"))
        for k, (line_no, fields, unterminated) in enumerate(records[1:], start=1):
            values = []
            for name in EXPORT_FIELDS:
                idx = header.index(name) if name in header else None
                v = fields[idx] if idx is not None and idx < len(fields) else None
                values.append(v if v != "" else None)
            parsed.append((f, k, line_no, len(fields), unterminated, *values))
            if not ok:
                continue
            reason = None
            if unterminated:
                reason = "unterminated_quote"
            elif len(fields) != 12:
                reason = "field_count"
            elif values[0] is None or values[0] in TOKENS:
                reason = "missing_show_id"
            if reason:
                quarantine.append((f, k, line_no, reason))
            else:
                accepted.append((f, k, *values))
    return sorted(parsed, key=repr), sorted(quarantine, key=repr), sorted(accepted, key=repr)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(params=["sf", "odd"])
def root(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_landing_jobs_match_brute_force(spark, root):
    lines = read_table(spark, root, "export_lines")
    parsed, quarantine, accepted = brute_force(lines.collect())
    assert _rows(I.parsed_records(lines)) == parsed
    assert _rows(I.quarantine(lines)) == quarantine
    assert _rows(I.accepted_records(lines)) == accepted


def test_hand_written_edge_cases(spark):
    from datetime import datetime

    header = ",".join(EXPORT_FIELDS)
    swapped = ",".join(reversed(EXPORT_FIELDS))
    # Made-up landing files covering quoting edge cases.
    files = {
        "a.csv": [
            "﻿" + header + "\r",
            's1,Movie,"A, ""quoted"" title",Zoe,,,,2001,R,90 min,,"first line',
            "",
            'second, line"',
            "",
            "s2,TV Show,T2,,,,,2002,R,1 Season,,short",
            "s3,Movie,T3,,,,,2003,R,90 min,,too,many",
            "NA,Movie,T4,,,,,2004,R,90 min,,x",
            's5,Movie,"open,,,,,,,,,,',
            "and it never closes",
        ],
        "b.csv": [swapped, "d,l,g,r,dur,y,da,co,ca,di,ti,ty,s9"],
        "c.csv": [header + ",extra", "x"],
    }
    rows = [(f, i + 1, line, datetime(2026, 1, 5)) for f, ls in files.items() for i, line in enumerate(ls)]
    # Every line twice: copies must not double records.
    lines = spark.createDataFrame(rows + rows, EXPORT_LINES_SCHEMA)
    parsed, quarantine, accepted = brute_force(lines.dropDuplicates().collect())
    assert _rows(I.parsed_records(lines)) == parsed
    assert _rows(I.quarantine(lines)) == quarantine
    assert _rows(I.accepted_records(lines)) == accepted
    assert ("c.csv", None, None, "bad_header") in quarantine
    assert ("a.csv", 5, 9, "unterminated_quote") in quarantine
    first = [r for r in parsed if r[0] == "a.csv" and r[1] == 1][0]
    assert first[2] == 2 and first[7] == 'A, "quoted" title' and first[-1] == "first line\n\nsecond, line"


def test_small_blocks_give_the_same_records(spark, sf_dir):
    from marquee.sources.landing import parse_export_records

    lines = read_table(spark, sf_dir, "export_lines")
    assert _rows(parse_export_records(lines, block_lines=7)) == _rows(parse_export_records(lines))
