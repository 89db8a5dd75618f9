"""Drop-line parsing against a plain character-by-character CSV reader."""

from staffwise.operators.extract import good_lines, parse_extract_lines, rejected_lines
from staffwise.schemas import RAW_COLUMNS, RAW_NAMES


def split_line(line):
    """Reference reader: fields as (text, was_quoted) pairs."""
    fields, cur, quoted, in_q, i = [], [], False, False, 0
    while i < len(line):
        ch = line[i]
        if in_q:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                in_q = False
            else:
                cur.append(ch)
        elif ch == '"' and not cur:
            in_q, quoted = True, True
        elif ch == ",":
            fields.append(("".join(cur), quoted))
            cur, quoted = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append(("".join(cur), quoted))
    return fields


def expected(file_name, line_no, line):
    if line_no == 1:
        return None
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    fields = split_line(text)
    values = [None if (t == "" and not q) else t for t, q in fields]
    if len(values) != len(RAW_COLUMNS):
        return ("reject", file_name, line_no, len(values), "field_count")
    typed = []
    for v, (name, kind) in zip(values, RAW_COLUMNS):
        if kind == "int" and v is not None:
            body = v[1:] if v[:1] in "+-" else v
            if not body.isdigit() or not body.isascii() or not -2**31 <= int(v) < 2**31:
                return ("reject", file_name, line_no, len(values), "bad_integer")
            v = int(v)
        typed.append(v)
    return ("good", file_name, line_no, *typed)


def _lines(spark):
    # made-up drop lines covering quoting, blanks and malformed records
    header = ",".join(RAW_NAMES)
    good = ['"Doe, Ana ""Sunny""",7,0,1,0,1,2,3,0,"58,000",0,4,Clerk,OH,01234,1/2/1990,F,,'
            '"",No,White,1/2/2010,,,Active,Ops,Jo Ma,9,Web,Exceeds,4.5,4,+2,1/1/2020,0,-3']
    rows = [("drops/a.csv", 1, "﻿" + header), ("drops/a.csv", 2, good[0]),
            ("drops/a.csv", 3, good[0] + "\r"), ("drops/a.csv", 4, ""), ("drops/a.csv", 5, "\r"),
            ("drops/a.csv", 6, "a,b,c"), ("drops/a.csv", 7, good[0].replace(",+2,", ",2.0,")),
            ("drops/a.csv", 8, good[0].replace(",+2,", ",99999999999,")),
            ("drops/b.csv", 1, header), ("drops/b.csv", 2, good[0] + ",extra")]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _check(spark, lines):
    parsed = parse_extract_lines(lines)
    got_good = sorted(tuple(r) for r in good_lines(parsed).collect())
    got_bad = sorted((r["file_name"], r["line_no"], r["fields"], r["reason"])
                     for r in rejected_lines(parsed).collect())
    exp = [expected(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()]
    want_good = sorted(tuple(e[1:]) for e in exp if e and e[0] == "good")
    want_bad = sorted(tuple(e[1:]) for e in exp if e and e[0] == "reject")
    assert got_good == want_good
    assert got_bad == want_bad
    return got_good, got_bad


def test_handmade_lines(spark):
    good, bad = _check(spark, _lines(spark))
    assert len(good) == 2 and good[0][2] == 'Doe, Ana "Sunny"'
    assert good[0][RAW_NAMES.index("maritaldesc") + 2] is None
    assert good[0][RAW_NAMES.index("citizendesc") + 2] == ""
    assert {b[3] for b in bad} == {"field_count", "bad_integer"} and len(bad) == 4


def test_drop_tables(spark, data_root):
    for name in ("sf0.001", "odd"):
        lines = spark.read.parquet(f"{data_root}/{name}/extract_lines.parquet")
        good, bad = _check(spark, lines)
        assert good and bad


def test_odd_lines_are_set_aside(spark):
    # made-up lines: an unclosed quote before 35 commas, very many quoted fields, escapes in text
    lines = [("f", 2, '"open' + "," * 35), ("f", 3, ",".join(['"a,b"'] * 100_000)), ("f", 4, "x\x01b,\x01a\x01"),
             ("f", 5, "," * 7 + "3\n" + "," * 28)]
    parsed = parse_extract_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    found = {r["line_no"]: (r["fields"], r["reason"]) for r in parsed.collect()}
    assert found == {2: (1, "field_count"), 3: (100_000, "field_count"), 4: (2, "field_count"), 5: (36, "bad_integer")}
    assert parsed.where("line_no = 4").select("employee_name", "empid").first() == ("x\x01b", "\x01a\x01")
